"""reviewlens: Spark-native analytics for business listings, user profiles and reviews.

The package is organised by concern:

* ``sources``    explicit schemas and readers for the four input tables
* ``functions``  column-level helpers (list splitting, formatting, dates, hashing)
* ``operators``  DataFrame-in / DataFrame-out building blocks
* ``plans``      end-to-end jobs: each reads a folder of tables and returns a result
* ``streaming``  Structured Streaming ingestion of the raw review feed
"""

__version__ = "0.1.0"
