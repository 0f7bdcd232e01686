"""End-to-end jobs.

Every job takes ``(spark, data_dir)``, reads the input tables it needs from
``data_dir`` (one ``<table>.parquet`` per table) with explicit schemas, and
returns a lazy DataFrame. Where a job's result can be stated in SQL, the module
carries it as a constant (``*_SQL``), written for DuckDB over views named after
the tables, and the test suite compares the two.
"""
