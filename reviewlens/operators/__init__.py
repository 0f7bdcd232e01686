"""DataFrame-in / DataFrame-out operators.

Each function takes the tables it needs and returns a lazy DataFrame, so
Catalyst sees the whole plan: projections reach the Parquet scan, aggregations
run partial-then-final (which also absorbs hot keys), and joins are planned from
runtime sizes by adaptive execution.
"""
