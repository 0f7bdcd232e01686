"""Profiling jobs over the four input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import profile as ops
from reviewlens.sources import read_table, read_tables

TABLES = ["business", "users", "review", "review_feed"]


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column and row counts of each input table."""
    return ops.table_shapes(read_tables(spark, data_dir, TABLES))


def table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of each table as stored in its files (schema read from the files)."""
    stored = {name: spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet") for name in TABLES}
    return ops.table_schema(spark, stored)


def business_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable five-row preview of business display fields."""
    return ops.business_preview(read_table(spark, data_dir, "business"), 5)


def review_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-column review table, every stored row unchanged."""
    return ops.review_extract(read_table(spark, data_dir, "review"))


TABLE_SHAPES_SQL = """
SELECT 'business' AS table_name, CAST(14 AS INTEGER) AS n_columns, count(*) AS n_rows FROM business
UNION ALL SELECT 'users', CAST(21 AS INTEGER), count(*) FROM users
UNION ALL SELECT 'review', CAST(9 AS INTEGER), count(*) FROM review
UNION ALL SELECT 'review_feed', CAST(3 AS INTEGER), count(*) FROM review_feed
"""

BUSINESS_PREVIEW_SQL = """
SELECT name, state, stars, categories, business_id FROM business
ORDER BY business_id NULLS FIRST, name NULLS FIRST, state NULLS FIRST, stars NULLS FIRST, categories NULLS FIRST
LIMIT 5
"""

REVIEW_EXTRACT_SQL = "SELECT user_id, stars, business_id, review_id, text, date FROM review"
