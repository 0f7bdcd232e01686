"""Readers for the input tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
JSON Lines input, the form the listings are published in, is read with the same
explicit schemas through :func:`read_json`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlens.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its explicit schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str,
                names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def read_json(spark: SparkSession, path: str, schema: StructType | None = None,
              corrupt_column: str | None = None) -> DataFrame:
    """Read JSON Lines; with no schema Spark infers one (an extra pass)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)


def scan_format(spark: SparkSession, path: str, fmt: str,
                columns: list[str] | None = None,
                schema: StructType | None = None) -> DataFrame:
    """Read any file format by name, keeping only ``columns`` when given.

    The projection reaches the scan, so columnar formats read only those columns.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*columns) if columns else df
