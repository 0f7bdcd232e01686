"""Shape, schema and preview of input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, StringType, StructField,
                               StructType)


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: table name, top-level column count and row count.

    Counting needs no columns, so the Parquet scan reads none.
    """
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), F.lit(len(df.columns)).cast("int").alias("n_columns"),
        "n_rows")


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [table_shape(n, df) for n, df in tables.items()])


SCHEMA_ROWS = StructType([
    StructField("table_name", StringType()), StructField("position", IntegerType()),
    StructField("path", StringType()), StructField("type", StringType()),
    StructField("nullable", BooleanType()),
])


def schema_rows(name: str, schema: StructType) -> list[tuple]:
    """Fields in order, each struct followed by its fields as parent.child."""
    rows: list[tuple] = []

    def walk(struct: StructType, prefix: str) -> None:
        for field in struct.fields:
            path = f"{prefix}{field.name}"
            rows.append((name, len(rows) + 1, path, field.dataType.simpleString(), field.nullable))
            if isinstance(field.dataType, StructType):
                walk(field.dataType, f"{path}.")

    walk(schema, "")
    return rows


def table_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every field of each table, as Spark reads it, one row per field.

    Only schemas (metadata) travel to the driver; no data is read.
    """
    rows = [row for name, df in tables.items() for row in schema_rows(name, df.schema)]
    return spark.createDataFrame(rows, SCHEMA_ROWS)


def preview(df: DataFrame, columns: list[str], order_by: list[str], n: int = 5) -> DataFrame:
    """A repeatable first-n preview: a total order, NULLs first, as a top-n."""
    return df.select(*columns).orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def business_preview(business: DataFrame, n: int = 5) -> DataFrame:
    cols = ["name", "state", "stars", "categories", "business_id"]
    return preview(business, cols, ["business_id", "name", "state", "stars", "categories"], n)


def review_extract(review: DataFrame) -> DataFrame:
    """The six-column review table, every stored row unchanged."""
    return review.select("user_id", "stars", "business_id", "review_id", "text", "date")


def table_columns(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """(table_name, position, column) for the top-level columns, in order."""
    rows = [(name, i + 1, c) for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, "table_name string, position int, column string")


def to_pandas_capped(df: DataFrame, max_rows: int):
    """Hand a small result to pandas, refusing anything above ``max_rows``.

    Only ``max_rows + 1`` rows are ever fetched, so an unexpectedly large
    result fails fast instead of filling the Spark driver's memory.
    """
    pdf = df.limit(max_rows + 1).toPandas()
    if len(pdf) > max_rows:
        raise ValueError(f"result has more than {max_rows} rows; aggregate it in Spark first")
    return pdf
