"""Exact duplicates by progressive refinement: length, then prefix, then full content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from reviewlens.llm.common import key_filter, lower_ascii, may_hold, stored, whole_text

PREFIX_CHARS = 64


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: the document that stays for its text, and the size of its group.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Documents are
    grouped by length in bytes, then those that share a length by a hash of their first
    characters, and only the survivors of both are hashed in full. Both filters are bitmaps of
    bounded size, so no text is shuffled.

    Columns: the id, ``keep_id`` (largest id of the group), ``group_size``, ``kept``, and the
    columns named in ``carry``. Rows that share an id and a text stay or go together; a null id
    gives way to any other. An empty table gives an empty result.
    """
    text = whole_text(text_column)
    rows = docs.select(
        F.col(id_column).alias("_id"), text.alias("_text"), F.octet_length(text).alias("_bytes"),
        F.xxhash64(lower_ascii(F.substring(text, 1, PREFIX_CHARS))).alias("_prefix"),
        *(F.col(name).alias(f"_carry_{name}") for name in carry))
    sizes = stored(rows.select("_bytes", "_prefix"), "exact-sizes")
    lengths = key_filter(sizes.groupBy("_bytes").count().filter("count > 1"), "_bytes")
    prefixes = key_filter(
        may_hold(sizes, lengths, "_bytes").filter("maybe")
        .groupBy("_bytes", "_prefix").count().filter("count > 1"), "_bytes", "_prefix")
    hashed = stored(
        may_hold(rows, prefixes, "_bytes", "_prefix")
        .withColumn("_content", F.when(F.col("maybe"), F.sha2(lower_ascii(F.col("_text")), 256)))
        .drop("_text", "_prefix"), "exact-hashes")

    suspects = hashed.filter("maybe")
    # Stored, so that the join below deals out its rows itself and can split a very large group.
    groups = stored(suspects.groupBy("_content").agg(F.max("_id").alias("keep_id"),
                                                     F.count(F.lit(1)).alias("group_size"))
                    .filter("group_size > 1"), "exact-groups")
    found = suspects.join(groups, "_content", "left")
    alone = hashed.filter("not maybe").withColumns(
        {"keep_id": F.col("_id"), "group_size": F.lit(1).cast("long")})
    return found.unionByName(alone).select(
        F.col("_id").alias(id_column),
        F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(F.col("_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("keep_id").isNull() | F.col("_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        *(F.col(f"_carry_{name}").alias(name) for name in carry))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate groups of the document table, with the SHA-256 of each lower-cased text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digest = F.sha2(lower_ascii(whole_text("text")), 256)
    return exact_duplicates(docs.select("doc_id", "text", digest.alias("text_sha256")),
                            carry=["text_sha256"])


# What exact_duplicate_documents returns, as DuckDB SQL over the document table.
EXACT_DUPLICATE_DOCUMENTS_SQL = """
WITH texts AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""
