"""Running aggregates over the current version of every review in the feed.

A review can be edited: a later valid line with the same review_id replaces
the earlier one (latest arrived_at, then largest line_no). Keyed streaming
state per review_id holds its current version and turns every replacement
into a change stream: a retraction (-1) of the old version and an insertion
(+1) of the new one. Aggregates are sums over these signed changes, so they
always describe the current versions, late lines included.

Aggregated groups are written each micro-batch as a changelog partition
(``batch_id=N``); a replayed batch that was written completely is skipped, so
the sink is idempotent; the final result is the latest row per group.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from reviewlens.functions.dates import review_day, utc_epoch_micros
from reviewlens.functions.lists import clean_tokens
from reviewlens.session import path_exists
from reviewlens.streaming.feed import classify_lines

VERSION_FIELDS = [
    StructField("review_id", StringType()), StructField("business_id", StringType()),
    StructField("stars", DoubleType()), StructField("date", StringType()),
    StructField("arrived_us", LongType()), StructField("line_no", LongType()),
]
CHANGE_SCHEMA = StructType([StructField("sign", IntegerType()), *VERSION_FIELDS])
STATE_SCHEMA = StructType([f for f in VERSION_FIELDS if f.name != "review_id"])
VERSION_COLUMNS = [f.name for f in VERSION_FIELDS]


# The state functions below run in Python workers; shipping them by value means
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _track_current(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Replace the review's current version if a newer line arrived.

    Chunks are scanned one at a time keeping only the newest line, so a review
    edited any number of times needs one chunk of memory.
    """
    newest = None
    for chunk in batches:
        if chunk.empty:
            continue
        top = chunk.sort_values(["arrived_us", "line_no"]).iloc[-1]
        if newest is None or (top["arrived_us"], top["line_no"]) > (newest["arrived_us"], newest["line_no"]):
            newest = top
    if newest is None:
        return
    old = state.get if state.exists else None
    if old is not None and (old[3], old[4]) >= (newest["arrived_us"], newest["line_no"]):
        return
    rows = []
    if old is not None:
        rows.append({"sign": -1, "review_id": key[0], "business_id": old[0], "stars": old[1],
                     "date": old[2], "arrived_us": old[3], "line_no": old[4]})
    rows.append({"sign": 1, **{c: newest[c] for c in VERSION_COLUMNS}})
    state.update((newest["business_id"], None if pd.isna(newest["stars"]) else float(newest["stars"]),
                  newest["date"], int(newest["arrived_us"]), int(newest["line_no"])))
    yield pd.DataFrame(rows, columns=["sign", *VERSION_COLUMNS])


def version_changes(lines: DataFrame) -> DataFrame:
    """Signed changes of the current version per review_id, from feed lines."""
    valid = classify_lines(lines).filter(F.col("reason").isNull())
    versions = valid.select("review_id", "business_id", "stars", "date",
                            F.unix_micros("arrived_at").alias("arrived_us"), "line_no")
    return versions.groupBy("review_id").applyInPandasWithState(
        _track_current, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def business_rating_changes(changes: DataFrame) -> DataFrame:
    rated = F.col("stars").isNotNull()
    return changes.groupBy("business_id").agg(
        F.sum("sign").alias("n_reviews"),
        F.sum(F.when(rated, F.col("sign")).otherwise(0)).alias("n_rated"),
        F.sum(F.when(rated, F.col("sign") * F.col("stars")).otherwise(0.0)).alias("stars_sum"))


def daily_count_changes(changes: DataFrame, late_after_hours: int = 24) -> DataFrame:
    dated = changes.filter(F.col("date").isNotNull())
    late = (F.col("arrived_us") - utc_epoch_micros("date")) > late_after_hours * 3_600_000_000
    return dated.groupBy(review_day("date").alias("day")).agg(
        F.sum("sign").alias("n_reviews"),
        F.sum(F.when(late, F.col("sign")).otherwise(0)).alias("n_late"))


def category_count_changes(changes: DataFrame, business: DataFrame) -> DataFrame:
    """Changes joined to static clean categories per business, then summed."""
    cats = (business.select("business_id", F.explode(clean_tokens("categories")).alias("category"))
            .distinct())
    return changes.join(cats, "business_id").groupBy("category").agg(F.sum("sign").alias("n_reviews"))


def start_changelog(aggregated: DataFrame, output_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Write updated groups of each micro-batch to ``output_dir/batch_id=N``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{output_dir}/batch_id={batch_id}"
        if path_exists(batch.sparkSession, f"{target}/_SUCCESS"):
            return  # a replay of a batch that was written completely
        # Replaces only a partial attempt at this same batch.
        batch.write.mode("overwrite").parquet(target)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_per_group(spark: SparkSession, output_dir: str, keys: list[str],
                     empty_schema: str) -> DataFrame:
    """The newest changelog row of every group (none if no batch was written)."""
    if not path_exists(spark, output_dir):
        return spark.createDataFrame([], empty_schema)
    log = spark.read.parquet(output_dir)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
            .select(*keys, "_v.*"))


def final_business_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    latest = latest_per_group(spark, output_dir, ["business_id"],
                              "business_id string, n_reviews long, n_rated long, stars_sum double"
                              ).filter(F.col("n_reviews") > 0)
    return latest.select("business_id", F.col("n_reviews").cast("long"), F.col("n_rated").cast("long"),
                         F.when(F.col("n_rated") > 0, F.col("stars_sum") / F.col("n_rated")).alias("mean_stars"))


def final_daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    latest = latest_per_group(spark, output_dir, ["day"], "day string, n_reviews long, n_late long"
                              ).filter(F.col("n_reviews") > 0)
    return latest.select("day", F.col("n_reviews").cast("long"), F.col("n_late").cast("long"))


def final_category_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    latest = latest_per_group(spark, output_dir, ["category"], "category string, n_reviews long"
                              ).filter(F.col("n_reviews") > 0)
    return latest.select("category", F.col("n_reviews").cast("long"))

