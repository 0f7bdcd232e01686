"""Bursts in the endless review feed: businesses that get many reviews within a day.

Only lines that arrive within a day of their review's date count. So once the feed has seen a
date, no line that is more than a day older can count any more, and Spark forgets the lines and
windows up to there: the state covers about two days of reviews, however long the feed runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reviewlens.functions.dates import utc_epoch_micros
from reviewlens.streaming.aggregates import latest_per_group
from reviewlens.streaming.feed import classify_lines

ON_TIME_HOURS = 24
WINDOW, SLIDE = "24 hours", "6 hours"


def on_time_reviews(lines: DataFrame) -> DataFrame:
    """Valid lines that name a business and arrive within a day of their date, each different line once."""
    written = utc_epoch_micros("date")
    age = F.unix_micros("arrived_at") - written
    valid = classify_lines(lines).filter(
        F.col("reason").isNull() & F.col("business_id").isNotNull() & age.between(0, ON_TIME_HOURS * 3_600_000_000))
    # A second more than the limit, as Spark drops what equals the watermark.
    return (valid.select("business_id", "stars", F.timestamp_micros(written).alias("written_at"),
                         F.sha2("value", 256).alias("line"))
            .withWatermark("written_at", f"{ON_TIME_HOURS * 3600 + 1} seconds").dropDuplicates(["line", "written_at"]))


def burst_counts(lines: DataFrame) -> DataFrame:
    """Reviews of each business in day-long windows that start every six hours."""
    return (on_time_reviews(lines).groupBy("business_id", F.window("written_at", WINDOW, SLIDE).alias("window"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars"))
            .select("business_id", F.col("window.start").alias("window_start"), "n_reviews", "mean_stars"))


def final_bursts(spark: SparkSession, output_dir: str, least: int = 3) -> DataFrame:
    """Windows with at least ``least`` reviews, those that are still open included."""
    return latest_per_group(spark, output_dir, ["business_id", "window_start"],
                            "business_id string, window_start timestamp, n_reviews bigint, mean_stars double"
                            ).filter(F.col("n_reviews") >= least)
