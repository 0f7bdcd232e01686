"""What was known at the time: the rating a business had when a review was written, and active reviewers by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reviewlens.functions.dates import review_time_key, utc_epoch_micros
from reviewlens.session import stored

DAY = 86_400_000_000
# 2 ** 14 registers: a standard error of 0.8%, and exact counts while they are small.
SKETCH_BITS = 14


def rating_when_written(review: DataFrame) -> DataFrame:
    """The mean rating that each review's business had just before the review was written.

    An edit replaces the earlier version of its review from then on. Each version is turned into what
    it adds to the business's number of reviews and sum of stars. These are summed up over days first
    and then within a day, so a business with very many reviews is spread over as many tasks as it has days.

    Columns: ``business_id``, ``review_id``, ``written_at`` and ``stars`` of the first version, ``n_before``
    and ``rating_before`` (null if there were no reviews).
    """
    versions = (review.filter("stars is not null")
                .groupBy("business_id", "review_id", review_time_key("date").alias("written_at"))
                .agg(F.min("stars").alias("stars")).filter("written_at != ''"))
    earlier = F.lag("stars").over(Window.partitionBy("business_id", "review_id").orderBy("written_at"))
    at = utc_epoch_micros("written_at")
    changes = stored(versions.withColumn("replaced", earlier).select(
        "business_id", "review_id", "written_at", "stars", at.alias("at"), F.floor(at / DAY).alias("day"),
        F.col("replaced").isNull().cast("int").alias("new"),
        (F.col("stars") - F.coalesce("replaced", F.lit(0.0))).alias("more")), "rating-changes")

    days = Window.partitionBy("business_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (changes.groupBy("business_id", "day").agg(F.sum("new").alias("new"), F.sum("more").alias("more"))
              .select("business_id", "day", F.sum("new").over(days).alias("n_days"), F.sum("more").over(days).alias("sum_days")))
    today = Window.partitionBy("business_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    n = F.coalesce("n_days", F.lit(0)) + F.coalesce("n_today", F.lit(0))
    total = F.coalesce("sum_days", F.lit(0.0)) + F.coalesce("sum_today", F.lit(0.0))
    return (changes.withColumn("n_today", F.sum("new").over(today)).withColumn("sum_today", F.sum("more").over(today))
            .filter("new = 1").join(before, ["business_id", "day"])
            .select("business_id", "review_id", "written_at", "stars", n.alias("n_before"),
                    F.when(n > 0, total / n).alias("rating_before")))


def daily_reviewers(review: DataFrame) -> DataFrame:
    """One row per day of a valid review date: ``day`` and ``reviewers``, a sketch of the different users."""
    day = F.to_date(F.substring(review_time_key("date"), 1, 10))
    return (review.select(F.when(review_time_key("date") != "", day).alias("day"), "user_id").filter("day is not null")
            .groupBy("day").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("reviewers")))


def add_daily_reviewers(review: DataFrame, folder: str) -> None:
    """Add reviews to the stored daily sketches; what is there already isn't read."""
    daily_reviewers(review).write.mode("append").parquet(folder)


def active_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Different users of each day, of the 7 and 30 days that end with it, and of all days so far.

    Only the stored sketches are read, at most one for each day and each time reviews were added.
    """
    daily = spark.read.parquet(folder).groupBy("day").agg(F.hll_union_agg("reviewers").alias("reviewers"))
    by_day = Window.orderBy(F.unix_date("day"))

    def users(first: int, name: str):
        return F.hll_sketch_estimate(F.hll_union_agg("reviewers").over(by_day.rangeBetween(first, 0))).alias(name)

    return daily.select("day", F.hll_sketch_estimate("reviewers").alias("users_1_day"), users(-6, "users_7_days"),
                        users(-29, "users_30_days"), users(Window.unboundedPreceding, "users_ever"))
