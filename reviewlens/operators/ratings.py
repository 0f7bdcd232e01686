"""Review ratings against listed ratings.

Per-business and per-user means are plain grouped aggregations: Spark combines
them map-side, so a business holding a tenth of all reviews costs one partial
row per task. Joins happen only after aggregation, where both sides are keyed
by business_id and already hash-partitioned on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.formatting import percent_of

GAP_TOLERANCE = 1e-9


def mean_rating_by_business(review: DataFrame) -> DataFrame:
    """Mean of non-NULL stars and their count per business_id in review."""
    return review.groupBy("business_id").agg(
        F.avg("stars").alias("review_rating"),
        F.count("stars").alias("n_reviews"))


def mean_rating_by_user(review: DataFrame) -> DataFrame:
    return review.groupBy("user_id").agg(
        F.avg("stars").alias("review_rating"),
        F.count("stars").alias("n_reviews"))


def listed_rating_by_business(business: DataFrame) -> DataFrame:
    """Mean listed stars per business_id; repeated listings are averaged in."""
    return business.groupBy("business_id").agg(F.avg("stars").alias("listed_rating"))


def rating_full_join(review: DataFrame, business: DataFrame) -> DataFrame:
    """Per-business review mean beside listed mean, ids from either side kept.

    The key is coalesced from both sides, so a business without reviews keeps
    its id.
    """
    left = mean_rating_by_business(review).select(
        F.col("business_id").alias("_rid"), "review_rating")
    right = listed_rating_by_business(business).select(
        F.col("business_id").alias("_bid"), "listed_rating")
    joined = left.join(right, F.col("_rid") == F.col("_bid"), "full")
    return joined.select(F.coalesce("_rid", "_bid").alias("business_id"),
                         "review_rating", "listed_rating")


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, as numbers.

    All columns are summarised in one aggregation pass, then unpivoted.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__stddev"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"),
                     F.col(f"{c}__n").cast("long").alias("n"),
                     F.col(f"{c}__mean").cast("double").alias("mean"),
                     F.col(f"{c}__stddev").cast("double").alias("stddev"),
                     F.col(f"{c}__min").cast("double").alias("min"),
                     F.col(f"{c}__max").cast("double").alias("max")) for c in columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def describe_ratings(review: DataFrame, business: DataFrame) -> DataFrame:
    return describe_columns(rating_full_join(review, business), ["review_rating", "listed_rating"])


def rating_gaps(review: DataFrame, business: DataFrame) -> DataFrame:
    """(business_id, gap) for ids where both means are non-NULL."""
    joined = mean_rating_by_business(review).join(listed_rating_by_business(business), "business_id")
    return (joined.filter(F.col("review_rating").isNotNull() & F.col("listed_rating").isNotNull())
            .select("business_id", (F.col("review_rating") - F.col("listed_rating")).alias("gap")))


def signed_rating_gap(review: DataFrame, business: DataFrame) -> DataFrame:
    """Direction of the skew over businesses with both ratings."""
    gap = F.col("gap")
    return rating_gaps(review, business).agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.avg(gap).alias("mean_gap"),
        F.count_if(gap < -GAP_TOLERANCE).alias("n_below"),
        F.count_if(F.abs(gap) <= GAP_TOLERANCE).alias("n_equal"),
        F.count_if(gap > GAP_TOLERANCE).alias("n_above"))


def rating_polarization(review: DataFrame) -> DataFrame:
    """Share of non-NULL ratings at each star value; 1 and 5 are extremes."""
    counts = (review.filter(F.col("stars").isNotNull())
              .groupBy("stars").agg(F.count(F.lit(1)).alias("n")))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # At most one row per distinct star value reaches the window.
    return counts.select(
        "stars", "n", percent_of("n", F.sum("n").over(everything)).alias("percent"),
        F.col("stars").isin(1.0, 5.0).alias("is_extreme"))


def listed_rating_by_state(business: DataFrame) -> DataFrame:
    """Per stored state value: listings and listed-star statistics."""
    return business.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("stars").alias("n_rated"),
        F.avg("stars").alias("mean_stars"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"))


def user_rating_deviation(review: DataFrame, business: DataFrame) -> DataFrame:
    """Per author: mean of (stars - listed rating of the business).

    Reviews are first reduced to (user, business) sums, which bounds the rows a
    hot business brings into the join to one per distinct author.
    """
    listed = listed_rating_by_business(business).filter(F.col("listed_rating").isNotNull())
    per_pair = (review.filter(F.col("stars").isNotNull())
                .groupBy("user_id", "business_id")
                .agg(F.count(F.lit(1)).alias("cnt"), F.sum("stars").alias("total")))
    joined = per_pair.join(listed, "business_id")
    return joined.groupBy("user_id").agg(
        F.sum("cnt").alias("n_reviews"),
        (F.sum(F.col("total") - F.col("cnt") * F.col("listed_rating")) / F.sum("cnt")).alias("mean_gap"))


def elite_rating_deviation(review: DataFrame, users: DataFrame, business: DataFrame) -> DataFrame:
    """Per elite flag: gap between review stars and the business's listed rating.

    Reviews are joined to user flags, then reduced to (business, flag, stars)
    counts - at most ten rows per business - before meeting listed ratings.
    """
    from reviewlens.operators.elite import user_flags
    listed = listed_rating_by_business(business).filter(F.col("listed_rating").isNotNull())
    rated = review.filter(F.col("stars").isNotNull()).select("user_id", "business_id", "stars")
    per_user = rated.groupBy("user_id", "business_id", "stars").agg(F.count(F.lit(1)).alias("cnt"))
    flagged = per_user.join(user_flags(users), "user_id")
    per_business = (flagged.groupBy("business_id", "is_elite", "stars")
                    .agg(F.sum("cnt").alias("cnt")))
    gap = F.col("stars") - F.col("listed_rating")
    joined = per_business.join(listed, "business_id")
    return joined.groupBy("is_elite").agg(
        F.sum("cnt").alias("n_reviews"),
        (F.sum(gap * F.col("cnt")) / F.sum("cnt")).alias("mean_gap"),
        (F.sum(F.abs(gap) * F.col("cnt")) / F.sum("cnt")).alias("mean_abs_gap"))


def rating_distribution_by_elite(review: DataFrame, users: DataFrame) -> DataFrame:
    """Share of each star value within the elite and non-elite cohorts.

    Reviews are pre-aggregated to (user, stars) counts before the join, so the
    hottest author contributes at most five rows to it.
    """
    from reviewlens.operators.elite import user_flags
    per_user = (review.filter(F.col("stars").isNotNull())
                .groupBy("user_id", "stars").agg(F.count(F.lit(1)).alias("cnt")))
    counts = (per_user.join(user_flags(users), "user_id")
              .groupBy("is_elite", "stars").agg(F.sum("cnt").alias("n_reviews")))
    cohort = Window.partitionBy("is_elite")
    return counts.select("is_elite", "stars", "n_reviews",
                         percent_of("n_reviews", F.sum("n_reviews").over(cohort)).alias("percent"))


def category_rating_summary(review: DataFrame, business: DataFrame) -> DataFrame:
    """Per clean category: businesses, reviewed businesses, mean review and
    listed ratings and their mean gap, every business weighted once."""
    from reviewlens.operators.categories import business_categories
    ratings = rating_full_join(review, business)
    joined = business_categories(business).join(ratings, "business_id", "left")
    both = F.col("review_rating").isNotNull() & F.col("listed_rating").isNotNull()
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.count("review_rating").alias("n_reviewed"),
        F.avg("review_rating").alias("mean_review_rating"),
        F.avg("listed_rating").alias("mean_listed_rating"),
        F.avg(F.when(both, F.col("review_rating") - F.col("listed_rating"))).alias("mean_gap"))


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def listed_rating_by_open_days(business: DataFrame) -> DataFrame:
    """Per number of weekdays with listed opening hours (0 to 7, NULL hours
    counting 0): listings, rated listings and listed-star statistics."""
    open_days = sum((F.col(f"hours.{d}").isNotNull() & (F.trim(F.col(f"hours.{d}")) != "")).cast("int")
                    for d in WEEKDAYS)
    days = F.coalesce(open_days, F.lit(0)).alias("open_days")
    return business.groupBy(days).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("stars").alias("n_rated"),
        F.avg("stars").alias("mean_stars"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"))
