"""Review volume over time, and elite-year cohorts against dated reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.dates import review_month, review_year
from reviewlens.functions.lists import clean_tokens


def monthly_review_volume(review: DataFrame) -> DataFrame:
    """Rows, distinct businesses and users, and mean stars per 'YYYY-MM'."""
    dated = review.filter(F.col("date").isNotNull()).withColumn("month", review_month("date"))
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("stars").alias("mean_stars"))


def reviews_by_year(review: DataFrame) -> DataFrame:
    """Rows, distinct businesses, rated rows and mean stars per year."""
    dated = review.filter(F.col("date").isNotNull()).withColumn("year", review_year("date"))
    return dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.count("stars").alias("n_rated"),
        F.avg("stars").alias("mean_stars"))


def elite_year_cohorts(users: DataFrame, review: DataFrame) -> DataFrame:
    """Per clean elite year: its holders, and their reviews dated in that year.

    Reviews are first reduced to per (user, year) sums - combined map-side, so a
    hot author costs one row per year - and then matched to elite years.
    """
    holders = users.select("user_id", F.explode(clean_tokens("elite")).alias("year"))
    per_user_year = (review.filter(F.col("date").isNotNull())
                     .groupBy("user_id", review_year("date").alias("year"))
                     .agg(F.count(F.lit(1)).alias("rows"), F.count("stars").alias("rated"),
                          F.sum("stars").alias("stars_sum")))
    matched = (holders.join(per_user_year, ["user_id", "year"], "left")
               .groupBy("year").agg(
                   F.count(F.lit(1)).alias("n_elite_users"),
                   F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_reviews"),
                   F.try_divide(F.sum("stars_sum"), F.sum("rated")).alias("mean_stars")))
    return matched


def review_text_length_by_rating(review: DataFrame) -> DataFrame:
    """Per star value: reviews with text, and the mean, minimum and maximum
    length of the whole text in characters and in words (runs of
    non-white-space). Rows with NULL stars or NULL text are left out."""
    rows = (review.filter(F.col("stars").isNotNull() & F.col("text").isNotNull())
            .select("stars", F.length("text").alias("chars"),
                    F.regexp_count("text", F.lit(r"\S+")).alias("words")))
    return rows.groupBy("stars").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("chars").alias("mean_chars"), F.min("chars").cast("long").alias("min_chars"),
        F.max("chars").cast("long").alias("max_chars"),
        F.avg("words").alias("mean_words"), F.min("words").cast("long").alias("min_words"),
        F.max("words").cast("long").alias("max_words"))


def elite_review_share_by_year(users: DataFrame, review: DataFrame) -> DataFrame:
    """Per review year: reviews, those written by users elite in that year
    (clean elite years), and their share in percent.

    Reviews are reduced to per (user, year) counts before meeting the elite
    years, so a prolific author adds one row per year to the join.
    """
    holders = users.select("user_id", F.explode(clean_tokens("elite")).alias("year"))
    per_user_year = (review.filter(F.col("date").isNotNull())
                     .groupBy("user_id", review_year("date").alias("year"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    flagged = per_user_year.join(holders.withColumn("_elite", F.lit(True)), ["user_id", "year"], "left")
    per_year = flagged.groupBy("year").agg(
        F.sum("rows").alias("n_reviews"),
        F.coalesce(F.sum(F.when(F.col("_elite"), F.col("rows"))), F.lit(0)).alias("n_elite_reviews"))
    return per_year.select("year", F.col("n_reviews").cast("long"), F.col("n_elite_reviews").cast("long"),
                           (F.col("n_elite_reviews") * 100.0 / F.col("n_reviews")).alias("percent"))


def category_rating_trend(business: DataFrame, review: DataFrame) -> DataFrame:
    """Per clean category and review year: reviews, rated reviews and mean stars.

    Reviews are first reduced to per (business, year) sums, combined map-side,
    so the hot business adds one row per year before meeting its categories.
    """
    from reviewlens.operators.categories import business_categories
    per_business_year = (review.filter(F.col("date").isNotNull())
                         .groupBy("business_id", review_year("date").alias("year"))
                         .agg(F.count(F.lit(1)).alias("rows"), F.count("stars").alias("rated"),
                              F.sum("stars").alias("stars_sum")))
    joined = business_categories(business).join(per_business_year, "business_id")
    return joined.groupBy("category", "year").agg(
        F.sum("rows").cast("long").alias("n_reviews"),
        F.sum("rated").cast("long").alias("n_rated"),
        F.try_divide(F.sum("stars_sum"), F.sum("rated")).alias("mean_stars"))


def user_cohort_activity(users: DataFrame, review: DataFrame) -> DataFrame:
    """Per sign-up year and review year: cohort size, users of the cohort who
    wrote a review dated in that year, and their share in percent.

    Reviews are reduced to distinct (user, year) pairs before the join, so a
    prolific author counts once per year.
    """
    cohorts = users.select("user_id", review_year("member_since").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (review.filter(F.col("date").isNotNull())
              .select("user_id", review_year("date").alias("year")).distinct())
    counts = (cohorts.join(active, "user_id").groupBy("cohort", "year")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return counts.join(sizes, "cohort").select(
        "cohort", "year", F.col("cohort_users").cast("long"), F.col("active_users").cast("long"),
        (F.col("active_users") * 100.0 / F.col("cohort_users")).alias("percent"))
