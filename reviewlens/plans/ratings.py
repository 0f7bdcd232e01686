"""Rating jobs: review means against listed ratings, volumes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import activity
from reviewlens.operators import ratings as ops
from reviewlens.sources import read_table


def _review(spark, data_dir):
    return read_table(spark, data_dir, "review")


def _business(spark, data_dir):
    return read_table(spark, data_dir, "business")


def mean_rating_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review stars and rated-review count per business_id in review."""
    return ops.mean_rating_by_business(_review(spark, data_dir))


def mean_rating_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review stars and rated-review count per author."""
    return ops.mean_rating_by_user(_review(spark, data_dir))


def listed_rating_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listed rating per business_id, repeated listings averaged."""
    return ops.listed_rating_by_business(_business(spark, data_dir))


def rating_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-business review mean beside listed rating, ids from either side kept."""
    return ops.rating_full_join(_review(spark, data_dir), _business(spark, data_dir))


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of per-business review and listed ratings."""
    return ops.describe_ratings(_review(spark, data_dir), _business(spark, data_dir))


def signed_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction of the gap between per-business review means and listed ratings."""
    return ops.signed_rating_gap(_review(spark, data_dir), _business(spark, data_dir))


def rating_polarization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews at each star value, extremes marked."""
    return ops.rating_polarization(_review(spark, data_dir))


def listed_rating_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored state: listings and listed-rating statistics."""
    return ops.listed_rating_by_state(_business(spark, data_dir))


def user_rating_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: mean of stars minus the business's listed rating."""
    return ops.user_rating_deviation(_review(spark, data_dir), _business(spark, data_dir))


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean category: businesses, reviewed ones, and mean review and listed ratings."""
    return ops.category_rating_summary(_review(spark, data_dir), _business(spark, data_dir))


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, businesses, authors and mean stars per review month."""
    return activity.monthly_review_volume(_review(spark, data_dir))


def reviews_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, businesses, rated reviews and mean stars per review year."""
    return activity.reviews_by_year(_review(spark, data_dir))


def review_text_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long reviews are, in characters and words, at each star value."""
    return activity.review_text_length_by_rating(_review(spark, data_dir))


def listed_rating_by_open_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed ratings by the number of weekdays a listing gives opening hours for."""
    return ops.listed_rating_by_open_days(_business(spark, data_dir))


def category_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean stars per clean category and review year."""
    return activity.category_rating_trend(_business(spark, data_dir), _review(spark, data_dir))


def user_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sign-up cohort of users writing reviews in each year."""
    return activity.user_cohort_activity(read_table(spark, data_dir, "users"), _review(spark, data_dir))


def approx_distinct_reviewers_per_business(spark: SparkSession, data_dir: str,
                                           lg_k: int = 14) -> DataFrame:
    """Estimated distinct authors per reviewed business.

    Each business keeps a mergeable HyperLogLog sketch (about 0.8% standard
    error, sparse while small), combined map-side, so the hot business costs
    one sketch per task instead of a shuffle of its authors.
    """
    from reviewlens.operators.categories import approx_distinct
    return _review(spark, data_dir).groupBy("business_id").agg(
        approx_distinct("user_id", lg_k).alias("n_users"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str,
                            probabilities=(0.25, 0.5, 0.75, 0.9),
                            accuracy: int = 2000) -> DataFrame:
    """Approximate quantiles of per-business mean review rating.

    ``percentile_approx`` keeps a bounded, mergeable sketch (rank error at most
    N / accuracy), so no task ever holds all values.
    """
    from pyspark.sql import functions as F
    means = ops.mean_rating_by_business(_review(spark, data_dir)).filter(
        F.col("review_rating").isNotNull())
    qs = means.agg(F.percentile_approx("review_rating", list(probabilities), accuracy).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("q"),
        "value")


_REVIEW_MEANS = "SELECT business_id, avg(stars) AS review_rating, count(stars) AS n_reviews FROM review GROUP BY business_id"
_LISTED = "SELECT business_id, avg(stars) AS listed_rating FROM business GROUP BY business_id"
_FULL = f"""SELECT coalesce(r.business_id, l.business_id) AS business_id, r.review_rating, l.listed_rating
FROM ({_REVIEW_MEANS}) r FULL OUTER JOIN ({_LISTED}) l ON r.business_id = l.business_id"""

MEAN_RATING_BY_BUSINESS_SQL = _REVIEW_MEANS

MEAN_RATING_BY_USER_SQL = "SELECT user_id, avg(stars) AS review_rating, count(stars) AS n_reviews FROM review GROUP BY user_id"

LISTED_RATING_BY_BUSINESS_SQL = _LISTED

RATING_FULL_JOIN_SQL = _FULL

DESCRIBE_RATINGS_SQL = f"""
SELECT 'review_rating' AS column, count(review_rating) AS n, avg(review_rating) AS mean,
       stddev_samp(review_rating) AS stddev, min(review_rating) AS min, max(review_rating) AS max FROM ({_FULL})
UNION ALL
SELECT 'listed_rating', count(listed_rating), avg(listed_rating), stddev_samp(listed_rating),
       min(listed_rating), max(listed_rating) FROM ({_FULL})
"""

SIGNED_RATING_GAP_SQL = f"""
WITH g AS (SELECT review_rating - listed_rating AS gap FROM ({_FULL})
           WHERE review_rating IS NOT NULL AND listed_rating IS NOT NULL)
SELECT count(*) AS n_businesses, avg(gap) AS mean_gap,
       count(*) FILTER (WHERE gap < -1e-9) AS n_below,
       count(*) FILTER (WHERE abs(gap) <= 1e-9) AS n_equal,
       count(*) FILTER (WHERE gap > 1e-9) AS n_above
FROM g
"""

RATING_POLARIZATION_SQL = """
WITH c AS (SELECT stars, count(*) AS n FROM review WHERE stars IS NOT NULL GROUP BY stars)
SELECT stars, n, 100.0 * n / sum(n) OVER () AS percent, stars IN (1.0, 5.0) AS is_extreme FROM c
"""

LISTED_RATING_BY_STATE_SQL = """
SELECT state, count(*) AS n_rows, count(stars) AS n_rated, avg(stars) AS mean_stars,
       min(stars) AS min_stars, max(stars) AS max_stars
FROM business GROUP BY state
"""

USER_RATING_DEVIATION_SQL = f"""
SELECT r.user_id, count(*) AS n_reviews, avg(r.stars - l.listed_rating) AS mean_gap
FROM review r JOIN ({_LISTED}) l ON r.business_id = l.business_id
WHERE r.stars IS NOT NULL AND l.listed_rating IS NOT NULL
GROUP BY r.user_id
"""

CATEGORY_RATING_SUMMARY_SQL = f"""
WITH pairs AS (SELECT DISTINCT business_id, category FROM (
  SELECT business_id, trim(unnest(string_split(categories, ','))) AS category FROM business)
  WHERE category <> ''),
j AS (SELECT p.category, f.review_rating, f.listed_rating FROM pairs p LEFT JOIN ({_FULL}) f ON p.business_id = f.business_id)
SELECT category, count(*) AS n_businesses, count(review_rating) AS n_reviewed,
       avg(review_rating) AS mean_review_rating, avg(listed_rating) AS mean_listed_rating,
       avg(review_rating - listed_rating) AS mean_gap
FROM j GROUP BY category
"""

MONTHLY_REVIEW_VOLUME_SQL = """
SELECT substr(date, 1, 7) AS month, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       count(DISTINCT user_id) AS n_users, avg(stars) AS mean_stars
FROM review WHERE date IS NOT NULL GROUP BY 1
"""

REVIEWS_BY_YEAR_SQL = """
SELECT substr(date, 1, 4) AS year, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       count(stars) AS n_rated, avg(stars) AS mean_stars
FROM review WHERE date IS NOT NULL GROUP BY 1
"""

REVIEW_TEXT_LENGTH_BY_RATING_SQL = """
WITH r AS (SELECT stars, length(text) AS chars, len(regexp_extract_all(text, '\\S+')) AS words
           FROM review WHERE stars IS NOT NULL AND text IS NOT NULL)
SELECT stars, count(*) AS n_reviews, avg(chars) AS mean_chars, min(chars) AS min_chars, max(chars) AS max_chars,
       avg(words) AS mean_words, min(words) AS min_words, max(words) AS max_words
FROM r GROUP BY stars
"""

LISTED_RATING_BY_OPEN_DAYS_SQL = """
WITH d AS (SELECT stars,
  coalesce(CAST(hours.Monday IS NOT NULL AND trim(hours.Monday) <> '' AS INTEGER)
   + CAST(hours.Tuesday IS NOT NULL AND trim(hours.Tuesday) <> '' AS INTEGER)
   + CAST(hours.Wednesday IS NOT NULL AND trim(hours.Wednesday) <> '' AS INTEGER)
   + CAST(hours.Thursday IS NOT NULL AND trim(hours.Thursday) <> '' AS INTEGER)
   + CAST(hours.Friday IS NOT NULL AND trim(hours.Friday) <> '' AS INTEGER)
   + CAST(hours.Saturday IS NOT NULL AND trim(hours.Saturday) <> '' AS INTEGER)
   + CAST(hours.Sunday IS NOT NULL AND trim(hours.Sunday) <> '' AS INTEGER), 0) AS open_days
  FROM business)
SELECT open_days, count(*) AS n_rows, count(stars) AS n_rated, avg(stars) AS mean_stars,
       min(stars) AS min_stars, max(stars) AS max_stars
FROM d GROUP BY open_days
"""

CATEGORY_RATING_TREND_SQL = """
WITH pairs AS (SELECT DISTINCT business_id, category FROM (
  SELECT business_id, trim(unnest(string_split(categories, ','))) AS category FROM business)
  WHERE category <> '')
SELECT p.category, substr(r.date, 1, 4) AS year, count(*) AS n_reviews, count(r.stars) AS n_rated,
       avg(r.stars) AS mean_stars
FROM pairs p JOIN review r ON p.business_id = r.business_id
WHERE r.date IS NOT NULL
GROUP BY 1, 2
"""

USER_COHORT_ACTIVITY_SQL = """
WITH c AS (SELECT user_id, substr(member_since, 1, 4) AS cohort FROM users),
s AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY cohort),
a AS (SELECT DISTINCT user_id, substr(date, 1, 4) AS year FROM review WHERE date IS NOT NULL)
SELECT c.cohort, a.year, s.cohort_users, count(*) AS active_users, 100.0 * count(*) / s.cohort_users AS percent
FROM c JOIN a ON c.user_id = a.user_id JOIN s ON c.cohort = s.cohort
GROUP BY c.cohort, a.year, s.cohort_users
"""
