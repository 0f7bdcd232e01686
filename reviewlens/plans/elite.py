"""Elite-user jobs over the user profiles (and reviews where stated)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import activity
from reviewlens.operators import elite as ops
from reviewlens.operators import ratings
from reviewlens.sources import read_table


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users")


def elite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elite and non-elite cohorts, counting elite years as stored."""
    return ops.elite_summary(_users(spark, data_dir))


def elite_summary_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elite and non-elite cohorts with tidy year lists, every user kept."""
    return ops.elite_summary_clean(_users(spark, data_dir))


def elite_pie_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elite and non-elite shares of users, labelled, with one-decimal captions."""
    return ops.elite_pie_series(_users(spark, data_dir))


def elite_year_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user and raw elite-year token."""
    return ops.elite_year_association(_users(spark, data_dir))


def elite_year_association_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, year) pairs of trimmed, non-blank elite years."""
    return ops.elite_year_association_clean(_users(spark, data_dir))


def users_elite_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every users column once per raw elite-year token."""
    return ops.users_elite_exploded(_users(spark, data_dir))


def elite_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elite years (tokens as stored) and elite flag per user with a list."""
    return ops.elite_tenure(_users(spark, data_dir))


def elite_tenure_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct elite years and flag for every user."""
    return ops.elite_tenure_clean(_users(spark, data_dir))


def users_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with an elite list, numbered by elite years, longest first."""
    return ops.users_by_tenure(_users(spark, data_dir))


def top_elite_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users with the most elite years."""
    return ops.top_elite_users(_users(spark, data_dir), 5)


def user_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: elite tenure beside profile counters, with short compliment names."""
    return ops.user_profile_join(_users(spark, data_dir))


def elite_rating_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per elite flag: review stars against the business's listed rating."""
    return ratings.elite_rating_deviation(read_table(spark, data_dir, "review"),
                                          _users(spark, data_dir),
                                          read_table(spark, data_dir, "business"))


def rating_distribution_by_elite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each star value within the elite and non-elite cohorts."""
    return ratings.rating_distribution_by_elite(read_table(spark, data_dir, "review"),
                                                _users(spark, data_dir))


def elite_year_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per elite year: its holders and their reviews dated in that year."""
    return activity.elite_year_cohorts(_users(spark, data_dir), read_table(spark, data_dir, "review"))


# Raw tenure: token count as stored; NULL elite has no tenure.
_RAW_TENURE = """SELECT user_id, name, CAST(len(string_split(elite, ',')) AS BIGINT) AS elite_years
FROM users WHERE elite IS NOT NULL"""
# Clean tenure: distinct trimmed non-empty tokens; every user kept.
_CLEAN_TENURE = """SELECT u.user_id, u.name, CAST(count(DISTINCT t.y) AS BIGINT) AS elite_years
FROM users u LEFT JOIN (
  SELECT user_id, trim(unnest(string_split(elite, ','))) AS y FROM users) t
  ON u.user_id = t.user_id AND t.y <> ''
GROUP BY u.user_id, u.name"""


def _summary_sql(tenure: str, threshold: int) -> str:
    return f"""
WITH t AS (SELECT elite_years, CAST(CASE WHEN elite_years > {threshold} THEN 1 ELSE 0 END AS INTEGER) AS is_elite FROM ({tenure})),
c AS (SELECT is_elite, count(*) AS n_users, avg(elite_years) AS mean_years,
             min(elite_years) AS min_years, max(elite_years) AS max_years FROM t GROUP BY is_elite)
SELECT is_elite, n_users, mean_years, min_years, max_years,
       CAST(sum(n_users) OVER () AS BIGINT) AS total,
       100.0 * n_users / sum(n_users) OVER () AS percent,
       printf('%5d%%', CAST(round(100.0 * n_users / sum(n_users) OVER ()) AS BIGINT)) AS percent_text
FROM c
"""


ELITE_SUMMARY_SQL = _summary_sql(_RAW_TENURE, 1)

ELITE_SUMMARY_CLEAN_SQL = _summary_sql(_CLEAN_TENURE, 0)

ELITE_PIE_SERIES_SQL = f"""
WITH t AS (SELECT CASE WHEN elite_years > 1 THEN 1 ELSE 0 END AS is_elite FROM ({_RAW_TENURE})),
c AS (SELECT is_elite, count(*) AS n FROM t GROUP BY is_elite)
SELECT CASE WHEN is_elite = 1 THEN 'elite' ELSE 'non-elite' END AS label,
       100.0 * n / sum(n) OVER () AS percent,
       printf('%.1f%%', round(100.0 * n / sum(n) OVER (), 1)) AS caption
FROM c
"""

ELITE_YEAR_ASSOCIATION_SQL = "SELECT name, user_id, unnest(string_split(elite, ',')) AS year FROM users"

ELITE_YEAR_ASSOCIATION_CLEAN_SQL = """
SELECT DISTINCT name, user_id, year FROM (
  SELECT name, user_id, trim(unnest(string_split(elite, ','))) AS year FROM users) WHERE year <> ''
"""

ELITE_TENURE_SQL = f"""
SELECT user_id, name, elite_years, CAST(CASE WHEN elite_years > 1 THEN 1 ELSE 0 END AS INTEGER) AS is_elite
FROM ({_RAW_TENURE})
"""

ELITE_TENURE_CLEAN_SQL = f"""
SELECT user_id, name, elite_years, CAST(CASE WHEN elite_years > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_elite
FROM ({_CLEAN_TENURE})
"""

USERS_BY_TENURE_SQL = f"""
SELECT row_number() OVER (ORDER BY elite_years DESC, user_id) AS position, user_id, name, elite_years
FROM ({_RAW_TENURE})
"""

TOP_ELITE_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY elite_years DESC, user_id) AS INTEGER) AS position, user_id, name, elite_years
FROM ({_RAW_TENURE}) ORDER BY elite_years DESC, user_id LIMIT 5
"""

USERS_ELITE_EXPLODED_SQL = "SELECT *, unnest(string_split(elite, ',')) AS elite_year FROM users"

USER_PROFILE_JOIN_SQL = """
SELECT user_id, name,
       CAST(len(string_split(elite, ',')) AS BIGINT) AS elite_years,
       CAST(CASE WHEN elite IS NULL THEN NULL WHEN len(string_split(elite, ',')) > 1 THEN 1 ELSE 0 END AS INTEGER) AS is_elite,
       fans, cool, useful, average_stars,
       compliment_cool AS cc, compliment_funny AS cf, compliment_hot AS ch, compliment_more AS cm,
       compliment_note AS cn, compliment_plain AS cpl, compliment_photos AS cph, compliment_profile AS cpr
FROM users
"""

_FLAGS = f"SELECT user_id, CASE WHEN elite_years > 1 THEN 1 ELSE 0 END AS is_elite FROM ({_RAW_TENURE})"
_LISTED = "SELECT business_id, avg(stars) AS listed_rating FROM business GROUP BY business_id"

ELITE_RATING_DEVIATION_SQL = f"""
SELECT CAST(f.is_elite AS INTEGER) AS is_elite, count(*) AS n_reviews,
       avg(r.stars - l.listed_rating) AS mean_gap, avg(abs(r.stars - l.listed_rating)) AS mean_abs_gap
FROM review r JOIN ({_FLAGS}) f ON r.user_id = f.user_id
JOIN ({_LISTED}) l ON r.business_id = l.business_id
WHERE r.stars IS NOT NULL AND l.listed_rating IS NOT NULL
GROUP BY f.is_elite
"""

RATING_DISTRIBUTION_BY_ELITE_SQL = f"""
WITH c AS (SELECT f.is_elite, r.stars, count(*) AS n_reviews
           FROM review r JOIN ({_FLAGS}) f ON r.user_id = f.user_id
           WHERE r.stars IS NOT NULL GROUP BY 1, 2)
SELECT CAST(is_elite AS INTEGER) AS is_elite, stars, n_reviews,
       100.0 * n_reviews / sum(n_reviews) OVER (PARTITION BY is_elite) AS percent
FROM c
"""

ELITE_YEAR_COHORTS_SQL = """
WITH h AS (SELECT DISTINCT user_id, year FROM (
             SELECT user_id, trim(unnest(string_split(elite, ','))) AS year FROM users) WHERE year <> ''),
r AS (SELECT user_id, substr(date, 1, 4) AS year, stars FROM review WHERE date IS NOT NULL)
SELECT h.year, count(DISTINCT h.user_id) AS n_elite_users, count(r.user_id) AS n_reviews,
       avg(r.stars) AS mean_stars
FROM h LEFT JOIN r ON h.user_id = r.user_id AND h.year = r.year
GROUP BY h.year
"""


def elite_profile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of held-out users from a model of elite status on profile counters."""
    from reviewlens.operators.model import elite_profile_model as fit_and_score
    return fit_and_score(_users(spark, data_dir), 0.2, 42)


def elite_review_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each review year's reviews written by users elite in that year."""
    return activity.elite_review_share_by_year(_users(spark, data_dir), read_table(spark, data_dir, "review"))


ELITE_REVIEW_SHARE_BY_YEAR_SQL = """
WITH h AS (SELECT DISTINCT user_id, year FROM (
             SELECT user_id, trim(unnest(string_split(elite, ','))) AS year FROM users) WHERE year <> ''),
r AS (SELECT user_id, substr(date, 1, 4) AS year FROM review WHERE date IS NOT NULL)
SELECT r.year, count(*) AS n_reviews, count(h.user_id) AS n_elite_reviews,
       100.0 * count(h.user_id) / count(*) AS percent
FROM r LEFT JOIN h ON r.user_id = h.user_id AND r.year = h.year
GROUP BY r.year
"""
