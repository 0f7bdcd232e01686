"""Jobs on what reviews say over time and by category, how competitors compare, and the stored review facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import competition, insights as ops
from reviewlens.session import run_path
from reviewlens.sources import read_table
from reviewlens.sources.readers import scan_format, table_path


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each business's ratings changed most, and the levels before and after."""
    return ops.rating_shifts(read_table(spark, data_dir, "review"))


def category_praise_and_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten words of praise and ten of complaint for each category."""
    return ops.category_praise_and_complaints(read_table(spark, data_dir, "review"),
                                              read_table(spark, data_dir, "business"))


def elite_trust_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether elite users' ratings agree better with everyone else's than other users' do."""
    return ops.elite_trust_test(read_table(spark, data_dir, "review"), read_table(spark, data_dir, "users"))


def nearby_competitor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each open business's rating ranks among those of its category within 10 km."""
    return competition.nearby_competitor_rank(read_table(spark, data_dir, "business"))


def review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis-ready review table, written to the shared working folder and read back."""
    review = scan_format(spark, table_path(data_dir, "review"), "parquet",
                         ["review_id", "business_id", "user_id", "stars", "date"])
    business = scan_format(spark, table_path(data_dir, "business"), "parquet", ["business_id", "stars", "categories"])
    users = scan_format(spark, table_path(data_dir, "users"), "parquet", ["user_id", "elite"])
    path = run_path(spark, "review-facts")
    ops.review_facts(review, business, users).write.parquet(path)
    return spark.read.parquet(path)


RATING_SHIFTS_SQL = """
WITH months AS (
  SELECT business_id, substr(date, 1, 7) AS month, count(*) AS n, sum(stars) AS total
  FROM review WHERE stars IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
splits AS (
  SELECT b.business_id, b.month,
         sum(a.n) FILTER (a.month < b.month) AS k, sum(a.n) FILTER (a.month >= b.month) AS l,
         sum(a.total) FILTER (a.month < b.month) / k AS p, sum(a.total) FILTER (a.month >= b.month) / l AS q
  FROM months a JOIN months b USING (business_id) GROUP BY ALL),
gains AS (SELECT *, k * l / (k + l) * (q - p) ** 2 AS gain FROM splits WHERE k > 0)
SELECT business_id, month, k::BIGINT AS n_before, l::BIGINT AS n_after, p AS mean_before, q AS mean_after, gain
FROM gains
QUALIFY max(gain) OVER (PARTITION BY business_id) > 1e-9
  AND month = min(month) FILTER (gain >= (SELECT max(g.gain) FROM gains g WHERE g.business_id = gains.business_id)
                                 * (1 - 1e-9)) OVER (PARTITION BY business_id)
"""

CATEGORY_PRAISE_AND_COMPLAINTS_SQL = r"""
WITH held AS (
  SELECT DISTINCT business_id, trim(t, E' \t\n\r\f\v') AS category
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS t FROM business)
  WHERE trim(t, E' \t\n\r\f\v') <> ''),
used AS (
  SELECT category, stars, list_distinct(list_transform(regexp_extract_all(text, '\p{L}+'), lambda w: lower(w))) AS words
  FROM review JOIN held USING (business_id) WHERE stars IN (1, 5) AND text IS NOT NULL),
totals AS (SELECT category, count(*) FILTER (stars = 1) AS l, count(*) FILTER (stars = 5) AS h FROM used GROUP BY ALL),
counts AS (
  SELECT category, word, count(*) FILTER (stars = 1) AS n_low, count(*) FILTER (stars = 5) AS n_high
  FROM (SELECT category, stars, unnest(words) AS word FROM used) GROUP BY ALL),
leads AS (
  SELECT *, n_low * h - n_high * l AS lead, CASE WHEN n_low * h > n_high * l THEN 'complaint' ELSE 'praise' END AS side
  FROM counts JOIN totals USING (category) WHERE l > 0 AND h > 0 AND n_low * h <> n_high * l)
SELECT category, side, (row_number() OVER (PARTITION BY category, side ORDER BY abs(lead) DESC, word))::INT AS rank,
       word, n_low, n_high, abs(lead) / (l * h) AS difference
FROM leads QUALIFY rank <= 10
"""

REVIEW_FACTS_SQL = r"""
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(date AS TIMESTAMP) END AS moment
  FROM review),
latest AS (
  SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY moment DESC NULLS LAST,
    stars NULLS FIRST, business_id NULLS FIRST, user_id NULLS FIRST) = 1),
tokens AS (
  SELECT DISTINCT business_id, trim(t, E' \t\n\r\f\v') AS token
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS t FROM business)),
listed AS (
  SELECT business_id, avg(stars) AS listed_rating,
         coalesce((SELECT list(token ORDER BY token) FROM tokens t WHERE t.business_id = b.business_id AND token <> ''), [])
           AS categories
  FROM business b GROUP BY business_id)
SELECT review_id, r.business_id, r.user_id, r.stars, moment::DATE AS review_date, listed_rating, categories,
       CASE WHEN u.user_id IS NOT NULL AND moment IS NOT NULL THEN coalesce(list_contains(
         list_transform(string_split(elite, ','), lambda t: trim(t, E' \t\n\r\f\v')), strftime(moment, '%Y')), false) END AS was_elite
FROM latest r LEFT JOIN listed USING (business_id) LEFT JOIN users u ON u.user_id = r.user_id
"""

NEARBY_COMPETITOR_RANK_SQL = """
WITH places AS (
  SELECT business_id, avg(stars) AS rating, min({'lat': radians(latitude), 'lon': radians(longitude)}) AS at FROM business
  WHERE is_open = 1 AND stars IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1),
tokens AS (
  SELECT DISTINCT business_id, trim(unnest(string_split(categories, ',')), e' \t\n\r\f\v') AS category FROM business),
listed AS (SELECT * FROM places JOIN tokens USING (business_id) WHERE category <> ''),
near AS (
  SELECT a.business_id, a.category, count(*) AS n, count(*) FILTER (b.rating > a.rating + 1e-9) AS better
  FROM listed a JOIN listed b ON a.category = b.category AND a.business_id <> b.business_id
   AND 2 * 6371 * asin(least(1, sqrt(sin((b.at.lat - a.at.lat) / 2) ** 2
       + cos(a.at.lat) * cos(b.at.lat) * sin((b.at.lon - a.at.lon) / 2) ** 2))) <= 10
  GROUP BY ALL)
SELECT business_id, category, rating, coalesce(n, 0) AS n_competitors, coalesce(better, 0) + 1 AS rank
FROM listed LEFT JOIN near USING (business_id, category)
"""
