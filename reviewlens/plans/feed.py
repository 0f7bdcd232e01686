"""Streaming jobs over the raw review feed.

Each job reads ``<data_dir>/review_feed.parquet`` as a stream, runs its
checkpointed queries until the available input is drained, and returns the
table they wrote. Every run uses a fresh folder under the shared working
folder, so runs never resume each other's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import is_directory, run_path
from reviewlens.sources import read_table, table_path
from reviewlens.streaming import aggregates, bursts, ingest

FEED_FILE = "review_feed.parquet"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table as a stream: its folder of part files when it is one,
    otherwise the single Parquet file picked out of the data folder."""
    path = table_path(data_dir, "review_feed")
    if is_directory(spark, path):
        return ingest.read_feed_stream(spark, path, "*.parquet")
    return ingest.read_feed_stream(spark, data_dir, FEED_FILE)


def _ingest(spark: SparkSession, data_dir: str) -> str:
    base = run_path(spark, "review_feed_ingest")
    ingest.run_to_end(ingest.start_ingest(_feed(spark, data_dir), f"{base}/out", f"{base}/checkpoint"))
    return f"{base}/out"


def review_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean review records of the feed, re-sends dropped, one per line kept."""
    return ingest.read_records(spark, _ingest(spark, data_dir))


def review_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid feed lines with their reason, from the ingestion's quarantine."""
    base = run_path(spark, "review_feed_rejects")
    ingest.run_to_end([ingest.start_rejects(_feed(spark, data_dir), f"{base}/out", f"{base}/checkpoint")])
    return ingest.read_rejects(spark, f"{base}/out")


def _run_aggregate(spark: SparkSession, name: str, build) -> str:
    base = run_path(spark, name)
    query = aggregates.start_changelog(build(), f"{base}/changelog", f"{base}/checkpoint")
    ingest.run_to_end([query])
    return f"{base}/changelog"


def streaming_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business: current reviews in the feed, rated ones and mean stars."""
    out = _run_aggregate(spark, "streaming_business_ratings", lambda: aggregates.business_rating_changes(
        aggregates.version_changes(_feed(spark, data_dir))))
    return aggregates.final_business_ratings(spark, out)


def streaming_daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review day: current feed reviews and those that arrived late."""
    out = _run_aggregate(spark, "streaming_daily_review_counts", lambda: aggregates.daily_count_changes(
        aggregates.version_changes(_feed(spark, data_dir))))
    return aggregates.final_daily_counts(spark, out)


def streaming_category_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean business category: current feed reviews of its businesses."""
    business = read_table(spark, data_dir, "business")
    out = _run_aggregate(spark, "streaming_category_review_counts", lambda: aggregates.category_count_changes(
        aggregates.version_changes(_feed(spark, data_dir)), business))
    return aggregates.final_category_counts(spark, out)


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses that got at least three reviews within a day, by windows that start every six hours."""
    out = _run_aggregate(spark, "review_bursts", lambda: bursts.burst_counts(_feed(spark, data_dir)))
    return bursts.final_bursts(spark, out)


# Line classification, as in the feed jobs: one JSON object, a non-empty string
# review_id, and stars absent, null or a number from 1 to 5.
_CLASSIFIED = """
SELECT line_no, arrived_at, value,
  CASE WHEN NOT coalesce(json_valid(value), false) THEN 'unparsable'
       WHEN json_type(value) <> 'OBJECT' THEN 'unparsable'
       WHEN coalesce(json_type(value, '$.review_id'), '') <> 'VARCHAR' THEN 'missing_review_id'
       WHEN json_extract_string(value, '$.review_id') = '' THEN 'missing_review_id'
       WHEN coalesce(json_type(value, '$.stars'), 'NULL') = 'NULL' THEN NULL
       WHEN json_type(value, '$.stars') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_stars'
       WHEN CAST(json_extract(value, '$.stars') AS DOUBLE) NOT BETWEEN 1 AND 5 THEN 'bad_stars'
  END AS reason
FROM review_feed
"""

_RECORD_FIELDS = """
  json_extract_string(value, '$.review_id') AS review_id,
  json_extract_string(value, '$.user_id') AS user_id,
  json_extract_string(value, '$.business_id') AS business_id,
  TRY_CAST(json_extract_string(value, '$.stars') AS DOUBLE) AS stars,
  TRY_CAST(json_extract_string(value, '$.useful') AS BIGINT) AS useful,
  TRY_CAST(json_extract_string(value, '$.funny') AS BIGINT) AS funny,
  TRY_CAST(json_extract_string(value, '$.cool') AS BIGINT) AS cool,
  json_extract_string(value, '$.text') AS text,
  json_extract_string(value, '$.date') AS date"""

_VALID = f"SELECT line_no, CAST(arrived_at AS TIMESTAMP) AS arrived_at, value, {_RECORD_FIELDS} FROM ({_CLASSIFIED}) WHERE reason IS NULL"

# Current record per review_id: latest arrival, then largest line_no.
_CURRENT = f"""SELECT * FROM ({_VALID})
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at DESC, line_no DESC) = 1"""

REVIEW_FEED_INGEST_SQL = f"""
SELECT line_no, arrived_at, review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM ({_VALID}) QUALIFY row_number() OVER (PARTITION BY value ORDER BY line_no) = 1
"""

REVIEW_FEED_REJECTS_SQL = f"""
SELECT line_no, CAST(arrived_at AS TIMESTAMP) AS arrived_at, value, reason FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL
"""

STREAMING_BUSINESS_RATINGS_SQL = f"""
SELECT business_id, count(*) AS n_reviews, count(stars) AS n_rated, avg(stars) AS mean_stars
FROM ({_CURRENT}) GROUP BY business_id
"""

STREAMING_DAILY_REVIEW_COUNTS_SQL = f"""
SELECT substr(date, 1, 10) AS day, count(*) AS n_reviews,
       count(*) FILTER (WHERE epoch(arrived_at) - epoch(
           CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
                THEN TRY_CAST(date AS TIMESTAMP) END) > 86400) AS n_late
FROM ({_CURRENT}) WHERE date IS NOT NULL GROUP BY 1
"""

STREAMING_CATEGORY_REVIEW_COUNTS_SQL = f"""
WITH cats AS (SELECT DISTINCT business_id, category FROM (
  SELECT business_id, trim(unnest(string_split(categories, ','))) AS category FROM business) WHERE category <> '')
SELECT c.category, count(*) AS n_reviews FROM ({_CURRENT}) r JOIN cats c ON r.business_id = c.business_id
GROUP BY c.category
"""

REVIEW_BURSTS_SQL = f"""
WITH on_time AS (
  SELECT DISTINCT ON (value) business_id, stars, moment FROM (
    SELECT *, CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
                   THEN TRY_CAST(date AS TIMESTAMP) END AS moment FROM ({_VALID}))
  WHERE business_id IS NOT NULL AND arrived_at BETWEEN moment AND moment + INTERVAL 24 HOUR)
SELECT business_id, time_bucket(INTERVAL 6 HOUR, moment) - k * INTERVAL 6 HOUR AS window_start,
       count(*) AS n_reviews, avg(stars) AS mean_stars
FROM on_time, range(4) t(k) GROUP BY ALL HAVING count(*) >= 3
"""
