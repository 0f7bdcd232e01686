"""Data quality and maintenance jobs over reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import quality as ops
from reviewlens.session import list_names, materialize, path_exists, run_path
from reviewlens.sources import read_table
from reviewlens.streaming.feed import valid_records


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews pointing at a business or user missing from the listings."""
    return ops.orphan_reviews(read_table(spark, data_dir, "review"),
                              read_table(spark, data_dir, "business"),
                              read_table(spark, data_dir, "users"))


def businesses_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed businesses that no review refers to, with their listing count."""
    return ops.businesses_without_reviews(read_table(spark, data_dir, "business"),
                                          read_table(spark, data_dir, "review"))


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed review count against distinct reviews present, per business."""
    return ops.review_count_reconciliation(read_table(spark, data_dir, "business"),
                                           read_table(spark, data_dir, "review"))


def user_activity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed review count and average against the reviews present, per user."""
    return ops.user_activity_reconciliation(read_table(spark, data_dir, "users"),
                                            read_table(spark, data_dir, "review"))


def review_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored version of every review_id."""
    return ops.latest_version(read_table(spark, data_dir, "review"))


def validate_reviews(spark: SparkSession, review: DataFrame, business: DataFrame,
                     users: DataFrame, out_dir: str) -> DataFrame:
    """Split reviews into ``out_dir/clean`` (rows passing every check) and
    ``out_dir/quarantine`` (failing rows with their reasons); return the
    per (review_id, reason) report computed from the written quarantine.

    Both tables are new: writing fails rather than replace existing data.
    """
    checked = materialize(ops.review_checks(review, business, users), expensive=True)
    checked.filter(F.size("reasons") == 0).drop("reasons").write.parquet(f"{out_dir}/clean")
    checked.filter(F.size("reasons") > 0).write.parquet(f"{out_dir}/quarantine")
    return ops.validation_report(spark.read.parquet(f"{out_dir}/quarantine"))


def review_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of review rows failing basic checks, by reason."""
    return validate_reviews(spark, read_table(spark, data_dir, "review"),
                            read_table(spark, data_dir, "business"),
                            read_table(spark, data_dir, "users"),
                            run_path(spark, "review_validation"))


VERSION_COLUMN = "version"


def _versions(spark: SparkSession, table_path: str) -> list[int]:
    prefix = f"{VERSION_COLUMN}="
    return sorted(int(name[len(prefix):]) for name in list_names(spark, table_path)
                  if name.startswith(prefix) and name[len(prefix):].isdigit())


def current_version(spark: SparkSession, table_path: str) -> int | None:
    """Newest completely written version of a versioned review table (the
    folder holds Spark's success marker), None if there is none."""
    committed = [v for v in _versions(spark, table_path)
                 if path_exists(spark, f"{table_path}/{VERSION_COLUMN}={v}/_SUCCESS")]
    return committed[-1] if committed else None


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest completely written version of a versioned review table."""
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no completed version under {table_path}")
    return spark.read.parquet(f"{table_path}/{VERSION_COLUMN}={version}")


def write_version(df: DataFrame, table_path: str, version: int | None = None) -> int:
    """Write ``df`` as a new version (by default one past every existing one,
    finished or not) and return its number."""
    if version is None:
        existing = _versions(df.sparkSession, table_path)
        version = existing[-1] + 1 if existing else 0
    df.write.parquet(f"{table_path}/{VERSION_COLUMN}={version}")
    return version


def upsert_into(spark: SparkSession, table_path: str, feed_records: DataFrame) -> DataFrame:
    """Merge feed records into the review table at ``table_path``; the merged
    rows become the table's next version, in place of the stored one.

    A table is a folder of versions (``version=N``), and readers take the
    newest, so a merge never rewrites or deletes what it read. Merging the same
    feed again gives the same rows.
    """
    stored = read_current(spark, table_path)
    write_version(ops.review_upsert(stored, feed_records), table_path)
    return read_current(spark, table_path)


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a review table from the stored reviews, then merge the cleaned
    feed into it by review_id (newer feed versions replace stored ones)."""
    table_path = f"{run_path(spark, 'review_upsert')}/review"
    write_version(read_table(spark, data_dir, "review"), table_path)
    feed = valid_records(read_table(spark, data_dir, "review_feed"))
    return upsert_into(spark, table_path, feed)


_REVIEW_COLS = "review_id, user_id, business_id, stars, useful, funny, cool, text, date"

ORPHAN_REVIEWS_SQL = """
WITH b AS (SELECT DISTINCT business_id FROM business), u AS (SELECT DISTINCT user_id FROM users),
r AS (SELECT DISTINCT r.review_id, r.business_id, r.user_id,
             b.business_id IS NULL AS missing_business, u.user_id IS NULL AS missing_user
      FROM review r LEFT JOIN b ON r.business_id = b.business_id LEFT JOIN u ON r.user_id = u.user_id)
SELECT review_id, min({'b': business_id, 'u': user_id}).b AS business_id,
       min({'b': business_id, 'u': user_id}).u AS user_id,
       bool_or(missing_business) AS missing_business, bool_or(missing_user) AS missing_user
FROM r WHERE missing_business OR missing_user GROUP BY review_id
"""

BUSINESSES_WITHOUT_REVIEWS_SQL = """
SELECT business_id, count(*) AS listed_rows FROM business
WHERE business_id NOT IN (SELECT business_id FROM review WHERE business_id IS NOT NULL)
GROUP BY business_id
"""

REVIEW_COUNT_RECONCILIATION_SQL = """
WITH l AS (SELECT business_id, max(review_count) AS listed_count FROM business GROUP BY business_id),
a AS (SELECT business_id, count(DISTINCT review_id) AS actual_reviews FROM review GROUP BY business_id)
SELECT l.business_id, l.listed_count, coalesce(a.actual_reviews, 0) AS actual_reviews,
       l.listed_count - coalesce(a.actual_reviews, 0) AS difference
FROM l LEFT JOIN a ON l.business_id = a.business_id
"""

USER_ACTIVITY_RECONCILIATION_SQL = """
WITH a AS (SELECT user_id, count(DISTINCT review_id) AS actual_reviews, avg(stars) AS actual_average
           FROM review GROUP BY user_id)
SELECT u.user_id, u.review_count AS listed_count, coalesce(a.actual_reviews, 0) AS actual_reviews,
       u.average_stars AS listed_average, a.actual_average,
       u.average_stars - a.actual_average AS average_gap
FROM users u LEFT JOIN a ON u.user_id = a.user_id
"""

_VALID_DATE = """(date IS NOT NULL AND regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
  AND try_strptime(CASE WHEN length(date) = 10 THEN date || ' 00:00:00' ELSE date END, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

REVIEW_VALIDATION_SQL = f"""
WITH b AS (SELECT DISTINCT business_id FROM business), u AS (SELECT DISTINCT user_id FROM users),
r AS (SELECT *, row_number() OVER (PARTITION BY {_REVIEW_COLS} ORDER BY review_id) AS copy FROM review),
c AS (
  SELECT r.review_id, 'missing_stars' AS reason FROM r WHERE stars IS NULL
  UNION ALL SELECT review_id, 'bad_stars' FROM r WHERE stars < 1 OR stars > 5
  UNION ALL SELECT review_id, 'bad_date' FROM r WHERE NOT {_VALID_DATE}
  UNION ALL SELECT r.review_id, 'unknown_business' FROM r LEFT JOIN b ON r.business_id = b.business_id WHERE b.business_id IS NULL
  UNION ALL SELECT r.review_id, 'unknown_user' FROM r LEFT JOIN u ON r.user_id = u.user_id WHERE u.user_id IS NULL
  UNION ALL SELECT review_id, 'repeated_row' FROM r WHERE copy > 1)
SELECT review_id, reason, count(*) AS n_rows FROM c GROUP BY review_id, reason
"""

_REVIEW_TIME_KEY = """CASE WHEN date IS NOT NULL
  AND regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
  AND try_strptime(CASE WHEN length(date) = 10 THEN date || ' 00:00:00' ELSE date END, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  THEN CASE WHEN length(date) = 10 THEN date || ' 00:00:00' ELSE date END ELSE '' END"""

_LATEST = f"""SELECT {_REVIEW_COLS} FROM review
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY {_REVIEW_TIME_KEY} DESC, text DESC NULLS LAST, stars DESC NULLS LAST) = 1"""

REVIEW_LATEST_VERSION_SQL = _LATEST

def _upsert_sql() -> str:
    from reviewlens.plans.feed import _CURRENT
    cols = ", ".join(f"CASE WHEN f.review_id IS NOT NULL THEN f.{c} ELSE s.{c} END AS {c}"
                     for c in ["user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"])
    return f"""
WITH s AS ({_LATEST}), f AS ({_CURRENT})
SELECT coalesce(f.review_id, s.review_id) AS review_id, {cols},
       CASE WHEN f.review_id IS NOT NULL THEN 'feed' ELSE 'review' END AS source
FROM s FULL OUTER JOIN f ON s.review_id = f.review_id
"""


REVIEW_UPSERT_SQL = _upsert_sql()
