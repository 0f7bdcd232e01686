"""Category jobs over the business listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import categories as ops
from reviewlens.sources import read_table


def _business(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent raw category tokens (the flagship ranking)."""
    return ops.top_categories(_business(spark, data_dir), 20)


def top_categories_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 clean categories held by the most distinct businesses."""
    return ops.top_categories_clean(_business(spark, data_dir), 20)


def category_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 raw tokens as (position, label, value) for a bar chart."""
    counts = ops.category_counts(_business(spark, data_dir))
    return ops.bar_series(counts, "category", "n", 10)


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per business row and raw category token, a multiset."""
    return ops.category_association(_business(spark, data_dir))


def category_association_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (business_id, category) pairs of trimmed, non-blank tokens."""
    return ops.category_association_clean(_business(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each raw category token over all business rows."""
    return ops.category_counts(_business(spark, data_dir))


def category_counts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct businesses per trimmed, non-blank category."""
    return ops.category_counts_clean(_business(spark, data_dir))


def distinct_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct raw category tokens."""
    return ops.distinct_category_count(_business(spark, data_dir))


def distinct_category_count_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct trimmed, non-blank categories."""
    return ops.distinct_category_count_clean(_business(spark, data_dir))


def approx_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct raw category tokens (HyperLogLog sketch, about 0.8% error)."""
    return ops.approx_distinct_category_count(_business(spark, data_dir))


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 clean categories with the most businesses, by estimated distinct counts."""
    return ops.approx_top_categories(_business(spark, data_dir), 20)


def category_lookup(spark: SparkSession, data_dir: str, category: str = "Active Life") -> DataFrame:
    """How many businesses list ``category`` (exact, trimmed token match)."""
    return ops.category_lookup(_business(spark, data_dir), category)


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses carrying each unordered pair of distinct clean categories."""
    return ops.category_cooccurrence(_business(spark, data_dir))


def category_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct businesses per (state, category), per state and overall."""
    return ops.category_state_rollup(_business(spark, data_dir))


def top_categories_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three categories with the most businesses in each stored state."""
    return ops.top_categories_by_state(_business(spark, data_dir), 3)


# Raw tokens: every comma splits, tokens kept as written.
_RAW_TOKENS = "SELECT business_id, unnest(string_split(categories, ',')) AS category FROM business"
# Clean pairs: trimmed, non-empty, each (business, category) once.
_CLEAN_PAIRS = """SELECT DISTINCT business_id, category FROM (
  SELECT business_id, trim(unnest(string_split(categories, ','))) AS category FROM business)
  WHERE category <> ''"""

TOP_CATEGORIES_SQL = f"""
WITH counts AS (SELECT category, count(*) AS n FROM ({_RAW_TOKENS}) GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS position, category, n
FROM counts ORDER BY n DESC, category LIMIT 20
"""

TOP_CATEGORIES_CLEAN_SQL = f"""
WITH counts AS (SELECT category, count(*) AS n FROM ({_CLEAN_PAIRS}) GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS position, category, n
FROM counts ORDER BY n DESC, category LIMIT 20
"""

CATEGORY_BAR_SERIES_SQL = f"""
WITH counts AS (SELECT category, count(*) AS n FROM ({_RAW_TOKENS}) GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS position,
       category AS label, n AS value
FROM counts ORDER BY n DESC, category LIMIT 10
"""

CATEGORY_ASSOCIATION_SQL = _RAW_TOKENS

CATEGORY_ASSOCIATION_CLEAN_SQL = _CLEAN_PAIRS

CATEGORY_COUNTS_SQL = f"SELECT category, count(*) AS n FROM ({_RAW_TOKENS}) GROUP BY category"

CATEGORY_COUNTS_CLEAN_SQL = f"SELECT category, count(*) AS n FROM ({_CLEAN_PAIRS}) GROUP BY category"

DISTINCT_CATEGORY_COUNT_SQL = f"SELECT count(DISTINCT category) AS n_categories FROM ({_RAW_TOKENS})"

DISTINCT_CATEGORY_COUNT_CLEAN_SQL = f"SELECT count(DISTINCT category) AS n_categories FROM ({_CLEAN_PAIRS})"

CATEGORY_LOOKUP_SQL = f"""
SELECT 'Active Life' AS category, count(DISTINCT business_id) AS n
FROM ({_CLEAN_PAIRS}) WHERE category = 'Active Life'
"""

CATEGORY_COOCCURRENCE_SQL = f"""
WITH pairs AS ({_CLEAN_PAIRS})
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_businesses
FROM pairs a JOIN pairs b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY 1, 2
"""

_STATE_TRIPLES = """SELECT DISTINCT state, business_id, category FROM (
  SELECT state, business_id, trim(unnest(string_split(categories, ','))) AS category FROM business)
  WHERE category <> ''"""

CATEGORY_STATE_ROLLUP_SQL = f"""
WITH t AS ({_STATE_TRIPLES})
SELECT 0 AS level, state, category, count(DISTINCT business_id) AS n_businesses FROM t GROUP BY state, category
UNION ALL
SELECT 1, state, NULL, count(DISTINCT business_id) FROM t GROUP BY state
UNION ALL
SELECT 2, NULL, NULL, count(DISTINCT business_id) FROM t
"""

TOP_CATEGORIES_BY_STATE_SQL = f"""
WITH c AS (SELECT state, category, count(*) AS n_businesses FROM ({_STATE_TRIPLES}) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY n_businesses DESC, category) AS INTEGER) AS rank FROM c)
SELECT state, rank, category, n_businesses FROM r WHERE rank <= 3
"""


def top_categories_sql(spark: SparkSession, data_dir: str, view: str = "business", k: int = 20) -> DataFrame:
    """The flagship ranking written as Spark SQL over a temporary view.

    Registers the listings as ``view`` in the session and ranks raw tokens;
    Catalyst plans it exactly like the DataFrame form (a top-k, no full sort).
    """
    _business(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"""
        WITH tokens AS (SELECT explode(split(categories, ',')) AS category FROM {view}),
        counts AS (SELECT category, count(*) AS n FROM tokens GROUP BY category),
        top AS (SELECT category, n FROM counts ORDER BY n DESC, category LIMIT {int(k)})
        SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INT) AS position, category, n
        FROM top""")


def top_categories_json(spark: SparkSession, json_path: str, k: int = 20) -> DataFrame:
    """The flagship ranking over listings stored as JSON Lines, read with the
    explicit business schema (no inference pass)."""
    from reviewlens.sources import BUSINESS_SCHEMA, scan_format
    return ops.top_categories(scan_format(spark, json_path, "json", ["business_id", "categories"], BUSINESS_SCHEMA), k)
