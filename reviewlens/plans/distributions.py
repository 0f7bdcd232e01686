"""Distribution jobs over the per-business mean review rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import distributions as ops
from reviewlens.operators.ratings import mean_rating_by_business
from reviewlens.session import materialize
from reviewlens.sources import read_table


def _means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-business means, materialized once: each distribution job reads them
    in two passes (extremes, then bins or grid)."""
    return materialize(mean_rating_by_business(read_table(spark, data_dir, "review"))
                       .select("business_id", "review_rating"), expensive=True)


def review_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of per-business mean review ratings."""
    return ops.histogram(_means(spark, data_dir), "review_rating", 10)


def review_rating_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-area histogram of per-business mean ratings, automatic bin count."""
    return ops.density_histogram(mean_rating_by_business(read_table(spark, data_dir, "review")), "review_rating")


def review_rating_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of per-business mean ratings on a 100-point grid."""
    return ops.kernel_density(_means(spark, data_dir), "review_rating", 100)


_VALUES = "SELECT avg(stars) AS v FROM review GROUP BY business_id HAVING avg(stars) IS NOT NULL"

REVIEW_RATING_HISTOGRAM_SQL = f"""
WITH v AS ({_VALUES}),
s AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10)),
c AS (SELECT CAST(least(floor((v - lo) / ((hi - lo) / 10)), 9) AS INTEGER) AS bin, count(*) AS n FROM v, s GROUP BY 1)
SELECT b.bin, lo + b.bin * ((hi - lo) / 10) AS lower, lo + (b.bin + 1) * ((hi - lo) / 10) AS upper,
       coalesce(c.n, 0) AS n
FROM b CROSS JOIN s LEFT JOIN c ON b.bin = c.bin
WHERE (SELECT count(*) FROM v) > 0
"""

REVIEW_RATING_KDE_SQL = f"""
WITH v AS ({_VALUES}),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS b FROM v),
g AS (SELECT CAST(range AS INTEGER) AS position, lo - 3 * b + range * ((hi - lo + 6 * b) / 99) AS x, n, b
      FROM range(100), s WHERE n >= 2 AND b > 0)
SELECT g.position, g.x, sum(exp(-((g.x - v.v) / g.b) * ((g.x - v.v) / g.b) / 2)) / (g.n * g.b * sqrt(2 * pi())) AS density
FROM g, v GROUP BY g.position, g.x, g.n, g.b
"""

REVIEW_RATING_DENSITY_HISTOGRAM_SQL = f"""
WITH v AS ({_VALUES}),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi,
             quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v),
w AS (SELECT n, lo, hi, 2 * iqr * pow(n, -1.0 / 3) AS w FROM s WHERE n > 0),
p AS (SELECT n,
             CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi,
             CAST(greatest(1, CASE WHEN w > 0 THEN least(50, ceil((hi - lo) / w))
                                   ELSE least(50, floor(sqrt(n))) END) AS BIGINT) AS bins FROM w),
b AS (SELECT CAST(unnest(range(bins)) AS INTEGER) AS bin FROM p),
c AS (SELECT CAST(least(floor((v - lo) / ((hi - lo) / bins)), bins - 1) AS INTEGER) AS bin, count(*) AS k
      FROM v, p GROUP BY 1)
SELECT b.bin, lo + b.bin * ((hi - lo) / bins) AS lower, lo + (b.bin + 1) * ((hi - lo) / bins) AS upper,
       coalesce(c.k, 0) / (n * ((hi - lo) / bins)) AS density
FROM b CROSS JOIN p LEFT JOIN c ON b.bin = c.bin
"""
