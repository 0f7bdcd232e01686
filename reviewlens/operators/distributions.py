"""Distributions as tables: histograms, density histograms, kernel density.

Each operator reduces its input to a few scalars (count, extremes, spread),
which are fetched as one aggregate row, and then to one row per bin or grid
point with map-side-combined aggregations. No task ever holds all values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _clean(df: DataFrame, value: str) -> DataFrame:
    return df.select(F.col(value).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v"))


def _bins_table(df: DataFrame, bins: int) -> DataFrame:
    return df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin is closed.

    If all values are equal the range is widened by 0.5 each way. Empty bins are
    kept. Output (bin, lower, upper, n); no rows for no values.
    """
    values = _clean(df, value)
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if stats["n"] == 0:
        return _bins_table(df, bins).limit(0).select(
            "bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
            F.lit(None).cast("long").alias("n"))
    lo, hi = stats["lo"], stats["hi"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = (values.select(F.least(F.floor((F.col("v") - lo) / width), F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    return (_bins_table(df, bins).join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * width).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def histogram_edges(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """The bins + 1 edges of :func:`histogram` with |log10(edge)| of each
    (NULL for an edge at or below zero)."""
    h = histogram(df, value, bins)
    lowers = h.select(F.col("bin").alias("position"), F.col("lower").alias("edge"))
    last = h.filter(F.col("bin") == bins - 1).select(F.lit(bins).alias("position"), F.col("upper").alias("edge"))
    edges = lowers.unionByName(last)
    return edges.select(F.col("position").cast("int"), "edge",
                        F.when(F.col("edge") > 0, F.abs(F.log10("edge"))).alias("magnitude"))


def exact_order_statistics(df: DataFrame, value: str, ranks: list[int], buckets: int = 4096,
                           bounds: tuple[float, float] | None = None) -> dict[int, float]:
    """Values at 0-based ascending ``ranks``, exactly.

    Distinct values with their multiplicities are counted into equal-width
    buckets; only the per-bucket totals (a fixed number of rows) reach the
    driver, which locates the bucket holding each rank. Inside those buckets a
    running count, partitioned by bucket, finds the exact value.
    """
    values = _clean(df, value)
    if bounds is None:
        stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        bounds = (stats["lo"], stats["hi"])
    lo, hi = bounds
    if lo is None:
        return {}
    if lo == hi:
        return {r: lo for r in ranks}
    bucket = F.least(F.floor((F.col("v") - lo) / (hi - lo) * buckets), F.lit(buckets - 1)).cast("int")
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c")).withColumn("b", bucket)
    totals = sorted((r["b"], r["t"]) for r in counts.groupBy("b").agg(F.sum("c").alias("t")).collect())
    targets, start, i = [], 0, 0
    for r in sorted(set(ranks)):
        while i < len(totals) and start + totals[i][1] <= r:
            start += totals[i][1]
            i += 1
        targets.append((r, totals[i][0], r - start))
    spark = df.sparkSession
    wanted = spark.createDataFrame(targets, "rank long, b int, k long")
    running = (counts.join(F.broadcast(wanted.select("b").distinct()), "b")
               .withColumn("cum", F.sum("c").over(Window.partitionBy("b").orderBy("v")
                                                  .rowsBetween(Window.unboundedPreceding, 0))))
    found = (running.join(F.broadcast(wanted), "b").filter(F.col("cum") > F.col("k"))
             .groupBy("rank").agg(F.min("v").alias("v")).collect())
    return {row["rank"]: row["v"] for row in found}


def exact_quantile(df: DataFrame, value: str, probs: list[float],
                   summary: tuple[int, float, float] | None = None) -> dict[float, float]:
    """Quantiles interpolated linearly at position p*(N-1) of the sorted values.

    ``summary`` (count, min, max) may be passed when already known.
    """
    if summary is None:
        row = _clean(df, value).agg(F.count(F.lit(1)), F.min("v"), F.max("v")).first()
        summary = (row[0], row[1], row[2])
    n = summary[0]
    if n == 0:
        return {}
    positions = {p: p * (n - 1) for p in probs}
    ranks = sorted({r for pos in positions.values() for r in (math.floor(pos), math.ceil(pos))})
    at = exact_order_statistics(df, value, ranks, bounds=(summary[1], summary[2]))
    out = {}
    for p, pos in positions.items():
        a, b = at[math.floor(pos)], at[math.ceil(pos)]
        out[p] = a + (pos - math.floor(pos)) * (b - a)
    return out


def density_histogram(df: DataFrame, value: str, max_bins: int = 50) -> DataFrame:
    """Unit-area histogram with a Freedman-Diaconis bin count.

    w = 2 * IQR * N^(-1/3); bins = min(max_bins, ceil((hi - lo) / w)) if w > 0,
    else min(max_bins, floor(sqrt(N))), at least 1. density = n / (N * width).
    The values are materialized once, since the IQR and the bins each read them.
    """
    from reviewlens.session import materialize
    values = materialize(_clean(df, value), expensive=True)
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = stats["n"]
    if n == 0:
        return _bins_table(df, 1).limit(0).select(
            "bin", *[F.lit(None).cast("double").alias(c) for c in ("lower", "upper", "density")])
    lo, hi = stats["lo"], stats["hi"]
    q = exact_quantile(values, "v", [0.25, 0.75], summary=(n, lo, hi))
    iqr = q[0.75] - q[0.25]
    w = 2.0 * iqr * n ** (-1.0 / 3.0)
    if w > 0:
        bins = min(max_bins, math.ceil((hi - lo) / w))
    else:
        bins = min(max_bins, math.floor(math.sqrt(n)))
    bins = max(1, bins)
    h = histogram(values, "v", bins)
    lo_w, hi_w = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    width = (hi_w - lo_w) / bins
    return h.select("bin", "lower", "upper", (F.col("n") / (n * width)).alias("density"))


def kernel_density(df: DataFrame, value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid, Scott bandwidth.

    b = s * N^(-1/5); grid from lo - 3b to hi + 3b inclusive. Each value
    contributes to every grid point through a generator (no join), and the
    per-point sums are combined map-side. No rows when N < 2 or b = 0.
    """
    values = _clean(df, value)
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                       F.stddev_samp("v").alias("s")).first()
    n, s = stats["n"], stats["s"]
    empty = _bins_table(df, 1).limit(0).select(
        F.col("bin").alias("position"), F.lit(None).cast("double").alias("x"),
        F.lit(None).cast("double").alias("density"))
    if n < 2 or not s:
        return empty
    b = s * n ** (-0.2)
    if b == 0:
        return empty
    start, stop = stats["lo"] - 3 * b, stats["hi"] + 3 * b
    step = (stop - start) / (points - 1)
    grid_x = F.lit(start) + F.col("position") * step
    z = (grid_x - F.col("v")) / b
    contrib = (values.select("v", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("position"))
               .select("position", F.exp(-(z * z) / 2).alias("k")))
    norm = n * b * math.sqrt(2 * math.pi)
    return (contrib.groupBy("position").agg(F.sum("k").alias("k"))
            .select(F.col("position").cast("int"), grid_x.alias("x"), (F.col("k") / norm).alias("density")))
