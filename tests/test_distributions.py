"""Histogram, density and kernel-density laws."""

import math

from pyspark.sql import functions as F

from reviewlens.operators import distributions as dist


def values(spark, xs):
    return spark.createDataFrame([(float(x),) for x in xs], "v double")


def test_histogram_closed_last_bin(spark):
    rows = dist.histogram(values(spark, [0, 1, 2, 3, 4]), "v", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r.n) for r in rows] == [(0.0, 2.0, 2), (2.0, 4.0, 3)]


def test_histogram_of_equal_values_widens(spark):
    rows = dist.histogram(values(spark, [3, 3]), "v", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r.n) for r in rows] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_histogram_ignores_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (2.0,)], "v double")
    assert sum(r.n for r in dist.histogram(df, "v", 4).collect()) == 2


def test_empty_input_gives_no_rows(spark):
    empty = spark.createDataFrame([], "v double")
    assert dist.histogram(empty, "v").count() == 0
    assert dist.density_histogram(empty, "v").count() == 0
    assert dist.kernel_density(empty, "v").count() == 0


def test_exact_quantiles_match_linear_interpolation(spark):
    import random
    rnd = random.Random(5)
    xs = [rnd.choice([1, 1.5, 2, 4.25, 5]) for _ in range(500)] + [rnd.random() * 5 for _ in range(300)]
    got = dist.exact_quantile(values(spark, xs), "v", [0.25, 0.5, 0.75, 0.9])
    s = sorted(xs)
    for p, v in got.items():
        pos = p * (len(s) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        assert abs(v - (s[lo] + (pos - lo) * (s[hi] - s[lo]))) < 1e-12


def test_density_histogram_has_unit_area(spark, sf001):
    from reviewlens.plans.distributions import review_rating_density_histogram
    rows = review_rating_density_histogram(spark, sf001).collect()
    assert abs(sum(r.density * (r.upper - r.lower) for r in rows) - 1) < 1e-9


def test_kde_integrates_to_about_one(spark, sf001):
    from reviewlens.plans.distributions import review_rating_kde
    rows = sorted(review_rating_kde(spark, sf001).collect(), key=lambda r: r.position)
    assert len(rows) == 100 and all(r.density > 0 for r in rows)
    step = rows[1].x - rows[0].x
    area = sum((a.density + b.density) / 2 * step for a, b in zip(rows, rows[1:]))
    assert abs(area - 1) < 0.02


def test_log_edges(spark):
    rows = dist.histogram_edges(values(spark, [0, 1, 10, 100]), "v", 2).orderBy("position").collect()
    assert [r.edge for r in rows] == [0.0, 50.0, 100.0]
    assert rows[0].magnitude is None and abs(rows[2].magnitude - 2.0) < 1e-12
