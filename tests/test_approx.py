"""Approximate jobs against exact answers, within their stated error."""

import math

from pyspark.sql import functions as F

from reviewlens.operators import categories
from reviewlens.plans import categories as cat_jobs
from reviewlens.plans import ratings as rating_jobs
from reviewlens.plans import tables
from reviewlens.sources import read_table


def test_approx_distinct_categories_within_five_percent(spark, sf001):
    exact = cat_jobs.distinct_category_count(spark, sf001).first()[0]
    approx = cat_jobs.approx_distinct_categories(spark, sf001).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_reviewers_per_business(spark, odd):
    review = read_table(spark, odd, "review")
    exact = {r.business_id: r.n for r in review.groupBy("business_id").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.business_id: r.n_users for r in rating_jobs.approx_distinct_reviewers_per_business(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles_rank_error(spark, sf001):
    means = sorted(r.review_rating for r in rating_jobs.mean_rating_by_business(spark, sf001).collect()
                   if r.review_rating is not None)
    n = len(means)
    for row in rating_jobs.approx_rating_quantiles(spark, sf001).collect():
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(means) if v == row.value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_top_categories_close_to_exact(spark, sf001):
    business = read_table(spark, sf001, "business")
    exact = {r.category: r.n for r in categories.category_counts_clean(business).collect()}
    b = business.select("business_id").distinct().count()
    approx = cat_jobs.approx_top_categories(spark, sf001).collect()
    assert [r.position for r in approx] == list(range(1, len(approx) + 1))
    for r in approx:
        assert abs(r.n - exact[r.category]) <= 0.01 * b
    twentieth = sorted(exact.values(), reverse=True)[19]
    shown = {r.category for r in approx}
    assert all(c in shown for c, n in exact.items() if n > twentieth + 0.02 * b)


def test_table_schema_lists_nested_fields(spark, sf0001):
    rows = {(r.table_name, r.path): r for r in tables.table_schema(spark, sf0001).collect()}
    assert rows[("business", "attributes")].type.startswith("struct<BusinessAcceptsCreditCards:string")
    assert rows[("business", "attributes.WiFi")].type == "string"
    assert rows[("review_feed", "arrived_at")].type == "timestamp"
    positions = sorted(r.position for r in rows.values() if r.table_name == "business")
    assert positions == list(range(1, len(positions) + 1)) and len(positions) == 14 + 3 + 7
    assert rows[("users", "user_id")].position == 1
