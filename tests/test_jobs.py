"""Jobs that write tables, and plan-shape checks."""

import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from reviewlens.plans import categories, quality, ratings
from reviewlens.sources import read_table
from reviewlens.streaming.feed import valid_records


def test_validation_splits_every_row(spark, odd):
    out = tempfile.mkdtemp(prefix="validation-test-")
    report = quality.validate_reviews(spark, read_table(spark, odd, "review"), read_table(spark, odd, "business"),
                                      read_table(spark, odd, "users"), out)
    clean = spark.read.parquet(f"{out}/clean")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert clean.count() + quarantine.count() == read_table(spark, odd, "review").count()
    assert quarantine.filter(F.size("reasons") == 0).count() == 0
    reasons = {r.reason for r in report.select("reason").distinct().collect()}
    assert {"missing_stars", "repeated_row", "unknown_business", "unknown_user"} <= reasons


def test_upsert_is_idempotent(spark, odd):
    path = f"{tempfile.mkdtemp(prefix='upsert-test-')}/review"
    assert quality.write_version(read_table(spark, odd, "review"), path) == 0
    feed = valid_records(read_table(spark, odd, "review_feed"))
    once = rows_of(quality.upsert_into(spark, path, feed).collect())
    twice = rows_of(quality.upsert_into(spark, path, feed).collect())
    assert once == twice
    assert quality.current_version(spark, path) == 2
    merged = quality.read_current(spark, path)
    assert merged.count() == merged.select("review_id").distinct().count()
    assert merged.filter(F.col("source") == "feed").count() > 0
    first = spark.read.parquet(path).filter(F.col("version") == 0)
    assert first.count() == read_table(spark, odd, "review").count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_only_the_category_column(spark, sf0001):
    df = categories.top_categories(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<categories:string>" in text
    assert "TakeOrderedAndProject" in text


def test_unfinished_version_is_never_read(spark, sf0001):
    path = f"{tempfile.mkdtemp(prefix='versions-test-')}/review"
    quality.write_version(read_table(spark, sf0001, "review"), path)
    # An interrupted write leaves a version folder without the success marker.
    spark.range(3).write.parquet(f"{path}/version=1")
    import glob
    import os
    os.remove(glob.glob(f"{path}/version=1/_SUCCESS")[0])
    assert quality.current_version(spark, path) == 0
    assert quality.write_version(read_table(spark, sf0001, "review").limit(1), path) == 2
    assert quality.current_version(spark, path) == 2


def test_hot_key_aggregations_combine_before_shuffling(spark, sf0001):
    """Per-business and per-user aggregates run a partial aggregate on the map
    side, so a business with a third of all reviews sends one row per task."""
    for job in (ratings.mean_rating_by_business, ratings.mean_rating_by_user, ratings.monthly_review_volume):
        plan = _plan(job(spark, sf0001))
        assert "partial_" in plan, job.__name__


def test_full_join_reuses_the_aggregation_partitioning(spark, sf0001):
    """The full outer join of the two per-business means needs no shuffle of
    its own: each side is already hash-partitioned by business_id."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = ratings.rating_full_join(spark, sf0001)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan
    if "SortMergeJoin" in plan:
        assert plan.count("Exchange hashpartitioning") == 2


def _exchange_inputs(plan: str, kind: str) -> list[str]:
    """The subtree text under every exchange of one kind in a plan."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if f"Exchange {kind}" not in line or "ReusedExchange" in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        sub = []
        for nxt in lines[i + 1:]:
            if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                break
            sub.append(nxt)
        out.append("\n".join(sub))
    return out


def test_validation_never_shuffles_texts_on_a_hot_id(spark, sf0001):
    from reviewlens.operators.quality import review_checks
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = _plan(review_checks(*[read_table(spark, sf0001, t) for t in ("review", "business", "users")]))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for key in ("business_id", "user_id"):
        moved = _exchange_inputs(plan, f"hashpartitioning({key}#")
        assert moved and not any("text#" in sub for sub in moved)
