"""Feed ingestion as a stream: stop/resume, re-sends, rejects and aggregates."""

import glob
import json
import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from conftest import rows_of
from reviewlens.sources import read_table
from reviewlens.streaming import aggregates, bursts, ingest
from reviewlens.streaming.feed import (classify_lines, current_records, first_sends,
                                       rejected_lines, valid_records)

CHUNKS = 4


def write_chunks(spark, lines, src, chunks):
    """Split the feed by line_no into files written oldest first."""
    bounds = lines.agg(F.min("line_no"), F.max("line_no")).first()
    lo, hi = bounds[0], bounds[1]
    width = (hi - lo) // CHUNKS + 1
    for i in chunks:
        part = lines.filter((F.col("line_no") - lo) / width >= i).filter((F.col("line_no") - lo) / width < i + 1)
        path = f"{src}/chunk_{i}"
        part.coalesce(1).write.parquet(path)
        for f in glob.glob(f"{path}/*.parquet"):
            os.utime(f, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))


def run_ingest(spark, src, out, cp):
    lines = ingest.read_feed_stream(spark, src, "*.parquet", max_files_per_trigger=1, recursive=True)
    ingest.run_to_end(ingest.start_ingest(lines, out, cp))


def test_ingest_survives_stop_and_resume(spark, odd):
    lines = read_table(spark, odd, "review_feed")
    base = tempfile.mkdtemp(prefix="feed-test-")
    src, out, cp = f"{base}/src", f"{base}/out", f"{base}/cp"
    write_chunks(spark, lines, src, [0, 1])
    run_ingest(spark, src, out, cp)
    first_part = ingest.read_records(spark, out).count()
    write_chunks(spark, lines, src, [2, 3])
    run_ingest(spark, src, out, cp)
    records = ingest.read_records(spark, out)
    assert 0 < first_part < records.count()
    assert records.count() == records.select("line_no").distinct().count()
    expected = first_sends(valid_records(lines)).drop("value")
    assert rows_of(records.collect()) == rows_of(expected.collect())
    rejects = ingest.read_rejects(spark, out)
    assert rows_of(rejects.collect()) == rows_of(rejected_lines(lines).collect())


def test_every_line_accounted_once(spark, odd):
    lines = read_table(spark, odd, "review_feed")
    classified = classify_lines(lines)
    valid = classified.filter(F.col("reason").isNull())
    kept = first_sends(valid_records(lines)).count()
    resent = valid.count() - kept
    rejected = classified.filter(F.col("reason").isNotNull()).count()
    assert kept + resent + rejected == lines.count()
    assert resent > 0 and rejected > 0


def test_line_classification(spark):
    # Made-up feed lines covering every rejection reason.
    values = [
        '{"review_id": "r1", "stars": 4}',
        '{"review_id": "r2", "stars": null, "extra": 1}',
        '{"review_id": "r3"}',
        '{"review_id": "r4", "stars": "five"}',
        '{"review_id": "r5", "stars": 6}',
        '{"review_id": "", "stars": 3}',
        '{"review_id": 7, "stars": 3}',
        '{"stars": 3}',
        '{"review_id": "r9", "stars": 3',
        '[1, 2]',
        '{"review_id": "r10", "text": "caf\\u00e9"}',
        '{"review_id": "r11", "stars": 4} junk',
        '{"review_id": "r12"}{"review_id": "r13"}',
        '{"review_id": "r14", "stars": 3},',
        '{"review_id": "r15", "review_id": "r16"}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")
    got = {r.line_no: (r.reason, r.text) for r in classify_lines(df).collect()}
    assert [got[i][0] for i in range(len(values))] == [
        None, None, None, "bad_stars", "bad_stars", "missing_review_id", "missing_review_id",
        "missing_review_id", "unparsable", "unparsable", None,
        "unparsable", "unparsable", "unparsable", "unparsable"]
    assert got[10][1] == "café"


def _run_changes(spark, build, finish, data_dir):
    base = tempfile.mkdtemp(prefix="agg-test-")
    lines = ingest.read_feed_stream(spark, data_dir, "review_feed.parquet")
    q = aggregates.start_changelog(build(aggregates.version_changes(lines)), f"{base}/log", f"{base}/cp")
    ingest.run_to_end([q])
    return finish(spark, f"{base}/log")


def test_business_ratings_follow_current_versions(spark, odd):
    got = _run_changes(spark, aggregates.business_rating_changes, aggregates.final_business_ratings, odd)
    cur = current_records(valid_records(read_table(spark, odd, "review_feed")))
    expected = cur.groupBy("business_id").agg(F.count("*").alias("n_reviews"), F.count("stars").alias("n_rated"),
                                              F.avg("stars").alias("mean_stars"))
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_daily_counts_follow_current_versions(spark, odd):
    from reviewlens.functions.dates import utc_epoch_micros
    got = _run_changes(spark, aggregates.daily_count_changes, aggregates.final_daily_counts, odd)
    cur = current_records(valid_records(read_table(spark, odd, "review_feed"))).filter(F.col("date").isNotNull())
    late = (F.unix_micros("arrived_at") - utc_epoch_micros("date")) > 24 * 3_600_000_000
    expected = cur.groupBy(F.substring("date", 1, 10).alias("day")).agg(
        F.count("*").alias("n_reviews"), F.count_if(late).alias("n_late"))
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_category_counts_follow_current_versions(spark, odd):
    from reviewlens.operators.categories import category_association_clean
    business = read_table(spark, odd, "business")
    got = _run_changes(spark, lambda ch: aggregates.category_count_changes(ch, business),
                       aggregates.final_category_counts, odd)
    cur = current_records(valid_records(read_table(spark, odd, "review_feed")))
    expected = (cur.join(category_association_clean(business), "business_id")
                .groupBy("category").agg(F.count("*").alias("n_reviews")))
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_ratings_over_several_batches_follow_edits_and_survive_a_restart(spark, odd):
    feed = read_table(spark, odd, "review_feed")
    base = tempfile.mkdtemp(prefix="batches-test-")
    # Each part arrives after the stream has stopped, so edits meet versions kept from earlier batches.
    for part in range(3):
        feed.filter(F.pmod("line_no", F.lit(3)) == part).coalesce(1).write.parquet(f"{base}/src/part{part}")
        aggregated = aggregates.business_rating_changes(aggregates.version_changes(
            ingest.read_feed_stream(spark, f"{base}/src", max_files_per_trigger=1, recursive=True)))
        ingest.run_to_end([aggregates.start_changelog(aggregated, f"{base}/log", f"{base}/cp")])
    assert spark.read.parquet(f"{base}/log").select("batch_id").distinct().count() >= 3
    expected = current_records(valid_records(feed)).groupBy("business_id").agg(
        F.count("*").alias("n_reviews"), F.count("stars").alias("n_rated"), F.avg("stars").alias("mean_stars"))
    assert rows_of(aggregates.final_business_ratings(spark, f"{base}/log").collect()) == rows_of(expected.collect())


def test_bursts_forget_old_lines_and_do_not_depend_on_batches(spark):
    # Made-up lines of 40 days, in order of arrival: each is sent twice, some arrive too late.
    base, days = tempfile.mkdtemp(prefix="bursts-test-"), 40
    lines = []
    for hour in range(days * 24):
        written = datetime(2024, 1, 1) + timedelta(hours=hour)
        line = json.dumps({"review_id": f"r{hour}", "business_id": f"b{hour // 30 % 5}", "stars": hour % 5 + 1, "date": str(written)})
        lines += [(written + timedelta(hours=late), line) for late in (0, 24, 25)]
    rows = [(k, at, line) for k, (at, line) in enumerate(sorted(lines))]
    feed = spark.createDataFrame(rows, "line_no bigint, arrived_at timestamp, value string")

    def run(name, parts):
        for part in range(parts):
            path = f"{base}/{name}/part{part}"
            feed.filter(F.floor(F.col("line_no") * parts / len(rows)) == part).coalesce(1).write.parquet(path)
            counts = bursts.burst_counts(ingest.read_feed_stream(spark, f"{base}/{name}", max_files_per_trigger=1, recursive=True))
            query = aggregates.start_changelog(counts, f"{base}/{name}-log", f"{base}/{name}-cp")
            ingest.run_to_end([query])
            kept = [sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress]
            yield kept[-1]

    whole, kept = list(run("whole", 1)), list(run("parts", 10))
    assert max(whole + kept) < 100  # of 960 different lines
    found = [rows_of(bursts.final_bursts(spark, f"{base}/{name}-log").collect()) for name in ("whole", "parts")]
    assert found[0] == found[1] and len(found[0]) > 100
    # A day of hourly reviews, each counted once.
    assert max(r[2] for r in found[0]) == 24


def test_aggregates_over_a_feed_without_files_are_empty(spark):
    base = tempfile.mkdtemp(prefix="empty-feed-")
    os.makedirs(f"{base}/src")
    lines = ingest.read_feed_stream(spark, f"{base}/src", "*.parquet")
    q = aggregates.start_changelog(aggregates.business_rating_changes(aggregates.version_changes(lines)),
                                   f"{base}/log", f"{base}/cp")
    ingest.run_to_end([q])
    got = aggregates.final_business_ratings(spark, f"{base}/log")
    assert got.count() == 0
    assert got.columns == ["business_id", "n_reviews", "n_rated", "mean_stars"]


def test_ingest_of_a_feed_without_files_is_empty(spark):
    base = tempfile.mkdtemp(prefix="empty-ingest-")
    os.makedirs(f"{base}/src")
    run_ingest(spark, f"{base}/src", f"{base}/out", f"{base}/cp")
    assert ingest.read_records(spark, f"{base}/out").count() == 0
    assert ingest.read_rejects(spark, f"{base}/out").columns == ["line_no", "arrived_at", "value", "reason"]
