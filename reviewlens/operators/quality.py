"""Data quality: orphans, reconciliations, latest versions and validation.

Existence checks first find the missing ids with an anti join of distinct ids
(narrow rows, skew-safe), then join the ids of reviews to that set. Whole
review rows, text included, are never shuffled on a business or user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.dates import is_valid_review_date, review_time_key
from reviewlens.sources.schemas import REVIEW_SCHEMA

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]


def missing_keys(referenced: DataFrame, listed: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct ``key`` values of ``referenced`` that ``listed`` lacks, with
    ``flag`` set to true.

    Both sides are reduced to distinct ids first (combined map-side, so a hot
    id is one partial row per task).
    """
    return (referenced.select(key).distinct()
            .join(listed.select(key).distinct(), key, "left_anti")
            .withColumn(flag, F.lit(True)))


def orphan_references(review: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (review_id, business_id, user_id) whose business or user is
    missing, with missing_business and missing_user (true or false).

    Only these three columns are ever shuffled on a business or user id.
    """
    ids = review.select("review_id", "business_id", "user_id").distinct()
    found = (ids.join(missing_keys(review, business, "business_id", "missing_business"), "business_id")
             .unionByName(ids.join(missing_keys(review, users, "user_id", "missing_user"), "user_id"),
                          allowMissingColumns=True))
    return found.groupBy("review_id", "business_id", "user_id").agg(
        *[F.coalesce(F.max(flag), F.lit(False)).alias(flag) for flag in ("missing_business", "missing_user")])


def orphan_reviews(review: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """Review ids with a row pointing at a missing business or user."""
    agg = orphan_references(review, business, users).groupBy("review_id").agg(
        F.min(F.struct("business_id", "user_id")).alias("ids"),
        F.max("missing_business").alias("missing_business"),
        F.max("missing_user").alias("missing_user"))
    return agg.select("review_id", "ids.business_id", "ids.user_id", "missing_business", "missing_user")


def businesses_without_reviews(business: DataFrame, review: DataFrame) -> DataFrame:
    listed = business.groupBy("business_id").agg(F.count(F.lit(1)).alias("listed_rows"))
    reviewed = review.select("business_id").distinct()
    return listed.join(reviewed, "business_id", "left_anti")


def review_count_reconciliation(business: DataFrame, review: DataFrame) -> DataFrame:
    """Listed review count against distinct review ids present, per business."""
    listed = business.groupBy("business_id").agg(F.max("review_count").alias("listed_count"))
    actual = review.groupBy("business_id").agg(F.count_distinct("review_id").alias("actual_reviews"))
    joined = listed.join(actual, "business_id", "left")
    actual_col = F.coalesce("actual_reviews", F.lit(0)).cast("long")
    return joined.select("business_id", "listed_count", actual_col.alias("actual_reviews"),
                         (F.col("listed_count") - actual_col).alias("difference"))


def user_activity_reconciliation(users: DataFrame, review: DataFrame) -> DataFrame:
    """Listed count and average of each user against the reviews present."""
    actual = review.groupBy("user_id").agg(
        F.count_distinct("review_id").alias("actual_reviews"),
        F.avg("stars").alias("actual_average"))
    joined = users.select("user_id", F.col("review_count").alias("listed_count"),
                          F.col("average_stars").alias("listed_average")).join(actual, "user_id", "left")
    return joined.select(
        "user_id", "listed_count",
        F.coalesce("actual_reviews", F.lit(0)).cast("long").alias("actual_reviews"),
        "listed_average", "actual_average",
        (F.col("listed_average") - F.col("actual_average")).alias("average_gap"))


def latest_version(review: DataFrame) -> DataFrame:
    """One row per review_id: the row with the latest date.

    ``max_by`` over the whole row is combined map-side, so repeated ids never
    need a full sort; invalid or NULL dates order first.
    """
    keyed = review.select("review_id", review_time_key("date").alias("_key"),
                          F.struct(*REVIEW_COLUMNS).alias("_row"))
    return (keyed.groupBy("review_id").agg(F.max_by("_row", "_key").alias("_row"))
            .select("_row.*"))


def review_checks(review: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """Every stored review row with the list of checks it fails.

    Duplicate rows are detected by grouping on all columns (combined map-side,
    so even a row copied a million times is one partial row per task): within
    each group of identical rows, all but the first copy fail.
    """
    counted = review.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    # The join sees each distinct row once, on three ids together, so no hot id
    # gathers rows; copies are expanded afterwards, inside each task.
    checked = counted.join(orphan_references(review, business, users),
                           ["review_id", "business_id", "user_id"], "left")
    joined = checked.select("*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    stars = F.col("stars")
    reasons = F.filter(F.array(
        F.when(stars.isNull(), F.lit("missing_stars")),
        F.when(stars.isNotNull() & ((stars < 1) | (stars > 5)), F.lit("bad_stars")),
        F.when(~is_valid_review_date("date"), F.lit("bad_date")),
        F.when(F.col("missing_business"), F.lit("unknown_business")),
        F.when(F.col("missing_user"), F.lit("unknown_user")),
        F.when(F.col("_copy") > 1, F.lit("repeated_row")),
    ), lambda r: r.isNotNull())
    return joined.select(*REVIEW_COLUMNS, reasons.alias("reasons"))


def validation_report(quarantine: DataFrame) -> DataFrame:
    """(review_id, reason, n_rows) over quarantined rows."""
    return (quarantine.select("review_id", F.explode("reasons").alias("reason"))
            .groupBy("review_id", "reason").agg(F.count(F.lit(1)).alias("n_rows")))


def review_upsert(stored: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Merge feed records into stored reviews by review_id; the feed wins.

    ``stored`` is reduced to its latest version per id and ``feed_records`` to
    its current record per id (latest arrived_at, then line_no); the merge is
    a full outer join on review_id with both sides keyed and partitioned alike.
    """
    current = (feed_records
               .select("review_id", F.struct("arrived_at", "line_no").alias("_order"),
                       F.struct(*REVIEW_COLUMNS).alias("_row"))
               .groupBy("review_id").agg(F.max_by("_row", "_order").alias("_feed")))
    base = latest_version(stored).select("review_id", F.struct(*REVIEW_COLUMNS).alias("_stored"))
    merged = base.join(current, "review_id", "full")
    row = F.when(F.col("_feed").isNotNull(), F.col("_feed")).otherwise(F.col("_stored"))
    source = F.when(F.col("_feed").isNotNull(), F.lit("feed")).otherwise(F.lit("review"))
    return merged.select(row.alias("_row"), source.alias("source")).select("_row.*", "source")
