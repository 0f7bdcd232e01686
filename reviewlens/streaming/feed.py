"""Parsing and validation of raw feed lines (shared by batch and streaming)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.schemas import FEED_RECORD_SCHEMA

NUMERIC_VARIANT_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

RECORD_COLUMNS = [f.name for f in FEED_RECORD_SCHEMA.fields]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL for a valid line) and the decoded record fields.

    A line is valid when it is one JSON object and nothing else, without repeated
    field names, whose review_id is a
    non-empty string and whose stars is absent, null or a number from 1 to 5.
    Otherwise the reason is 'unparsable', 'missing_review_id' or 'bad_stars',
    checked in that order. Record fields are read with the explicit record
    schema (missing fields become NULL, extra fields are ignored); they are
    meant for valid lines. Each line is parsed once, into a variant column
    that the checks and the fields share.
    """
    # The parser stops after the first value, so the line is read as the first of
    # two elements: whatever follows its object moves the hash or breaks the list.
    mark = F.sha2("value", 256)
    parsed = lines.select("*", mark.alias("_mark"), F.try_parse_json(
        F.concat(F.lit("["), "value", F.lit(',"'), mark, F.lit('"]'))).alias("_parsed"))
    complete = F.try_variant_get("_parsed", "$[1]", "string") == F.col("_mark")
    parsed = parsed.withColumn("_parsed", F.when(complete, F.try_variant_get("_parsed", "$[0]", "variant")))
    v = F.col("_parsed")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    rid = F.try_variant_get(v, "$.review_id", "variant")
    rid_ok = F.coalesce((F.schema_of_variant(rid) == "STRING")
                        & (F.try_variant_get(v, "$.review_id", "string") != ""), F.lit(False))
    stars = F.try_variant_get(v, "$.stars", "variant")
    stars_value = F.try_variant_get(v, "$.stars", "double")
    stars_ok = F.coalesce(stars.isNull() | F.is_variant_null(stars)
                          | (F.schema_of_variant(stars).rlike(NUMERIC_VARIANT_TYPE)
                             & (stars_value >= 1) & (stars_value <= 5)), F.lit(False))
    reason = (F.when(~is_object, F.lit("unparsable"))
              .when(~rid_ok, F.lit("missing_review_id"))
              .when(~stars_ok, F.lit("bad_stars")))
    fields = [F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
              for f in FEED_RECORD_SCHEMA.fields]
    return parsed.select(*lines.columns, reason.alias("reason"), *fields)


def valid_records(lines: DataFrame) -> DataFrame:
    """(line_no, arrived_at, value, record fields) of valid lines."""
    return (classify_lines(lines).filter(F.col("reason").isNull())
            .select("line_no", "arrived_at", "value", *RECORD_COLUMNS))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """(line_no, arrived_at, value, reason) of invalid lines."""
    return (classify_lines(lines).filter(F.col("reason").isNotNull())
            .select("line_no", "arrived_at", "value", "reason"))


def first_sends(records: DataFrame) -> DataFrame:
    """Batch form of re-send removal: of valid lines with equal value, keep the
    one with the smallest line_no (combined map-side with ``min_by``)."""
    row = F.struct("line_no", "arrived_at", *RECORD_COLUMNS)
    return (records.groupBy(F.sha2("value", 256).alias("_key"))
            .agg(F.min_by(row, "line_no").alias("_r")).select("_r.*"))


def current_records(records: DataFrame) -> DataFrame:
    """Batch form: per review_id, the valid line with the latest arrived_at,
    then the largest line_no."""
    row = F.struct("line_no", "arrived_at", *RECORD_COLUMNS)
    return (records.groupBy("review_id")
            .agg(F.max_by(row, F.struct("arrived_at", "line_no")).alias("_r")).select("_r.*"))
