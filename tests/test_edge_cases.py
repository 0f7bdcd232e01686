"""Hand-built tables with NULL, empty and repeated tokens, unmatched keys and
one-year elites; expected values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from conftest import local_table, rows_of
from reviewlens.operators import categories, elite, ratings
from reviewlens.sources.schemas import BUSINESS_SCHEMA, REVIEW_SCHEMA, USERS_SCHEMA


def business_rows(spark):
    rows = [("b1", 4.0, "Food, Coffee"), ("b2", 3.0, "Coffee, Food"), ("b3", 2.0, None),
            ("b4", 5.0, ""), ("b5", 3.5, "Food, Food,")]
    df = local_table(spark, rows, "business_id string, stars double, categories string")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in BUSINESS_SCHEMA.fields])


def review_rows(spark):
    rows = [("u1", "b1", 5.0), ("u2", "b1", 4.0), ("u1", "b2", 1.0), ("u3", "b2", 2.0),
            ("u3", "b9", 3.0), ("u2", "b3", None)]
    df = local_table(spark, rows, "user_id string, business_id string, stars double")
    df = df.withColumn("review_id", F.concat("user_id", F.lit("-"), "business_id"))
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in REVIEW_SCHEMA.fields])


def user_rows(spark):
    rows = [("u1", "2015,2016,2017"), ("u2", "2018"), ("u3", ""), ("u4", None), ("u5", "2016,2017")]
    df = local_table(spark, rows, "user_id string, elite string")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in USERS_SCHEMA.fields])


def test_raw_category_counts_keep_spaces_and_blanks(spark):
    got = rows_of(categories.category_counts(business_rows(spark)).collect())
    assert got == rows_of([("", 2), (" Food", 2), ("Food", 2), (" Coffee", 1), ("Coffee", 1)])


def test_clean_category_counts_count_each_business_once(spark):
    got = rows_of(categories.category_counts_clean(business_rows(spark)).collect())
    assert got == rows_of([("Food", 3), ("Coffee", 2)])


def test_association_law_commas_plus_one(spark):
    b = business_rows(spark)
    expected = b.filter(F.col("categories").isNotNull()).select(
        F.sum(F.size(F.split("categories", ",")))).first()[0]
    assert categories.category_association(b).count() == expected == 8


def test_top_k_breaks_ties_by_code_point(spark):
    top = categories.top_categories(business_rows(spark), 3).collect()
    assert [(r.position, r.category, r.n) for r in top] == [(1, "", 2), (2, " Food", 2), (3, "Food", 2)]


def test_full_join_keeps_ids_from_both_sides(spark):
    joined = ratings.rating_full_join(review_rows(spark), business_rows(spark))
    got = {r.business_id: (r.review_rating, r.listed_rating) for r in joined.collect()}
    assert len(got) == 6 and None not in got
    assert got["b9"] == (3.0, None) and got["b4"] == (None, 5.0) and got["b3"] == (None, 2.0)


def test_describe_ratings(spark):
    rows = {r.column: r for r in ratings.describe_ratings(review_rows(spark), business_rows(spark)).collect()}
    r, b = rows["review_rating"], rows["listed_rating"]
    assert (r.n, r.mean, round(r.stddev, 6), r.min, r.max) == (3, 3.0, 1.5, 1.5, 4.5)
    assert (b.n, b.mean, round(b.stddev, 6), b.min, b.max) == (5, 3.5, 1.118034, 2.0, 5.0)


def test_elite_year_association_rows(spark):
    assert elite.elite_year_association(user_rows(spark)).count() == 7


def test_elite_summary_raw(spark):
    got = [(r.is_elite, r.n_users, r.mean_years, r.min_years, r.max_years, r.percent, r.percent_text)
           for r in elite.elite_summary(user_rows(spark)).orderBy("is_elite").collect()]
    assert got == [(0, 2, 1.0, 1, 1, 50.0, "   50%"), (1, 2, 2.5, 2, 3, 50.0, "   50%")]


def test_elite_summary_clean(spark):
    got = [(r.is_elite, r.n_users, r.mean_years, r.min_years, r.max_years, r.percent)
           for r in elite.elite_summary_clean(user_rows(spark)).orderBy("is_elite").collect()]
    assert got == [(0, 2, 0.0, 0, 0, 40.0), (1, 3, 2.0, 1, 3, 60.0)]


def test_pie_labels_follow_the_flag(spark):
    got = {r.label: (r.percent, r.caption) for r in elite.elite_pie_series(user_rows(spark)).collect()}
    assert got == {"elite": (50.0, "50.0%"), "non-elite": (50.0, "50.0%")}


def test_percent_text_rounds_half_up(spark):
    from reviewlens.functions.formatting import caption_one_decimal, whole_percent_text
    row = spark.range(1).select(whole_percent_text(F.lit(12.5)).alias("a"),
                                caption_one_decimal(F.lit(27.14)).alias("b"),
                                caption_one_decimal(F.lit(0.25)).alias("c")).first()
    assert (row.a, row.b, row.c) == ("   13%", "27.1%", "0.3%")


def test_clean_tokens_trim_dedupe_and_drop_blanks(spark):
    from reviewlens.functions.lists import clean_token_count, clean_tokens, raw_token_count
    df = spark.createDataFrame([(" a, b,a ,, ",), ("",), (None,), ("x",)], "s string")
    got = df.select(clean_tokens("s").alias("t"), clean_token_count("s").alias("c"),
                    raw_token_count("s").alias("r")).collect()
    assert [(r.t, r.c, r.r) for r in got] == [(["a", "b"], 2, 5), ([], 0, 1), (None, 0, None), (["x"], 1, 1)]


@pytest.mark.parametrize("text,valid", [
    ("2024-02-29 23:59:59", True), ("2024-02-29", True), ("2023-02-29", False), ("2024-13-01", False),
    ("2024-01-01 24:00:00", False), ("2024-1-01", False), ("2024-01-01T10:00:00", False), (None, False),
    ("2024-01-01 10:00", False)])
def test_review_date_validity(spark, text, valid):
    from reviewlens.functions.dates import is_valid_review_date
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(is_valid_review_date("d")).first()[0] is valid


def test_latest_version_orders_date_only_as_midnight_and_bad_dates_first(spark):
    from reviewlens.operators.quality import latest_version
    rows = [("r1", "2020-01-01", 1.0), ("r1", "2020-01-01 10:00:00", 2.0), ("r2", None, 3.0),
            ("r2", "2019-05-05", 4.0), ("r3", "2021-02-30", 5.0), ("r3", "2001-01-01", 1.0)]
    df = spark.createDataFrame(rows, "review_id string, date string, stars double")
    df = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                     for f in REVIEW_SCHEMA.fields])
    got = {r.review_id: r.stars for r in latest_version(df).collect()}
    assert got == {"r1": 2.0, "r2": 4.0, "r3": 1.0}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_tenure_does_not_depend_on_ansi_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        clean = {r.user_id: r.elite_years for r in elite.elite_tenure_clean(user_rows(spark)).collect()}
        raw = {r.user_id: r.elite_years for r in elite.elite_tenure(user_rows(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert clean == {"u1": 3, "u2": 1, "u3": 0, "u4": 0, "u5": 2}
    assert raw == {"u1": 3, "u2": 1, "u3": 1, "u5": 2}
