"""Readers, column listings and the capped pandas hand-off."""

import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.profile import table_columns, to_pandas_capped
from reviewlens.sources import BUSINESS_SCHEMA, read_json, read_table, scan_format


def test_json_round_trip_keeps_rows_and_types(spark, odd):
    business = read_table(spark, odd, "business")
    path = f"{tempfile.mkdtemp(prefix='json-test-')}/business"
    business.write.json(path)
    back = read_json(spark, path, BUSINESS_SCHEMA)
    assert back.schema == business.schema
    assert sorted(map(str, back.collect())) == sorted(map(str, business.collect()))


def test_json_reader_reports_broken_lines(spark):
    # Made-up JSON lines: two good ones and one cut short.
    path = f"{tempfile.mkdtemp(prefix='json-bad-')}/lines.json"
    with open(path, "w") as f:
        f.write('{"business_id": "a", "stars": 4.0}\n{"business_id": "b", "stars": 2.5}\n{"business_id": "c", "st\n')
    df = read_json(spark, path)
    assert df.count() == 3 and "_corrupt_record" in df.columns


def test_scan_format_projects_columns(spark, sf0001):
    df = scan_format(spark, f"{sf0001}/review.parquet", "parquet", ["review_id", "stars"])
    assert df.columns == ["review_id", "stars"]
    assert "ReadSchema: struct<review_id:string,stars:double>" in df._jdf.queryExecution().executedPlan().toString()


def test_table_columns_in_order(spark, sf0001):
    users = read_table(spark, sf0001, "users")
    rows = table_columns(spark, "users", users).orderBy("position").collect()
    assert [r.column for r in rows] == users.columns and rows[0].position == 1


def test_pandas_hand_off_is_capped(spark):
    df = spark.range(10)
    assert len(to_pandas_capped(df, 10)) == 10
    with pytest.raises(ValueError):
        to_pandas_capped(df, 9)


def test_explode_keep_all(spark):
    from reviewlens.functions.lists import explode_keep_all
    df = spark.createDataFrame([("u1", "2019,2020,"), ("u2", None), ("u3", "")], "user_id string, elite string")
    rows = explode_keep_all(df, "elite", "year").collect()
    assert [(r.user_id, r.elite, r.year) for r in rows] == [
        ("u1", "2019,2020,", "2019"), ("u1", "2019,2020,", "2020"), ("u1", "2019,2020,", ""), ("u3", "", "")]
    assert explode_keep_all(df, "elite", "year").columns == ["user_id", "elite", "year"]
    assert df.select(F.lit(1)).count() == 3
