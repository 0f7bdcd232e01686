"""Jobs on reviewers against dense versions, on small made-up reviews."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import history
from reviewlens.operators.star_model import in_even_parts, review_star_model

RATINGS = "user_id string, business_id string, stars double"


def made_up_ratings(n=900, seed=4):
    """Ratings with a business and a user that hold a third of them each, repeated pairs and missing stars."""
    pick = random.Random(seed)
    rows = [("u0" if k % 3 == 0 else f"u{pick.randint(1, 60)}", "b0" if k % 3 == 1 else f"b{pick.randint(1, 30)}",
             None if k % 50 == 0 else float(pick.randint(1, 5))) for k in range(n)]
    return rows + [("alone", "own", 5.0), ("unrated", "b0", None)]


def test_edits_change_the_rating_only_afterwards(spark):
    rows = [("b", "r1", "2020-01-01", 1.0), ("b", "r1", "2020-01-01 00:00:00", 4.0), ("b", "r1", "2020-01-03 10:00:00", 5.0),
            ("b", "r2", "2020-01-02", 2.0), ("b", "r3", "2020-01-03 10:00:00", 3.0), ("b", "r4", "2020-01-03 10:00:01", 3.0),
            ("b", "r5", "2020-13-01", 3.0), ("b", "r6", None, 3.0), ("b", "r7", "2021-01-01", None), ("c", "r1", "2022-01-01", 2.0)]
    review = spark.createDataFrame(rows + rows[:4], "business_id string, review_id string, date string, stars double")
    found = {(r[0], r[1]): tuple(r[2:]) for r in history.rating_when_written(review).collect()}
    assert found == {
        ("b", "r1"): ("2020-01-01 00:00:00", 1.0, 0, None), ("b", "r2"): ("2020-01-02 00:00:00", 2.0, 1, 1.0),
        ("b", "r3"): ("2020-01-03 10:00:00", 3.0, 2, 1.5), ("b", "r4"): ("2020-01-03 10:00:01", 3.0, 3, pytest.approx(10 / 3)),
        ("c", "r1"): ("2022-01-01 00:00:00", 2.0, 0, None)}


def test_sketches_answer_for_all_periods_and_take_more_reviews(spark, tmp_path):
    pick = random.Random(3)
    rows = [(f"u{pick.randint(0, 5000)}", f"2020-{pick.randint(1, 3):02}-{pick.randint(1, 28):02}") for _ in range(9000)]
    rows += [("u1", "bad"), ("u2", None)]
    folder = f"{tmp_path}/daily"
    history.add_daily_reviewers(spark.createDataFrame(rows[:4000], "user_id string, date string"), folder)
    files = {p.name for p in (tmp_path / "daily").iterdir()}
    history.add_daily_reviewers(spark.createDataFrame(rows[4000:], "user_id string, date string"), folder)
    assert files < {p.name for p in (tmp_path / "daily").iterdir()}
    table = pd.DataFrame(rows, columns=["user", "day"]).dropna()
    table = table.assign(day=pd.to_datetime(table.day, errors="coerce")).dropna()
    found = history.active_reviewers(spark, folder).toPandas().set_index("day")
    assert len(found) == table.day.nunique()
    for day, row in found.iterrows():
        back = (pd.Timestamp(day) - table.day).dt.days
        for name, days in (("users_1_day", 1), ("users_7_days", 7), ("users_30_days", 30), ("users_ever", 10_000)):
            expected = table.user[(back >= 0) & (back < days)].nunique()
            assert abs(row[name] - expected) <= max(2, 0.05 * expected)


def test_star_model_learns_words_and_keeps_versions_together(spark):
    pick = random.Random(9)
    moods = {1.0: ["awful", "rude", "never"], 3.0: ["fine", "average", "plain"], 5.0: ["great", "lovely", "friendly"]}
    rows = []
    for k in range(2000):
        stars = pick.choice(list(moods))
        words = pick.choices(moods[stars], k=3) + pick.choices(["food", "place", "the", "staff"], k=10)
        rows.append((f"r{k % 1500}", stars, " ".join(pick.sample(words, len(words)))))
    rows += [("blank", 5.0, " \n"), ("none", 5.0, None), ("unrated", None, "great")]
    found = review_star_model(spark.createDataFrame(rows, "review_id string, stars double, text string")).toPandas()
    assert found.review_id.is_unique and 0.15 < len(found) / 1500 < 0.25 and found.predicted.between(1, 5).all()
    by_id = pd.DataFrame(rows, columns=["review_id", "stars", "text"]).groupby("review_id").stars.agg(set)
    assert all(s in by_id[r] for r, s in zip(found.review_id, found.stars))
    assert ((found.predicted - found.stars) ** 2).mean() < 0.2 * found.stars.var()


def test_training_is_dealt_evenly_from_one_large_file(spark, monkeypatch):
    monkeypatch.setattr("reviewlens.operators.star_model.ROWS_IN_TASK", 100)
    rows = spark.range(2000).selectExpr("cast(id as string) as review_id", "'good' as text").coalesce(1)
    sizes = [r["count"] for r in in_even_parts(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 200
