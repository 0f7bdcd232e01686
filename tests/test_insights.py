"""Agreement of elite users with everyone else, on small made-up ratings."""

from itertools import combinations

import pytest

from reviewlens.operators.insights import elite_trust_test

REVIEWS = "business_id string, user_id string, stars double"
USERS = "user_id string, elite string"


def test_p_value_is_near_that_of_all_splits(spark):
    stars = {"e1": 4.0, "e2": 4.0, "e3": 3.0, "o1": 1.0, "o2": 5.0, "o3": 4.0, "o4": 2.0}
    review = spark.createDataFrame([("b", u, s) for u, s in stars.items()] + [("alone", "e1", 1.0), ("b", "e1", None)], REVIEWS)
    users = spark.createDataFrame([(u, "2010,2011" if u[0] == "e" else "") for u in stars], USERS)
    total = sum(stars.values())
    gaps = [abs(s - (total - s) / 6) for s in stars.values()]

    def difference(chosen):
        inside = sum(gaps[i] for i in chosen)
        return abs(inside / 3 - (sum(gaps) - inside) / 4)

    splits = [difference(c) for c in combinations(range(7), 3)]
    got = elite_trust_test(review, users).first()
    assert (got.n_elite, got.n_other) == (3, 4)
    assert got.observed == pytest.approx(splits[0])
    assert got.p_value == pytest.approx(sum(d >= splits[0] - 1e-9 for d in splits) / len(splits), abs=0.05)


def test_without_elite_users_there_is_no_test(spark):
    review = spark.createDataFrame([("b", "o1", 1.0), ("b", "o2", 3.0)], REVIEWS)
    got = elite_trust_test(review, spark.createDataFrame([("o1", ""), ("o2", "2010")], USERS)).first()
    assert (got.n_elite, got.n_other, got.elite_gap, got.observed, got.p_value) == (0, 2, None, None, None)
