"""Competitors nearby and similar businesses against brute force, on small made-up tables."""

import math
import random
from fractions import Fraction

import pytest

from reviewlens.operators.competition import nearby_competitor_rank
from reviewlens.operators.similar import alike_in_blocks, similar_businesses

LISTING = "business_id string, is_open bigint, stars double, latitude double, longitude double, categories string"


def km(a, b):
    (p, q), (r, s) = (map(math.radians, place) for place in (a, b))
    part = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(part)))


def expected_ranks(rows, within=10):
    places, categories = {}, {}
    for business, is_open, stars, latitude, longitude, names in rows:
        categories.setdefault(business, set()).update(n.strip() for n in (names or "").split(",") if n.strip())
        if is_open == 1 and None not in (stars, latitude, longitude) and abs(latitude) <= 90 and abs(longitude) <= 180:
            places.setdefault(business, []).append((latitude, longitude, stars))
    known = {b: (min(p)[:2], sum(s for *_, s in p) / len(p)) for b, p in places.items()}
    found = {}
    for business, (place, rating) in known.items():
        for category in categories[business]:
            near = [r for other, (p, r) in known.items()
                    if other != business and category in categories[other] and km(place, p) <= within]
            found[business, category] = (pytest.approx(rating), len(near), 1 + sum(r > rating + 1e-9 for r in near))
    return found


@pytest.mark.parametrize("direct_pairs", [100_000, 20])
def test_ranks_equal_brute_force(spark, direct_pairs):
    pick = random.Random(2)
    rows = []
    # A city, the 180th meridian, a pole, and a mall whose shops share one place.
    for k, (latitude, longitude, spread) in enumerate([(33.4, -112.0, 0.2), (-17.0, 180.0, 0.15), (90.0, 0.0, 0.1), (33.4, -112.0, 0.0)]):
        for n in range(60):
            north, east = latitude + pick.uniform(-spread, spread), longitude + pick.uniform(-spread, spread)
            north, east = min(north, 90.0), east - 360 if east > 180 else east
            if latitude == 90:
                east = pick.uniform(-180, 180)
            rows.append((f"b{k}-{n}", 1, pick.randint(2, 10) / 2, north, east, pick.choice(["Food", "Food, Bars ,", "Bars,,Food", "Spas"])))
    rows += [("b0-1", 1, 1.0, 33.4, -112.0, "Gyms"), ("b0-2", 0, 5.0, 33.4, -112.0, "Gyms"), ("shut", 0, 5.0, 33.4, -112.0, "Food"),
             ("unrated", 1, None, 33.4, -112.0, "Food"), ("nowhere", 1, 4.0, None, -112.0, "Food"), ("beyond", 1, 4.0, 91.0, 0.0, "Food"),
             ("plain", 1, 4.0, 33.4, -112.0, None), ("alone", 1, 4.0, 0.0, 0.0, "Food")]
    table = spark.createDataFrame(rows, LISTING)
    found = {(r[0], r[1]): tuple(r[2:]) for r in nearby_competitor_rank(table, direct_pairs=direct_pairs).collect()}
    assert found == expected_ranks(rows)
    assert found["alone", "Food"][1:] == (0, 1) and max(n for _, n, _ in found.values()) > 40


def expected_similar(rows, top=10):
    users = {}
    for user, business in rows:
        if user and business:
            users.setdefault(business, set()).add(user)
    found = {}
    for a in users:
        others = [(-Fraction(len(users[a] & users[b]), len(users[a] | users[b])), b, len(users[a] & users[b]))
                  for b in users if b != a and len(users[a] & users[b]) >= 2]
        for rank, (share, b, n) in enumerate(sorted(others)[:top], 1):
            found[a, rank] = (b, n, pytest.approx(float(-share)))
    return found


def test_similar_businesses_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("reviewlens.operators.similar.BLOCK", 7)
    pick = random.Random(8)
    rows = [(f"u{int(pick.paretovariate(0.6))}", f"b{pick.randint(1, 90)}") for _ in range(2500)]
    # Businesses that only the busiest users know, and one that everybody knows.
    rows += [(f"u{user}", f"rare{k}") for k in range(40) for user in (1, 2, 3) if (k + user) % 4]
    rows += [(user, "b0") for user in {u for u, _ in rows}] + rows[:200] + [("single", "unshared"), ("single", None), (None, "b1")]
    found = {(r["business_id"], r["rank"]): (r["similar_id"], r["n_shared"], r["similarity"])
             for r in similar_businesses(spark.createDataFrame(rows, "user_id string, business_id string")).collect()}
    assert found == expected_similar(rows)
    assert "unshared" not in {business for business, _ in found}


def test_empty_tables(spark):
    assert nearby_competitor_rank(spark.createDataFrame([], LISTING)).count() == 0
    assert similar_businesses(spark.createDataFrame([], "user_id string, business_id string")).count() == 0


def test_only_the_best_partners_of_each_block_leave_it(spark, monkeypatch):
    monkeypatch.setattr("reviewlens.operators.similar.BLOCKS", 2)
    # 200 businesses with the same three reviewers make 39,800 pairs.
    rows = [(b, 3, 0, [1, 2, 3]) for b in range(200)]
    found = alike_in_blocks(spark.createDataFrame(rows, "b bigint, n bigint, busy bigint, users array<bigint>"), 4, 2).collect()
    assert len(found) == 200 * 2 * 4 and {(r["n_shared"], r["n_either"]) for r in found} == {(3, 3)}
