"""Laws of the category and elite operators on generated tables, checked
against plain-Python brute force."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens.operators import categories, elite

TOKENS = st.sampled_from(["Food", " Food", "food", "Bars", "Café", "", "  ", "Auto Repair", "Nightlife ", "Shopping"])
LISTS = st.one_of(st.none(), st.lists(TOKENS, min_size=1, max_size=5).map(lambda ts: ",".join(ts)))
BUSINESS_ROWS = st.lists(st.tuples(st.sampled_from([f"b{i}" for i in range(6)]), LISTS), min_size=1, max_size=12)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def business_df(spark, rows):
    return spark.createDataFrame(rows, "business_id string, categories string").repartition(3)


def clean_set(text):
    return {t.strip() for t in text.split(",") if t.strip()} if text is not None else set()


@SETTINGS
@given(rows=BUSINESS_ROWS)
def test_raw_counts_equal_brute_force(spark, rows):
    expected = Counter(t for _, text in rows if text is not None for t in text.split(","))
    got = {r.category: r.n for r in categories.category_counts(business_df(spark, rows)).collect()}
    assert got == dict(expected)
    assert sum(got.values()) == sum(text.count(",") + 1 for _, text in rows if text is not None)


@SETTINGS
@given(rows=BUSINESS_ROWS)
def test_clean_counts_equal_brute_force_and_ignore_copies(spark, rows):
    per_business = {}
    for b, text in rows:
        per_business.setdefault(b, set()).update(clean_set(text))
    expected = Counter(c for cats in per_business.values() for c in cats)
    got = {r.category: r.n for r in categories.category_counts_clean(business_df(spark, rows)).collect()}
    assert got == dict(expected)
    assert all(c == c.strip() and c for c in got)
    doubled = {r.category: r.n for r in categories.category_counts_clean(business_df(spark, rows + rows[:1])).collect()}
    assert doubled == got


@SETTINGS
@given(rows=BUSINESS_ROWS, k=st.integers(1, 6))
def test_top_k_positions_and_order(spark, rows, k):
    got = categories.top_categories(business_df(spark, rows), k).collect()
    expected = sorted(Counter(t for _, text in rows if text is not None for t in text.split(",")).items(),
                      key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]
    assert [(r.category, r.n) for r in got] == expected
    assert [r.position for r in got] == list(range(1, len(expected) + 1))


ELITE = st.one_of(st.none(), st.lists(st.sampled_from(["2015", "2016", " 2017", "2018 ", ""]), max_size=4)
                  .map(lambda ys: ",".join(ys)))
USER_ROWS = st.lists(ELITE, min_size=1, max_size=10)


@SETTINGS
@given(lists=USER_ROWS)
def test_elite_summaries_are_shares_of_the_whole(spark, lists):
    users = spark.createDataFrame([(f"u{i}", f"N{i}", e) for i, e in enumerate(lists)],
                                  "user_id string, name string, elite string")
    raw = elite.elite_summary(users).collect()
    counted = [e for e in lists if e is not None]
    if counted:
        assert abs(sum(r.percent for r in raw) - 100) < 1e-9
        assert sum(r.n_users for r in raw) == raw[0].total == len(counted)
        years = {r.is_elite: (r.min_years, r.max_years) for r in raw}
        expected = Counter(1 if e.count(",") + 1 > 1 else 0 for e in counted)
        assert {r.is_elite: r.n_users for r in raw} == dict(expected)
        assert all(lo <= hi for lo, hi in years.values())
    else:
        assert raw == []
    clean = elite.elite_summary_clean(users).collect()
    assert sum(r.n_users for r in clean) == clean[0].total == len(lists)
    expected_clean = Counter(1 if clean_set(e) else 0 for e in lists)
    assert {r.is_elite: r.n_users for r in clean} == dict(expected_clean)


def test_repartitioning_changes_no_result(spark, sf001):
    from reviewlens.sources import read_table
    business = read_table(spark, sf001, "business")
    one = categories.category_state_rollup(business.coalesce(1)).collect()
    many = categories.category_state_rollup(business.repartition(11, F.col("state"))).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


VALUES = st.lists(st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 1.5, 2.0, 4.25, 5.0]),
                            st.floats(min_value=0, max_value=10, allow_nan=False)), min_size=0, max_size=40)


@SETTINGS
@given(xs=VALUES, bins=st.integers(1, 12))
def test_histogram_counts_every_value_once(spark, xs, bins):
    from reviewlens.operators.distributions import histogram
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    finite = [x for x in xs if x is not None and x == x]
    rows = histogram(df, "v", bins).collect()
    if not finite:
        assert rows == []
        return
    assert len(rows) == bins and sum(r.n for r in rows) == len(finite)
    lo, hi = min(finite), max(finite)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    expected = Counter(min(math.floor((x - lo) / width), bins - 1) for x in finite)
    assert {r.bin: r.n for r in rows if r.n} == dict(expected)


@SETTINGS
@given(xs=VALUES)
def test_density_histogram_has_unit_area_on_any_sample(spark, xs):
    from reviewlens.operators.distributions import density_histogram
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    finite = [x for x in xs if x is not None and x == x]
    rows = density_histogram(df, "v").collect()
    if not finite:
        assert rows == []
        return
    assert abs(sum(r.density * (r.upper - r.lower) for r in rows) - 1) < 1e-9


POOLS = st.tuples(st.lists(st.sampled_from([1.0, 2.0, 2.5, 3.0, 4.0, 5.0]), min_size=1, max_size=5),
                  st.lists(st.sampled_from([1.0, 2.0, 3.5, 4.0, 5.0]), min_size=1, max_size=5))
