import random
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from reviewlens.llm.repeats import (_SYMBOL, WINDOW, _ring_order, _stable_order, repeated_windows, shared_stretches,
                                    without_repeats)


def brute_force(texts):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(d[k:k + WINDOW] for d in data.values() for k in range(len(d) - WINDOW + 1))
    kept = {}
    for i, d in data.items():
        gone = set()
        for k in range(len(d) - WINDOW + 1):
            if seen[d[k:k + WINDOW]] > 1:
                gone.update(range(k, k + WINDOW))
        kept[i] = bytes(b for k, b in enumerate(d) if k not in gone)
    return kept


def made_up_texts():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [text(n) for n in (350, 390, 395, 410, 700, 2000)]
    docs = [text(rng.randint(0, 900)) + rng.choice(passages) + text(rng.randint(0, 300)) + rng.choice(passages)
            for _ in range(40)]
    docs += ["ab" * 900, "word " * 90, "x" * 401, docs[3], docs[4][10:], None, "", passages[5][:400], passages[5][1:600]]
    edited = list(docs[5])
    for k in range(250, len(edited), 500):
        edited[k] = "#"
    return list(enumerate([*docs, "".join(edited)]))


def test_matches_brute_force(spark, rows):
    texts = made_up_texts()
    found = {r["doc_id"]: r for r in without_repeats(rows(texts)).collect()}
    want = brute_force(texts)
    assert {i: bytes(r["kept"]) for i, r in found.items()} == want
    for i, row in found.items():
        assert sum(s["stop"] - s["start"] for s in row["spans"]) == len(row["data"]) - len(want[i])


def test_merged_shards_find_what_one_shard_finds(monkeypatch):
    strings = [(t or "").encode() for _, t in made_up_texts() if t and len(t) >= WINDOW]
    one = [f.tolist() for f in repeated_windows(strings)]
    monkeypatch.setattr("reviewlens.llm.repeats._SHARD_BYTES", 5000)
    assert [f.tolist() for f in repeated_windows(strings)] == one


def test_crowded_anchors_are_split(spark, rows, monkeypatch):
    monkeypatch.setattr("reviewlens.llm.repeats.CROWDED", 5)
    texts = made_up_texts()
    found = {r["doc_id"]: bytes(r["kept"]) for r in without_repeats(rows(texts)).collect()}
    assert found == brute_force(texts)
    data = rows(texts).select(F.col("doc_id").alias("key"), F.encode("text", "UTF-8").alias("data"))
    groups = shared_stretches(data).filter("not equal").groupBy("anchor").agg(F.countDistinct("string").alias("n"))
    assert groups.agg(F.max("n")).first()[0] <= 5


@pytest.mark.parametrize("texts", [[], [(1, "short"), (None, None)]])
def test_nothing_to_remove(spark, rows, texts):
    assert [len(r["spans"]) for r in without_repeats(rows(texts)).collect()] == [0] * len(texts)


def test_windows_are_ordered_by_packed_numbers():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 3, 3000).astype(np.uint32)
    symbols[1000:2000] = symbols[:1000]
    windows = np.stack([np.roll(symbols, -_SYMBOL * k) for k in range(WINDOW // _SYMBOL)], axis=1)
    ordered = windows[_ring_order(symbols)].tolist()
    assert ordered == sorted(windows.tolist())
    numbers = rng.integers(0, 1 << 32, 5000).astype(np.uint32) // 1000000
    assert _stable_order(numbers).tolist() == np.argsort(numbers, kind="stable").tolist()
