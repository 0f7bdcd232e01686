"""Language-model scores against plain counting, and what the model gains on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from reviewlens.llm import language_model
from reviewlens.llm.language_model import Model, document_scores

KIND = "doc_id bigint, text string, held_out string"


def made_up_texts(n=1500, seed=2):
    """Texts of two invented languages, so that each word tells something about the next one."""
    pick = random.Random(seed)
    rows = []
    for k in range(n):
        kind = pick.choice("xq")
        rows.append((k, " ".join(f"{kind}{min(int(pick.expovariate(0.05)), 400)}{kind}" for _ in range(pick.randint(1, 60))), "input"))
    return rows + [(5000, None, None), (5001, "", None), (5002, " \t\n", None), (5003, "Ünique WORD\x0bword x", None),
                   (5004, "rare " * 3000, None), (5004, "x1x", None), (None, "q1q q1q", None)]


def held(doc_id):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 10 == 0


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


@pytest.fixture(scope="module")
def scores(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    rows = made_up_texts()
    spark.createDataFrame(rows, KIND).repartition(4).write.parquet(f"{folder}/documents.parquet")
    # Small tables of known words, so that words of every kind occur.
    before = language_model.CLASSES, language_model.FREQUENT
    language_model.CLASSES, language_model.FREQUENT = 100, 300
    yield rows, document_scores(spark, folder).collect()
    language_model.CLASSES, language_model.FREQUENT = before


def test_counts_and_base_scores(scores):
    rows, found = scores
    counts = Counter(t for i, text, _ in rows if not held(i) for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((-1 if i is None else i, held(i), len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), n,
                       sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens(text)))
                      for i, text, _ in rows)
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], *r[1:6]) for r in found)
    assert [r[:5] for r in got] == [r[:5] for r in expected]
    assert np.allclose([r[5] for r in got], [r[5] for r in expected])


def test_context_helps_on_held_out_texts(scores):
    _, found = scores
    known = [r for r in found if r["held_out"] and r["n_known"] == r["n_tokens"] > 5]
    gain = sum(r["score"] - r["base_score"] for r in known) / sum(r["n_tokens"] for r in known)
    assert len(known) > 50 and gain > 0.15  # half of all words can be ruled out: log10(2) = 0.3 at best


def test_probabilities_sum_to_one():
    common = np.array([0.5, 0.3, 0.2, 0.0])
    model = Model.new(common)
    pick = np.random.default_rng(0)
    before = pick.integers(0, 3, 1_000_000)
    model.learn(before, (before + 1) % 3, np.ones_like(model.vectors), pick)
    likely = 10.0 ** model.log_probabilities()
    assert np.allclose(likely.sum(axis=1), 1, atol=1e-5)
    assert (likely[[0, 1, 2], [1, 2, 0]] > 0.8).all() and (likely[:, 3] == 0).all()


def test_odd_tables(spark, tmp_path):
    for k, rows in enumerate([[], [(1, None, None)], [(15, "a b", None)]]):
        spark.createDataFrame(rows, KIND).write.parquet(f"{tmp_path}/{k}/documents.parquet")
        found = document_scores(spark, f"{tmp_path}/{k}").collect()
        assert [r["n_tokens"] for r in found] == [len(tokens(r[1])) for r in rows]
        assert all(r["score"] <= 1e-6 for r in found)
