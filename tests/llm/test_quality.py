import random
from collections import Counter

import pytest

from reviewlens.llm.quality import _features, posteriors, scored, train_scorer


def made_up(kind, rng):
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 200))]
    if kind == "shouting":
        return " ".join(w.upper() + "!!" for w in words)
    if kind == "repeating":
        return " ".join(w for w in words[:8] for _ in range(20))
    if kind == "symbols":
        return " ".join(w + rng.choice(["***", "###", "$$$"]) for w in words)
    return " ".join(w.capitalize() if k % 9 == 0 else w + "." * (k % 9 == 8) for k, w in enumerate(words))


def test_expectation_maximisation_recovers_the_labels():
    rng, counts, truth = random.Random(2), Counter(), []
    for _ in range(4000):
        good = rng.random() < 0.8
        right = [0.95, 0.9, 0.9, 0.6]
        votes = "".join("g" if good == (rng.random() < r) else "b" for r in right)
        counts[votes] += 1
        truth.append((votes, good))
    likely = posteriors(counts)
    assert sum((likely[v] > 0.5) == good for v, good in truth) / len(truth) > 0.95


def test_scorer_separates_made_up_junk_from_prose(spark):
    rng = random.Random(1)
    kinds = ["prose"] * 8 + ["shouting", "repeating", "symbols"]
    docs = [(i, made_up(kinds[i % len(kinds)], rng), i % len(kinds) < 8) for i in range(660)]
    docs += [(900, None, False), (901, " ", False), (None, docs[0][1], True), (0, docs[0][1], True)]
    found = scored(spark.createDataFrame(docs, "doc_id bigint, text string, good boolean")).collect()
    assert len(found) == len(docs)
    assert sum(r["kept"] == r["good"] for r in found) / len(found) > 0.98


def test_repeated_phrases_late_in_a_text_lower_its_variety():
    start = " ".join(f"word{k}" for k in range(200))
    assert _features(start)[-1] == 1
    assert _features(start + " the same few words again" * 160)[-1] < 0.3


def test_copies_neither_fill_nor_empty_the_training_sample(spark, rows):
    rng = random.Random(8)
    texts = [made_up(kind, rng) for kind in ("prose", "prose", "shouting")]
    table = rows([(i, texts[i % 3]) for i in range(1500)])
    weights = train_scorer(table, training_documents=3)
    assert weights is not None
    assert weights.tolist() == pytest.approx(train_scorer(table).tolist())


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_nothing_to_learn_from(spark, rows, texts):
    assert [r["kept"] for r in scored(rows(texts)).collect()] == [False] * len(texts)
