import random

import corpus_pipeline
from reviewlens.llm.common import stored

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, maybe string, label int"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeghilmnoprstu", k=rng.randint(2, 8))) + "." * (k % 9 == 8)
                    for k in range(n))


def test_stages_drop_what_they_should(spark):
    # made-up documents: 40 different ones, copies, a near copy, junk and odd rows
    texts = {i: prose(i) for i in range(40)}
    texts |= {100: texts[3].upper().lower(), 101: texts[4] + " and a few more", 102: "WOW!! " * 80, 103: None, 104: " "}
    docs = spark.createDataFrame([(i, t, None if i == 5 else "en", f"s{i % 3}", 1, None, i) for i, t in texts.items()], COLUMNS)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, ""), "test-stage")
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert left["quality"] == set(range(40)) | {100, 101}
    assert left["exact duplicates"] == left["quality"] - {3}
    assert left["near duplicates"] == left["exact duplicates"] - {101}
    assert left["source mixture"] <= left["near duplicates"] and len(left["source mixture"]) > 30
    encoded = corpus_pipeline.encode(spark, docs, "")
    assert encoded.count() == len(left["source mixture"])


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "test-stage")
    assert docs.count() == 0


def test_documents_that_share_an_id_are_told_apart(spark):
    # made-up documents: repeated ids with equal and with different texts, and columns that stages use inside
    a, b, c, d = (prose(seed) for seed in (1, 2, 3, 4))
    rows = [(5, a), (9, a), (5, b), (7, c), (7, c), (5, d), (8, d + " and more"), (None, prose(5))]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "no", 0) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, _own int")
    found = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, ""), "test-stage")
        assert {(r["kept"], r["_own"]) for r in docs.collect()} == {("no", 0)}
        found[name] = sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect())
    assert len(found["quality"]) == len(rows)
    assert found["exact duplicates"] == sorted([(9, a), (5, b), (7, c), (5, d), (8, d + " and more"), (0, prose(5))])
    texts = {t for _, t in found["near duplicates"]}
    assert {a, b, c, prose(5)} <= texts and len(texts & {d, d + " and more"}) == 1 and len(found["near duplicates"]) == 5
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {(r["doc_id"] or 0, r["text"]) for r in mixed} <= set(found["near duplicates"]) and len(mixed) >= 3
