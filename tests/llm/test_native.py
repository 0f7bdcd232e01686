"""Exact duplicates, source mixing, fingerprints and archives on small made-up tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlens.llm.exact import exact_duplicates
from reviewlens.llm.fingerprints import containment, likeness, merged, sketch
from reviewlens.llm.mixing import mixture
from reviewlens.llm.warc import read_warc, write_warc


def test_exact_duplicates(spark, rows):
    long = "same beginning of some length, " * 9
    texts = [(1, "Ab"), (2, "aB"), (3, None), (4, ""), (5, "É"), (6, "é"), (7, long + "x"), (8, long + "y"),
             (9, long.upper() + "X"), (None, "ab"), (10, "one"), (10, "one")]
    found = sorted(exact_duplicates(rows(texts)).collect(), key=lambda r: (r[0] or 0, r[1]))
    assert [tuple(r) for r in found] == [
        (None, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True),
        (6, 6, 1, True), (7, 9, 2, False), (8, 8, 1, True), (9, 9, 2, True), (10, 10, 2, True), (10, 10, 2, True)]
    assert exact_duplicates(rows([])).count() == 0


def test_shortages_go_to_siblings_first(spark):
    # made-up leaves: (x, scarce) can give 20 tokens at most, so (x, rich) makes up for it
    docs = [(i, "x", "scarce", 10) for i in range(2)] + [(i, "x", "rich", 10) for i in range(10, 60)]
    docs += [(i, "y", None, 10) for i in range(100, 150)] + [(900, "y", None, None)]
    table = spark.createDataFrame(docs, "doc_id bigint, lang string, source string, n_tokens bigint")
    used = defaultdict(int)
    for r in mixture(table, ["lang", "source"], budget=400, max_epochs=1).collect():
        used[r["lang"], r["source"]] += r["copies"] * r["n_tokens"]
    assert used == {("x", "scarce"): 20, ("x", "rich"): 180, ("y", None): 200}
    twice = mixture(table.filter("lang = 'x'"), ["lang", "source"], {("x", "scarce"): 3.0}, budget=80, max_epochs=4)
    assert {r["copies"] for r in twice.filter("source = 'scarce'").collect()} == {3}
    assert mixture(table.limit(0), ["lang", "source"]).count() == 0


def test_fingerprints(spark):
    words = [f"w{k}" for k in range(4000)]
    texts = {"whole": " ".join(words), "part": " ".join(words[:1000]), "other": " ".join(words[::-1]), "short": "a b", "none": None}
    table = spark.createDataFrame([tuple(texts.values())], ", ".join(f"`{n}` string" for n in texts))
    s = {n: sketch(F.col(n)) for n in texts}
    row = table.select(likeness(s["whole"], s["part"]), containment(s["part"], s["whole"]), likeness(s["whole"], s["other"]),
                       F.size(s["short"]), F.size(s["none"]), likeness(s["none"], s["none"]),
                       merged(s["part"], s["whole"]) == s["whole"]).first()
    assert row[0] == pytest.approx(0.25, abs=0.07)
    assert tuple(row)[1:] == (1.0, 0.0, 1, 0, 1.0, True)


def test_archive_round_trip(spark, tmp_path):
    long = "é" * 5000 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n"
    pages = [(1, "http://a/\r\nx: y", long), (2, None, long), (3, "u", None), (4, "u", "small"), (5, "u", "small"), (None, "u", "n")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("size", F.lit("x"))
    write_warc(table, str(tmp_path / "a"), chunk_bytes=777)
    found = {r["record"]: (r["kind"], r["refers_to"], r["size"], r["url"]) for r in read_warc(spark, str(tmp_path / "a")).collect()}
    size = len(long.encode())
    assert found == {1: ("revisit", 2, size, "http://a/ x: y"), 2: ("response", None, size, ""), 3: ("response", None, 0, "u"),
                     4: ("response", None, 5, "u"), 5: ("response", None, 5, "u"), None: ("response", None, 1, "u")}
    write_warc(table.limit(0), str(tmp_path / "b"))
    assert read_warc(spark, str(tmp_path / "b")).count() == 0


def test_short_passages_are_never_judged_absent_from_their_text(spark):
    words = [f"w{k}" for k in range(2000)]
    rows = [(" ".join(words[k:k + 10]), " ".join(words)) for k in range(0, 1990, 10)] + [("", "a b"), ("x y z", " ".join(words))]
    table = spark.createDataFrame(rows, "part string, whole string").select(sketch(F.col("part")).alias("p"), sketch(F.col("whole")).alias("w"))
    *inside, empty, other = (r[0] for r in table.select(containment(F.col("p"), F.col("w"))).collect())
    assert set(inside) == {1.0, None} and inside.count(1.0) > 80
    assert empty == 1.0 and other in (0.0, None)
