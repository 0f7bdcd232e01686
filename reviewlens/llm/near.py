"""Near duplicates by word shingles: HyperMinHash registers find candidates, full sets confirm them.

A register keeps the leading-zero count and the first mantissa bits of the least shingle hash in
its bucket, 16 bits in all. Four registers side by side are one band; documents that share a band
are candidates. Of a band's documents, the most central few are compared with the others, which
settles most large groups at a small cost per document. The documents of the other groups are joined
on their rarest shingles: two sets that are near have at least one of those in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from reviewlens.llm.common import key_filter, mapped, may_hold, stored, whole_text

SHINGLE_WORDS = 5
# Two sets are near if the common part makes up so many hundredths of the union.
NEAR_PERCENT = 75
_BUCKET_BITS, _MANTISSA_BITS = 7, 10
_BUCKETS, _BAND = 1 << _BUCKET_BITS, 4
# Where an empty bucket looks for a value, bucket by bucket, the same for every document.
_LENDERS = np.random.default_rng(7).permuted(np.tile(np.arange(_BUCKETS), (_BUCKETS, 1)), axis=1)
# Pairs whose estimated likeness is lower aren't compared; five standard errors under the threshold.
_LEAST_ESTIMATE = 0.55
# Central documents of a band that the others are compared with.
CENTRES = 4
# Shingles are told rare from common by how often the shingles with the same first bits occur.
_COMMON_BITS = 22
# A rare shingle in more documents than this is joined together with a second one.
CROWDED = 100
_REMEMBERED_WORDS = 100_000


class _Hashes(dict):
    """Hash of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str, words: _Hashes) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a text, lower-cased in A-Z."""
    found = text.encode().lower().split()
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    n = max(len(found) - SHINGLE_WORDS + 1, min(len(found), 1))
    mixed = np.full(n, len(found) if len(found) < SHINGLE_WORDS else SHINGLE_WORDS, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(found))):
        mixed = (mixed ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 128 registers of a non-empty set; an empty bucket borrows the register of another one."""
    bucket = (shingles >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    least = (shingles[first] << np.uint64(_BUCKET_BITS)).astype(np.float64) + 1
    mantissa, exponent = np.frexp(least)
    packed = ((64 - exponent) << _MANTISSA_BITS) + ((2 * mantissa - 1) * (1 << _MANTISSA_BITS)).astype(np.int64)
    found, full = np.zeros(_BUCKETS, np.uint16), np.zeros(_BUCKETS, bool)
    found[bucket[first]], full[bucket[first]] = packed & 0xFFFF, True
    if len(first) < _BUCKETS:
        empty = np.flatnonzero(~full)
        found[empty] = found[_LENDERS[empty, full[_LENDERS[empty]].argmax(axis=1)]]
    return found


def estimated_likeness(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard estimates from rows of registers, less the matches that chance alone would give."""
    chance = 0.17 / (1 << _MANTISSA_BITS) * 4 * n_a * n_b / (n_a + n_b) ** 2
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = _Hashes()
    for batch in batches:
        sets = [shingle_set(text.as_py(), words) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([
            batch["id"], pa.array(map(len, sets), pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            pa.array([registers(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64()))],
            ["id", "n", "same", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = _Hashes()
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([shingle_set(t.as_py(), words).tobytes() for t in batch["text"]], pa.binary())],
            ["id", "shingles"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = [np.asarray(batch[c].flatten()).view(np.uint16).reshape(-1, _BUCKETS) for c in ("bands", "centre_bands")]
            sizes = [np.asarray(batch[c]).astype(float) for c in ("n", "centre_n")]
            yield batch.select(["id", "centre"]).filter(
                pa.array(estimated_likeness(*rows, *sizes) >= _LEAST_ESTIMATE))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = []
        for a, b in zip(batch["shingles"], batch["centre_shingles"]):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            near.append(100 * common >= NEAR_PERCENT * (len(a) + len(b) - common))
        yield batch.select(["id", "centre"]).filter(pa.array(near, pa.bool_()))


def components(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id reachable from it, ``component``, for links of columns ``a``, ``b``."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "near-links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "near-labels")
    while True:
        heard = (both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("heard"))
                 .join(labels, "a").select("a", "label", F.least("label", "heard").alias("next")))
        further = labels.select(F.col("a").alias("next"), F.col("label").alias("beyond"))
        step = stored(heard.join(further, "next").select(
            "a", F.least("next", "beyond").alias("label"), (F.least("next", "beyond") < F.col("label")).alias("moved")),
            "near-labels")
        labels = step.select("a", "label")
        if step.filter("moved").isEmpty():
            return labels.select(F.col("a").alias("id"), F.col("label").alias("component"))


def thinned(links: DataFrame) -> DataFrame:
    """Fewer links with the same components: one from each document ``a``, and those that its partners ``b`` need.

    Of a document's partners, which are centres of its bands, the first stands for all: it is linked with
    the others instead. Documents of a large group share their centres, so these links are mostly the same.
    """
    partners = links.groupBy("a").agg(F.sort_array(F.collect_set("b")).alias("near"))
    own, first = F.col("a"), F.col("near")[0]
    return partners.select(F.explode(F.transform(
        "near", lambda b: F.struct(F.when(b == first, own).otherwise(first).alias("a"), b.alias("b")))).alias("link")
    ).select("link.*").distinct()


def confirmed_links(texts: DataFrame, known: DataFrame, pairs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) among pairs (``id``, ``centre``), unless a component has both already."""
    of_centre = known.toDF("centre", "centre_n", "centre_bands", "centre_component")
    open_pairs = (stored(pairs, "near-pairs").join(known, "id").join(of_centre, "centre")
                  .filter("component != centre_component").drop("component", "centre_component"))
    likely = stored(mapped(open_pairs, _likely, "id bigint, centre bigint"), "near-likely")

    wanted = stored(likely.select("id").union(likely.select("centre")).distinct(), "near-wanted")
    sets = stored(full_sets(texts, wanted), "near-sets")
    return mapped(likely.join(sets, "id").join(sets.toDF("centre", "centre_shingles"), "centre"),
                  _near, "id bigint, centre bigint").toDF("a", "b")


def full_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the wanted documents."""
    compared = may_hold(texts, key_filter(wanted, "id"), "id").filter("maybe").select("id", "text")
    return mapped(compared, _full_sets, "id bigint, shingles binary").join(wanted, "id", "left_semi")


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _COMMON_BITS)).astype(np.int64)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            found = np.unique(_slots(np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.uint64)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["slot", "count"])


def commonness(sets: DataFrame) -> np.ndarray:
    """By the first bits of a shingle: 0 if it is in one set at most, and more the more sets may have it."""
    counts = (mapped(sets.select("shingles"), _slot_counts, "slot bigint, count bigint").groupBy("slot")
              .agg(F.sum("count").alias("count")).filter("count > 1").toArrow())
    found = np.zeros(1 << _COMMON_BITS, np.uint8)
    found[np.asarray(counts["slot"])] = np.log2(np.asarray(counts["count"])).astype(np.uint8)
    return found


def _rarest(common: np.ndarray, seconds: bool):
    """Work that lists the shingles by which a near set must be found, with the most that both can share.

    Shingles stand in one order for all sets, the rare ones first. If a shingle is the first that two
    sets share, they share no more than what follows it, so only the first quarter can be that one.
    With ``seconds``, the keys are pairs of a crowded first shingle and the second that is shared.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, most, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
            for row, data in enumerate(batch["shingles"]):
                shingles = np.frombuffer(data.as_py(), np.uint64)
                n, rank = len(shingles), common[_slots(shingles)]
                order = np.lexsort((shingles, rank))[:n - -(-NEAR_PERCENT * n // 100) + 1 + seconds]
                places = np.flatnonzero(rank[order])  # others are in no other set
                shared = shingles[order[places]]
                before = len(keys)
                if seconds:
                    crowded = np.asarray(batch["crowded"][row].values).view(np.uint64)
                    for k in np.flatnonzero(np.isin(shared, crowded)):
                        keys.append((shared[k] ^ (shared[k + 1:] >> np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15))
                        most.append(n - places[k + 1:] + 1)
                else:
                    keys.append(shared)
                    most.append(n - places)
                sizes.append(sum(map(len, keys[before:])))
            columns = [np.repeat(np.asarray(batch[c]), sizes) for c in ("id", "n", "component")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (np.concatenate(keys).view(np.int64), *columns, np.concatenate(most))],
                ["key", "id", "n", "component", "most"])

    return work


def pairs_by_rare_shingles(texts: DataFrame, known: DataFrame, wanted: DataFrame) -> DataFrame:
    """All pairs (``id``, ``centre``) of wanted documents that may be near and aren't in one component yet."""
    sizes = full_sets(texts, wanted).withColumn("n", F.expr("octet_length(shingles) div 8"))
    sets = stored(sizes.dropDuplicates(["id", "n"]).join(known.select("id", "n", "component"), ["id", "n"]), "near-open")
    common = commonness(sets)
    kind = "key bigint, id bigint, n bigint, component bigint, most bigint"
    share = lambda most, sizes: f"{100 + NEAR_PERCENT} * {most} >= {NEAR_PERCENT} * ({sizes})"

    def useful(keys: DataFrame) -> DataFrame:
        """Keys with documents of several components, of which one at least may be near an equally large one."""
        return stored(keys.groupBy("key").agg(
            F.count(F.lit(1)).alias("times"), F.min("component").alias("least"), F.max("component").alias("last"),
            F.max(F.expr(share("most", "n + n"))).alias("any")).filter("least < last and any").select("key", "times"), "near-keys")

    def joined(keys: DataFrame) -> DataFrame:
        a, b = keys.alias("a"), keys.alias("b")
        return a.join(b, F.expr("a.key = b.key and a.id < b.id and a.component != b.component and "
                                + share("least(a.most, b.most)", "a.n + b.n"))).select("a.id", F.col("b.id").alias("centre"))

    firsts = stored(mapped(sets, _rarest(common, False), kind), "near-rarest")
    firsts = stored(firsts.join(useful(firsts), "key"), "near-firsts")
    crowded = stored(firsts.filter(F.col("times") > CROWDED).groupBy("id").agg(F.collect_list("key").alias("crowded")), "near-crowded")
    seconds = stored(mapped(sets.join(crowded, "id"), _rarest(common, True), kind), "near-seconds")
    return (joined(firsts.filter(F.col("times") <= CROWDED).drop("times"))
            .union(joined(seconds.join(useful(seconds).select("key"), "key"))).distinct())


def near_components(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the sketched documents that have links, one for each distinct set.

    Documents that share a band are a bucket. All of them are compared with its centres; what is
    left is settled if it lies in one component. The documents of all other buckets are joined on
    their rarest shingles, which misses no link.
    """
    # Sets of one or two shingles are near equal sets only, and those are one document here.
    sketches = sketches.filter("n > 2")
    buckets = sketches.select("id", F.posexplode("bands").alias("band", "key"))
    shared = stored(buckets.groupBy("band", "key").count().filter("count > 1"), "near-bands")
    members = stored(buckets.join(shared, ["band", "key"]), "near-members")
    # Central documents are those that share most buckets with most others.
    central = members.groupBy("id").agg(F.sum("count").alias("weight"))
    part, place = F.pmod(F.xxhash64("id", F.lit(0)), F.lit(CENTRES)), F.struct("weight", (-F.col("id")).alias("id"))
    tops = [F.max(F.when(part == k, place)) for k in range(CENTRES)]
    centres = stored(
        members.join(central, "id").groupBy("band", "key")
        .agg(F.array_compact(F.array(*(-top["id"] for top in tops))).alias("centres")), "near-centres")
    pairs = (members.join(centres, ["band", "key"]).select("id", F.explode("centres").alias("centre"))
             .filter("id != centre").distinct())
    links = stored(thinned(confirmed_links(texts, sketches.withColumn("component", F.col("id")), pairs)), "near-found")
    linked = components(links)

    known = stored(sketches.join(linked, "id", "left").withColumn("component", F.coalesce("component", "id")), "near-known")
    others = (members.join(centres, ["band", "key"]).filter(~F.array_contains("centres", F.col("id")))
              .select("id", "band", "key"))
    apart = (others.join(known.select("id", "component"), "id").groupBy("band", "key")
             .agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most"))
    left = stored(others.join(apart.select("band", "key"), ["band", "key"]).select("id").distinct(), "near-left")
    if left.isEmpty():
        return linked
    found = stored(confirmed_links(texts, known, pairs_by_rare_shingles(texts, known, left)), "near-found")
    return linked if found.isEmpty() else components(links.union(found))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of five-word shingles have a Jaccard likeness of 0.75 or
    more; ``component_id`` is the smallest id reachable over links and that document stays. A text
    of fewer words is one shingle; a text without words, or null, is linked with nothing. Rows that
    share an id are one document if their texts agree. A null id is linked with nothing and stays.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), whole_text(text_column).alias("text"))
    sketches = stored(mapped(
        texts, _sketched, "id bigint, n bigint, same binary, bands array<bigint>"), "near-sketches")
    # Equal sets are linked whatever the threshold, so one document stands for all of them.
    sets = stored(sketches.filter("same is not null and id is not null").groupBy("same")
                  .agg(F.min(F.struct("id", "n", "bands")).alias("first")).select("same", "first.*"), "near-same")
    linked = near_components(texts, sets.drop("same"))
    found = stored(sets.join(linked, "id", "left").select("same", F.coalesce("component", "id").alias("component_id")),
                   "near-components")
    return sketches.select("id", "n", "same").join(found, "same", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.col("id").eqNullSafe(F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the document table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
