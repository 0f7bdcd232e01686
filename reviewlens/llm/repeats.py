"""Removal of long byte strings that occur more than once in a corpus.

Every window of so many bytes is filed under its anchor, the least hash of a half-length string
inside it, so equal windows meet under one anchor wherever they stand. Neighbouring windows with the
same anchor form one stretch. An anchor with very many different stretches is split by a longer
string inside each window, and at last by the whole window. Where all stretches of an anchor are equal, nothing more needs to be
compared. The others are compared by suffix order: each shard of stretches is put in Burrows-Wheeler
order by itself, and the orders are merged by refining how they interleave, one symbol further in
each round. Suffixes that still lie in one block after the last round share a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reviewlens.llm.common import key_filter, mapped, may_hold, stored, whole_text

WINDOW = 400
_ANCHOR = WINDOW // 2
# An anchor with more different stretches than this is split by anchors of these lengths, one after another.
CROWDED = 1000
_LONGER_ANCHORS = (WINDOW * 3 // 4, WINDOW)
# Symbols of the suffix order are strings of this many bytes; a window is ten of them.
_SYMBOL = WINDOW // 10
_SHARD_BYTES, _MERGED_BYTES = 1 << 18, 1 << 20
# Long texts are worked on in overlapping parts.
_PART = 1 << 23
_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STRETCH = "key bigint, anchor bigint, string bigint, start bigint, windows int"


class _Powers:
    """Powers of the base and of its inverse, as far as needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 17)
            cls.up, cls.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)], dtype=np.uint64)
                                for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        return cls.up[:n], cls.down[:n]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _sums(data: np.ndarray) -> np.ndarray:
    up, _ = _Powers.to(len(data) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * up[:-1], dtype=np.uint64)])


def _hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the string of ``length`` bytes at each place."""
    n = len(sums) - length
    return _mixed((sums[length:] - sums[:n]) * _Powers.to(n)[1])


def stretches(data: np.ndarray, length: int = _ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, string hash, start and number of windows of each stretch of at least a window of bytes."""
    sums = _sums(data)
    grams = _hashes(sums, length)
    span, n = WINDOW - length + 1, len(data) - WINDOW + 1
    # the leftmost of equal hashes wins, so stretches stay short in text that repeats itself
    places = np.arange(len(grams), dtype=np.uint64)
    keyed = (grams & ~np.uint64(0xFFFFFF)) | places
    padded = np.full(-(-len(keyed) // span) * span, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[:len(keyed)] = keyed
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = (np.minimum(behind[:n], ahead[span - 1:span - 1 + n]) & np.uint64(0xFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(least, prepend=-1))
    windows = np.diff(starts, append=n)
    strings = (sums[starts + windows + WINDOW - 1] - sums[starts]) * _Powers.to(len(data))[1][starts]
    return grams[least[starts]], _mixed(strings + windows.astype(np.uint64)), starts, windows


def _stretched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for key, text in zip(batch["key"].to_pylist(), batch["data"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for at in range(0, len(data) - WINDOW + 1, _PART):
                anchors, strings, starts, windows = stretches(data[at:at + _PART + WINDOW - 1])
                found.append((np.full(len(starts), key), anchors.view(np.int64), strings.view(np.int64), starts + at,
                              windows.astype(np.int32)))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)],
                                             ["key", "anchor", "string", "start", "windows"])


def _split(length: int):
    """Work that divides the wanted stretches of each text by anchors of ``length`` bytes."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, text, wanted in zip(batch["key"].to_pylist(), batch["data"], batch["wanted"].to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for s in wanted:
                    anchors, strings, starts, windows = stretches(
                        data[s["start"]:s["start"] + s["windows"] + WINDOW - 1], length)
                    found.append((np.full(len(starts), key), anchors.view(np.int64), strings.view(np.int64),
                                  starts + s["start"], windows.astype(np.int32)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)],
                                                 ["key", "anchor", "string", "start", "windows"])

    return work


def _stable_order(numbers: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 2**32; sorting values with their places is faster than sorting places by value."""
    keys = numbers.astype(np.uint64) << np.uint64(32) | np.arange(len(numbers), dtype=np.uint64)
    keys.sort()
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _ring_order(symbols: np.ndarray) -> np.ndarray:
    """Places of a ring of symbols in the order of the windows that start there.

    Strings of one symbol are numbered in order, then those of two, four and so on, each from two shorter ones.
    """
    ranks, length, rounds = {1: symbols}, 1, WINDOW // _SYMBOL
    while length < rounds:
        # the longest strings numbered so far that still fit
        more = max(n for n in ranks if n <= rounds - length)
        pairs = ranks[length].astype(np.uint64) << np.uint64(32) | np.roll(ranks[more], -_SYMBOL * length)
        order = np.argsort(pairs)
        pairs = pairs[order]
        length += more
        ranks[length] = np.empty(len(order), np.uint32)
        ranks[length][order] = np.cumsum(np.r_[False, pairs[1:] != pairs[:-1]], dtype=np.uint32)
    return order


def merged_blocks(shards: list[np.ndarray]) -> list[np.ndarray]:
    """For each place of each shard, a number for the block of places whose windows are equal.

    A shard is the symbols of its strings, hashed at every byte. The text is taken as a ring, so the
    symbol before a place lies ``_SYMBOL`` bytes further left.
    """
    sizes = [len(s) for s in shards]
    numbers = np.unique(np.concatenate(shards), return_inverse=True)[1].astype(np.uint32)
    shards = np.split(numbers, np.cumsum(sizes)[:-1])
    orders = [_ring_order(symbols) for symbols in shards]
    before = [symbols[order - _SYMBOL] for symbols, order in zip(shards, orders)]
    source = np.repeat(np.arange(len(shards), dtype=np.int16), sizes)
    block = np.zeros(len(source), np.uint32)
    last = np.empty(len(source), np.uint32)
    for _ in range(WINDOW // _SYMBOL):
        for shard, column in enumerate(before):
            last[source == shard] = column
        turn = _stable_order(last)
        source, here, was = source[turn], last[turn], block[turn]
        block = np.cumsum(np.r_[False, (here[1:] != here[:-1]) | (was[1:] != was[:-1])], dtype=np.uint32)
    found = []
    for shard, order in enumerate(orders):
        own = np.empty(len(order), np.int64)
        own[order] = block[source == shard]
        found.append(own)
    return found


def repeated_windows(strings: list[bytes]) -> list[np.ndarray]:
    """For each string, which of its windows occur anywhere else in the strings."""
    shards, sizes, held = [[]], [len(s) for s in strings], 0
    for string in strings:
        if held > _SHARD_BYTES:
            shards.append([])
            held = 0
        shards[-1].append(string)
        held += len(string)
    symbols = []
    for shard in shards:
        data = np.frombuffer(b"".join(shard), np.uint8)
        symbols.append(_hashes(_sums(np.r_[data, data[:_SYMBOL]]), _SYMBOL)[:len(data)])
    blocks = np.concatenate(merged_blocks(symbols))
    # windows that reach over the end of a string are none
    ends = np.repeat(np.cumsum(sizes), sizes)
    whole = np.arange(len(blocks)) + WINDOW <= ends
    _, place, count = np.unique(blocks[whole], return_inverse=True, return_counts=True)
    again = np.zeros(len(blocks), bool)
    again[whole] = count[place] > 1
    return [part[:len(part) - WINDOW + 1] for part in np.split(again, np.cumsum(sizes)[:-1])]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return edges[::2], edges[1::2]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of the stretches of one anchor after another."""
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def result() -> pa.RecordBatch:
        rows = [(anchor, string, a, b) for (anchor, string, _), flags in zip(held, repeated_windows([h[2] for h in held]))
                for a, b in zip(*(e.tolist() for e in _runs(flags)))]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)],
                                          ["anchor", "string", "first", "after"])

    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("anchor", "string", "data"))):
            if held and row[:2] == held[-1][:2]:  # rows that share an id and a text
                continue
            if size > _MERGED_BYTES and row[0] != held[-1][0]:
                yield result()
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield result()


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(s["anchor"], s["string"], data[s["start"]:s["start"] + s["windows"] + WINDOW - 1])
                for data, found in zip(batch["data"].to_pylist(), batch["wanted"].to_pylist()) for s in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
            (pa.int64(), pa.int64(), pa.binary()))], ["anchor", "string", "data"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for data, found in zip(batch["data"], batch["found"].to_pylist()):
            data = np.frombuffer(data.as_buffer(), np.uint8)
            change = np.zeros(len(data) + 1, np.int32)
            for run in found:
                change[run["first"]] += 1
                change[run["after"] + WINDOW - 1] -= 1
            removed = np.cumsum(change[:-1]) > 0
            kept.append(data[~removed].tobytes())
            spans.append([{"start": a, "stop": b} for a, b in zip(*(e.tolist() for e in _runs(removed)))])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["data"], pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
            ["id", "data", "kept", "spans"])


def _shared(found: DataFrame) -> DataFrame:
    """Stretches whose anchor occurs again, with ``times`` it does and whether all its strings are ``equal``."""
    anchors = stored(found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("times"), (F.min("string") == F.max("string")).alias("equal"))
        .filter("times > 1"), "repeat-anchors")
    return stored(found.join(anchors, "anchor"), "repeat-shared")


def shared_stretches(rows: DataFrame) -> DataFrame:
    """Stretches of ``rows`` (``key``, ``data``) that may repeat; no anchor has too many different ones for a task."""
    rows = rows.filter(F.octet_length("data") >= WINDOW).select("key", "data")
    shared = _shared(stored(mapped(rows, _stretched, _STRETCH), "repeat-stretches"))
    for length in _LONGER_ANCHORS:
        crowded = stored(shared.filter((F.col("times") > CROWDED) & ~F.col("equal")).select("anchor", "string").distinct()
                         .groupBy("anchor").count().filter(F.col("count") > CROWDED).select("anchor"), "repeat-crowded")
        if crowded.isEmpty():
            break
        wanted = stored(shared.join(crowded, "anchor", "left_semi").groupBy("key")
                        .agg(F.collect_set(F.struct("start", "windows")).alias("wanted")), "repeat-split")
        texts = may_hold(rows, key_filter(wanted, "key"), "key").filter("maybe").select("key", "data").join(wanted, "key")
        finer = stored(mapped(texts, _split(length), _STRETCH), "repeat-stretches")
        shared = shared.join(crowded, "anchor", "left_anti").unionByName(_shared(finer))
    return shared


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, UTF-8 ``data``, the bytes ``kept`` and the removed ``spans``.

    A byte goes if a 400-byte string that covers it also starts anywhere else, in the same document
    too. Null texts count as empty; repeated rows repeat each other and so lose all that is long enough.
    """
    text = F.encode(whole_text(text_column), "UTF-8")
    rows = docs.select(F.col(id_column).alias("id"), text.alias("data")).withColumn("key", F.xxhash64("id", "data"))
    shared = shared_stretches(rows).drop("times")

    # One example of each string is enough; one that occurs twice is repeated as a whole.
    differing = shared.filter("not equal")
    strings = stored(differing.groupBy("anchor", "string").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "start", "windows")).alias("example")), "repeat-strings")
    wanted = stored(strings.groupBy("example.key").agg(F.collect_list(F.struct(
        "anchor", "string", "example.start", "example.windows")).alias("wanted")), "repeat-wanted")
    examples = mapped(may_hold(rows, key_filter(wanted, "key"), "key").filter("maybe").select("key", "data")
                      .join(wanted, "key").select("data", "wanted"),
                      _sliced, "anchor bigint, string bigint, data binary")
    compared = mapped(examples.repartition("anchor").sortWithinPartitions("anchor", "string"),
                      _compared, "anchor bigint, string bigint, first bigint, after bigint")
    once = strings.filter("times = 1").select("anchor", "string")
    partly = stored(compared.join(once, ["anchor", "string"]), "repeat-partly")
    often = strings.filter("times > 1").select("anchor", "string")
    runs = (shared.filter("equal").select("key", F.col("start").alias("first"), (F.col("start") + F.col("windows")).alias("after"))
            .union(differing.join(often, ["anchor", "string"], "left_semi")
                   .select("key", "start", F.col("start") + F.col("windows")))
            .union(differing.join(partly, ["anchor", "string"])
                   .select("key", F.col("start") + F.col("first"), F.col("start") + F.col("after"))))
    removed = stored(runs.groupBy("key").agg(F.collect_list(F.struct("first", "after")).alias("found")), "repeat-runs")

    flagged = may_hold(rows, key_filter(removed, "key"), "key")
    spans = "array<struct<start: bigint, stop: bigint>>"
    kind = dict(rows.dtypes)["id"]
    cut = mapped(flagged.filter("maybe").join(removed, "key", "left").select(
        "id", "data", F.coalesce("found", F.array().cast("array<struct<first: bigint, after: bigint>>")).alias("found")),
        _cut, f"id {kind}, data binary, kept binary, spans {spans}")
    whole = flagged.filter("not maybe").select("id", "data", F.col("data").alias("kept"), F.array().cast(spans).alias("spans"))
    return cut.unionByName(whole).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats text of at least 400 bytes, and the digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    size = F.octet_length("data").cast("bigint")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                        F.octet_length("kept").cast("bigint").alias("n_kept"))
