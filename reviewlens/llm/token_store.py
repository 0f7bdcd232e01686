"""Token ids of a corpus as compressed byte or bit planes.

Ids are cut into blocks of a fixed number. A block is transposed, so that the first plane holds
the lowest byte (or bit) of every id, the next plane the next one, and so on; like values then lie
together and compress well. Each block is one row of a Parquet table, which also holds the chunk
index: where the block starts in its shard and which documents it holds from where.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType

from reviewlens.llm.common import mapped, whole_text
from reviewlens.llm.encoding import encoder
from reviewlens.session import run_path

BLOCK_IDS = 1 << 16
END_ID = 2
# ``doc_starts`` are places within the block; the first document may have begun in an earlier one.
_BLOCK = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()),
    ("bits", pa.bool_()), ("planes", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())),
    ("doc_starts", pa.list_(pa.int32())), ("doc_offsets", pa.list_(pa.int64())), ("last_ends", pa.bool_())])
_BLOCK_SQL = ("shard int, block int, first bigint, n_ids int, bits boolean, planes array<binary>, "
              "doc_ids array<bigint>, doc_starts array<int>, doc_offsets array<bigint>, last_ends boolean")


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of unsigned 32-bit ids, lowest first."""
    rows = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        planes = np.packbits(rows.T, axis=1, bitorder="little")
    else:
        planes = np.ascontiguousarray(rows.T)
    pack = zstandard.ZstdCompressor(level=3)
    return [pack.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n_ids: int, bits: bool = False) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor()
    found = np.stack([np.frombuffer(unpack.decompress(plane), np.uint8) for plane in planes])
    if bits:
        rows = np.unpackbits(found, axis=1, count=n_ids, bitorder="little")
        found = np.packbits(rows.T, axis=1, bitorder="little").T
    return np.ascontiguousarray(found.T).reshape(-1).view("<u4")


def _blocks(tokenizer: str, end_id: int, block_ids: int, bits: bool):
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        encode = encoder(tokenizer)
        held, docs = bytearray(), []  # ids not yet written; (doc, its place in the shard) for those in them

        def take(n: int) -> pa.RecordBatch:
            nonlocal block, first, docs
            ids = np.frombuffer(bytes(held[:4 * n]), "<u4")
            del held[:4 * n]
            inside = [d for d in docs if d[1] < first + n]
            after = docs[len(inside)][1] if len(inside) < len(docs) else first + n + len(held) // 4
            row = {"shard": shard, "block": block, "first": first, "n_ids": n, "bits": bits,
                   "planes": to_planes(ids, bits), "doc_ids": [d for d, _ in inside],
                   "doc_starts": [max(0, at - first) for _, at in inside],
                   "doc_offsets": [at for _, at in inside],
                   "last_ends": after == first + n}
            docs = docs[len(inside):] if row["last_ends"] else docs[len(inside) - 1:]
            block, first = block + 1, first + n
            return pa.RecordBatch.from_pylist([row], _BLOCK)

        for batch in batches:
            for doc, ids in zip(batch["id"].to_pylist(), encode.encoded_texts(batch["text"].to_pylist())):
                docs.append((doc, first + len(held) // 4))
                held += ids + end
                while len(held) > 4 * block_ids:
                    yield take(block_ids)
        if held:
            yield take(len(held) // 4)

    return write


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                 id_column: str = "doc_id", text_column: str = "text", block_ids: int = BLOCK_IDS,
                 bits: bool = False) -> None:
    """Encode every text, end it with ``end_id`` and write the ids in ascending order of document id.

    Null texts count as empty, null ids come first, and rows that share an id follow each other in
    no fixed order. An empty table gives an empty store.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), whole_text(text_column).alias("text"))
    mapped(rows.repartitionByRange("id").sortWithinPartitions("id"),
           _blocks(tokenizer, end_id, block_ids, bits), _BLOCK_SQL).write.parquet(path)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block holds of each document: place, length and checksum."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = from_planes(row["planes"], row["n_ids"], row["bits"]).tobytes()
            starts = row["doc_starts"]
            ends = [*starts[1:], row["n_ids"]]
            n = len(starts)
            whole = [row["first"] + s == o for s, o in zip(starts, row["doc_offsets"])]
            whole[-1] = whole[-1] and row["last_ends"]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["shard"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                pa.array(row["doc_offsets"], pa.int64()), pa.array([row["block"]] * n, pa.int32()),
                pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                pa.array([zlib.crc32(ids[4 * s:4 * e]) for s, e in zip(starts, ends)], pa.int64()),
                pa.array(whole, pa.bool_())],
                ["shard", "id", "at", "block", "n", "crc", "whole"])


@lru_cache(maxsize=64)
def _zeros(power: int) -> tuple[int, ...]:
    """What 2**power zero bytes do to each bit of a running CRC-32."""
    if power == 0:
        return tuple(zlib.crc32(b"\0", (1 << bit) ^ 0xFFFFFFFF) ^ zlib.crc32(b"\0", 0xFFFFFFFF) for bit in range(32))
    half = _zeros(power - 1)
    return tuple(_applied(half, value) for value in half)


def _applied(matrix: tuple[int, ...], value: int) -> int:
    out = 0
    for bit in range(32):
        if value >> bit & 1:
            out ^= matrix[bit]
    return out


def joined_crc32(first: int, second: int, second_bytes: int) -> int:
    """CRC-32 of two byte strings put together, from those of each."""
    for power in range(second_bytes.bit_length()):
        if second_bytes >> power & 1:
            first = _applied(_zeros(power), first)
    return first ^ second


@F.udf(LongType())
def _joined(parts: list) -> int:
    crc = 0
    for part in parts:
        crc = joined_crc32(crc, part["crc"], 4 * part["n"])
    return crc


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: id, ``start`` (ids of all documents before it), ``n`` and ``crc``.

    ``crc`` is the unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(_BLOCK_SQL).parquet(path)
    parts = blocks.mapInArrow(
        _parts, "shard int, id bigint, at bigint, block int, n bigint, crc bigint, whole boolean")
    split = (parts.filter("not whole").groupBy("shard", "id", "at")
             .agg(F.array_sort(F.collect_list(F.struct("block", "n", "crc"))).alias("parts"))
             .select("shard", "id", "at", F.aggregate("parts", F.lit(0).cast("bigint"), lambda s, p: s + p["n"]).alias("n"),
                     _joined("parts").alias("crc")))
    # One row per shard, so this running sum is small at any size of the corpus.
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("held"))
              .withColumn("before", F.coalesce(F.sum("held").over(
                  Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return (parts.filter("whole").select("shard", "id", "at", "n", "crc").unionByName(split)
            .join(F.broadcast(shards), "shard")
            .select("id", (F.col("before") + F.col("at")).alias("start"), "n", "crc"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the document table's ids to a token store and report each document as read from it."""
    path = run_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer)
    return read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", F.col("n").alias("n_tokens"), F.col("crc").alias("ids_crc32"))
