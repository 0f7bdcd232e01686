"""Byte-pair encoding and decoding that reuses the chunks documents share.

A rolling hash over the last bytes decides where a text is cut, so equal passages are cut alike
wherever they stand. A worker encodes and decodes each chunk once and remembers it. Tokens may
reach over a cut, so what lies around each cut is encoded anew, from the last space before it to
the first one after it: no token crosses those, and the ids agree with those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reviewlens.llm.common import mapped, whole_text
from reviewlens.llm.encoding import PieceEncoder, pieces

# The hash covers 32 bytes; one place in 1,024 is a cut.
_WINDOW_DOUBLINGS = 5
_MASK = np.uint32((1 << 10) - 1)
_MIX = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)
# Chunks and pieces that a worker remembers, about 5 kB and 300 bytes each; then it starts afresh.
REMEMBERED_CHUNKS = 4_000
REMEMBERED_PIECES = 100_000
_OPEN = re.compile(r"(?<=\S) (?=\S)")


def chunks(text: str) -> list[str]:
    """``text`` cut where the hash of the bytes before says so."""
    data = np.frombuffer(text.encode(), np.uint8)
    rolled, factor = _MIX[data], 0x9E3779B1
    for k in range(_WINDOW_DOUBLINGS):
        step = 1 << k
        if len(rolled) > step:
            rolled[step:] = rolled[step:] + rolled[:-step] * np.uint32(factor)
        factor = factor * factor & 0xFFFFFFFF
    cuts = np.flatnonzero((rolled & _MASK) == 0) + 1
    if not len(cuts):
        return [text] if text else []
    raw, found, start = data.tobytes(), [], 0
    for cut in [*cuts.tolist(), len(raw)]:
        while cut < len(raw) and raw[cut] & 0xC0 == 0x80:  # not within a character
            cut += 1
        if cut > start:
            found.append(raw[start:cut].decode())
            start = cut
    return found


def _ends(chunk: str) -> tuple[str, str | None, str]:
    """A chunk up to its first space between words, between that and the last one, and after it.

    The middle is None if there is only one such space, and the end too if there is none.
    """
    first = _OPEN.search(chunk)
    if not first:
        return chunk, None, None
    last = chunk.rfind(" ")
    while chunk[last - 1].isspace() or chunk[last + 1:last + 2].isspace() or last + 1 == len(chunk):
        last = chunk.rfind(" ", 0, last)
    first = first.start()
    return chunk[:first], chunk[first + 1:last] if last > first else None, chunk[last + 1:]


def _encoded(tokenizer: str, texts_at_once: int = 32):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; each thread would keep memory
        known = PieceEncoder(tokenizer, REMEMBERED_PIECES)  # gone after the task, with all that it remembers
        remembered: dict[str, tuple[str, bytes | None, bytes, str]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, texts_at_once):
                part = batch.slice(at, texts_at_once)
                cut = [chunks(text) for text in part["text"].to_pylist()]
                if len(remembered) > REMEMBERED_CHUNKS:
                    remembered.clear()
                new = {c: _ends(c) for c in set().union(*cut) if c not in remembered}
                middles = {c: pieces(middle, bare=False) for c, (_, middle, _) in new.items() if middle}
                # The joints: what lies between the inner parts of neighbouring chunks.
                joints = []
                for found in cut:
                    own, open_text, bare = [], "", True
                    for c in found:
                        head, _, _, tail = remembered[c] if c in remembered else (new[c][0], None, None, new[c][2])
                        open_text += head
                        if tail is not None:
                            own.append(pieces(open_text, bare))
                            open_text, bare = tail, False
                    joints.append([*own, pieces(open_text, bare)])
                known.learn([*middles.values(), *(p for own in joints for p in own)], decode=True)
                for c, (head, _, tail) in new.items():
                    inner = middles.get(c, [])
                    remembered[c] = (head, known.encoded(inner), known.text(inner), tail)
                ids, texts = [], []
                for found, own in zip(cut, joints):
                    inner = [remembered[c] for c in found if remembered[c][3] is not None]
                    ids.append(b"".join(x for joint, c in zip(own, [*inner, None])
                                        for x in (known.encoded(joint), c[1] if c else b"")))
                    texts.append(known.joint.join(filter(None, (
                        x for joint, c in zip(own, [*inner, None])
                        for x in (known.text(joint), c[2] if c else b"")))).decode())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                    ["id", "ids", "decoded"])

    return encode


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Per document its id, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` text.

    Both are what the tokenizer gives for the whole text, without special tokens of its own. Null
    texts count as empty and have no ids; repeated rows and null ids are kept.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), whole_text(text_column).alias("text"))
    return mapped(rows, _encoded(tokenizer), "id bigint, ids binary, decoded string").withColumnRenamed(
        "id", id_column)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and decoded text of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
