"""Short codes for embedding vectors: each part of a vector becomes the index of a codebook entry.

Codebooks are refined over several rounds, each of which assigns every part to its nearest entry
and moves the entries. A stored row remembers, for each of its parts, the few entries that were
closest with lower bounds of their distances, in order, and one bound for all other entries. As
entries move, the bounds shrink by as much. Where they still tell that the old entry is nearest,
nothing is searched; where a remembered entry may be nearer, those few are compared; only the rest
is compared with the whole codebook. Distances that decide are whole numbers, so results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reviewlens.llm.common import discard, mapped, stored
from reviewlens.llm.vectors import matrix, of_length, whole_numbers
from reviewlens.session import run_path

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
# Entries that a part remembers at first; later rounds remember as many as the last one needed.
REMEMBERED = 16
# Of the parts that the remembered entries settled, the share that must be settled as well by fewer.
_SETTLED = 0.99


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    return np.square(parts - entries).sum(axis=-1)


def _below(distances: np.ndarray) -> np.ndarray:
    """Distances as 32-bit numbers, never rounded up."""
    return np.nextafter((np.asarray(distances) * (1 - 1e-7)).astype(np.float32), np.float32(-np.inf))


def _search(parts: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` nearest entries of each part in order, their exact squared distances, and a bound for the rest."""
    rough = (np.square(parts.astype(float)).sum(1)[:, None] - 2.0 * parts.astype(float) @ book.T.astype(float)
             + np.square(book.astype(float)).sum(1))
    error = 1e-14 * len(book[0]) * (float(np.abs(parts).max(initial=0)) + float(np.abs(book).max(initial=0))) ** 2 + 0.25
    keep = min(keep, len(book))
    near = np.argpartition(rough, keep - 1, axis=1)[:, :keep]
    inside = np.take_along_axis(rough, near, 1)
    outer = np.full(len(parts), np.inf)
    if keep < len(book):
        np.put_along_axis(rough, near, np.inf, 1)
        outer = rough.min(axis=1)
        # More entries tie for the nearest than are kept: the whole codebook decides in whole numbers.
        for row in np.flatnonzero(outer - error <= inside.min(axis=1) + error):
            exact = _squares(parts[row], book)
            order = np.lexsort((np.arange(len(book)), exact))
            near[row], outer[row] = order[:keep], exact[order[keep]]
    exact = _squares(parts[:, None], book[near])
    order = np.lexsort((near, exact))
    return (np.take_along_axis(near, order, 1), np.take_along_axis(exact, order, 1),
            np.sqrt(np.maximum(outer - error, 0)))


def assigned(parts: np.ndarray, book: np.ndarray, near: np.ndarray | None, low: np.ndarray | None,
             moved: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry and its squared distance for each part, ties to the lower index.

    ``near`` and ``low`` are the remembered entries and lower bounds (the last one for all others) of
    the last round, ``moved`` how far each entry has moved since. Returns them anew before the
    distance, and last how many remembered entries each part needed (one more than there are if
    the whole codebook was searched).
    """
    keep = min(keep, len(book))
    if near is None:
        near, exact, outer = _search(parts, book, keep)
        return near, _below(np.hstack([np.sqrt(exact), outer[:, None]])), exact[:, 0], np.full(len(parts), keep + 1)
    if near.shape[1] > keep:  # what is forgotten falls under the last bound
        low = np.hstack([low[:, :keep], low[:, keep:].min(axis=1, keepdims=True)])
        near = near[:, :keep].copy()
    low = _below(low - np.hstack([moved[near], np.full((len(near), 1), moved.max(initial=0))]))
    low = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
    best = _squares(parts, book[near[:, 0]])
    # Entries from the first bound that is surely larger on can't be nearest.
    needed = np.maximum((low <= np.sqrt(best)[:, None] * (1 + 1e-9)).sum(axis=1), 1)
    some = np.flatnonzero((needed > 1) & (needed <= keep))
    if len(some):
        exact = _squares(parts[some][:, None], book[near[some]])
        order = np.lexsort((near[some], exact))
        near[some], exact = np.take_along_axis(near[some], order, 1), np.take_along_axis(exact, order, 1)
        low[some, :-1], best[some] = _below(np.sqrt(exact)), exact[:, 0]
    rest = np.flatnonzero(needed > keep)
    if len(rest):
        near[rest], exact, outer = _search(parts[rest], book, keep)
        low[rest], best[rest] = _below(np.hstack([np.sqrt(exact), outer[:, None]])), exact[:, 0]
    return near, low, best, needed


def _sums(parts: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """Per entry the sum of its parts and, last, their count."""
    found = np.zeros((entries, parts.shape[1] + 1), np.int64)
    order = np.argsort(codes, kind="stable")
    used, first = np.unique(codes[order], return_index=True)
    if len(used):
        found[used, :-1] = np.add.reduceat(parts[order].astype(np.int64), first, axis=0)
        found[used, -1] = np.diff([*first, len(codes)])
    return found


def _round(books: np.ndarray, moved: np.ndarray, before: int, keep: int, last: bool, carried: Sequence[str]):
    """Work that assigns every part; a task's last row holds the sums by entry and how many entries were needed.

    ``before`` is how many entries the rows remember, 0 in the first round. The last round gives codes instead.
    """
    parts, entries, width = books.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, needed = np.zeros((parts, entries, width + 1), np.int64), np.zeros(REMEMBERED + 2, np.int64)
        names = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = matrix(batch["x"]).reshape(n, parts, width).astype(np.int64)
            nears, lows, errors = [], [], []
            if before:
                data = np.frombuffer(b"".join(batch["bounds"].to_pylist()), np.uint8).reshape(n, parts, -1)
                old_near = data[:, :, :before].astype(np.int64)
                old_low = np.ascontiguousarray(data[:, :, before:]).view(np.float32)
            for p in range(parts):
                near, low, error, ranks = assigned(
                    x[:, p], books[p], old_near[:, p] if before else None, old_low[:, p] if before else None,
                    moved[p], keep)
                nears.append(near)
                lows.append(low)
                errors.append(error)
                if not last:
                    sums[p] += _sums(x[:, p], near[:, 0], entries)
                    needed += np.bincount(np.minimum(ranks, REMEMBERED + 1), minlength=REMEMBERED + 2)
            own = [batch[name] for name in ("id", *carried)]
            if last:
                codes = np.stack([near[:, 0] for near in nears], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array([row.tobytes().hex() for row in codes]), pa.array(np.sum(errors, axis=0))],
                    ["id", *carried, "code", "error"])
                continue
            state = np.concatenate([np.stack(nears, axis=1).astype(np.uint8),
                                    np.ascontiguousarray(np.stack(lows, axis=1)).view(np.uint8)], axis=2)
            bounds = pa.array([row.tobytes() for row in state], pa.binary())
            names = ["id", *carried, "x", "bounds", "totals"]
            types = [column.type for column in own] + [batch["x"].type]
            yield pa.RecordBatch.from_arrays([*own, batch["x"], bounds, pa.nulls(n, pa.binary())], names)
        if names:
            total = np.concatenate([sums.ravel(), needed]).tobytes()
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, t) for t in types), pa.nulls(1, pa.binary()),
                                              pa.array([total], pa.binary())], names)

    return work


def _added(totals: DataFrame) -> np.ndarray:
    """Sum of the tasks' totals, added up by tasks first."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch["totals"]:
                own = np.frombuffer(data.as_py(), np.int64)
                total = own if total is None else total + own
        if total is not None:
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "total"])

    return (mapped(totals, work, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total"))
            .toPandas().set_index("place")["total"])


def vector_codes(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", carry: Sequence[str] = (),
                 scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and position.

    Components are taken as ``floor(scale * c)``. A part's codebook starts as that part of the vectors
    with the smallest ids; each of the ``rounds`` assigns all parts to their nearest entries (squared
    distance, ties to the lower index) and moves each entry to the floor of its parts' mean. Unused
    entries stay. Rows whose vector is null or holds a null, NaN or infinite component are left out.
    Shorter vectors count as ending in zeros, and so does one that the parts don't divide. With
    fewer vectors than entries, codebooks are as much shorter; without any, they are empty.

    Columns: the id, those in ``carry``, ``code`` (two hex digits for each part) and ``error`` (squared
    distance of the vector from what its code stands for). Repeated rows are coded alike.
    """
    if not 1 <= entries <= 256:
        raise ValueError("A codebook has 1 to 256 entries")
    spark = df.sparkSession
    carried = [f"carry_{k}" for k in range(len(carry))]
    rows = stored(df.select(F.col(id_column).alias("id"), *(F.col(c).alias(k) for c, k in zip(carry, carried)),
                            whole_numbers(vector_column, scale).alias("x")).filter("x is not null"), "codes-vectors")
    least, most = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    width = max(-(-(most or 0) // parts), 1)
    if least != parts * width:
        rows = rows.withColumn("x", of_length("x", parts * width))
    own = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "x"]
    coded = ", ".join([*own, "code string", "error bigint"])
    first = rows.orderBy(F.col("id").asc_nulls_last(), "x").select("x").limit(entries).collect()
    books = np.array([r["x"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    before, keep, moved, path = 0, REMEMBERED, np.zeros(books.shape[:2]), None
    for _ in range(rounds if len(first) else 0):
        step = run_path(spark, "codes-bounds")
        mapped(rows, _round(books, moved, before, keep, False, carried),
               ", ".join([*own, "x array<int>, bounds binary, totals binary"])).write.parquet(step)
        if path:
            discard(spark, path)
        path, before = step, min(keep, len(first))
        found = spark.read.parquet(path)
        rows = found.filter("totals is null").drop("totals")
        total = _added(found.filter("totals is not null").select("totals"))
        total = total.reindex(range(books.size + books[..., 0].size + REMEMBERED + 2), fill_value=0).to_numpy()
        sums = total[:-REMEMBERED - 2].reshape(*books.shape[:2], width + 1)
        count = sums[..., -1:]
        new = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)
        moved, books = np.sqrt(_squares(new, books)) * (1 + 1e-12), new
        settled = np.cumsum(total[-REMEMBERED - 2:][:before + 1])
        if settled[-1]:
            keep = min(keep, max(2, int(np.searchsorted(settled, _SETTLED * settled[-1]))))
    codes = stored(mapped(rows, _round(books, moved, before, keep, True, carried), coded), "codes")
    if path:
        discard(spark, path)
    return codes.select(F.col("id").alias(id_column), *(F.col(k).alias(c) for c, k in zip(carry, carried)),
                        "code", "error"), books


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the embedding table, their errors by row and label, and the digest of the codebooks."""
    codes, books = vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"), carry=["label"])
    labels = stored(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "codes-labels")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
