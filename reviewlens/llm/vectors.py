"""Embedding vectors as whole numbers, so that results don't depend on how rows are dealt out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from reviewlens.llm.common import mapped

# Scaled components beyond this are cut to it, which keeps squared distances within 64 bits.
LARGEST = 1 << 24


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * c)`` of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.greatest(
        F.least(F.floor(c.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")))


def of_length(vector: str, length: int) -> Column:
    """The vector with zeros added up to ``length``."""
    return F.concat(F.col(vector), F.array_repeat(F.lit(0), F.lit(length) - F.size(vector)))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def totals(df: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all batches of ``x`` of what ``statistic`` gives for one, flattened.

    Tasks add up their own batches first. The result's size depends on the vectors' length only.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = statistic(matrix(batch["x"])).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             ["place", "total"])

    found = (mapped(df.select("x"), work, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
             .orderBy("place").toArrow())
    return np.asarray(found["total"])
