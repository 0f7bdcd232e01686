"""Whitening of embeddings: their strongest independent directions, each scaled to unit variance.

Tasks add up the covariance of all different vectors. Its eigenvectors are found by spectral
divide and conquer: the polar factor of the covariance less a shift tells the directions that vary
more than the shift from those that vary less. Each part is split again until single directions
are left. Only these go back to the tasks, which project every vector on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reviewlens.llm.common import mapped, stored
from reviewlens.llm.vectors import of_length, totals, whole_numbers

SCALE = 256
COMPONENTS = 4
_PRECISION = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley iteration.

    Its eigenvectors are those of ``a``, its eigenvalues the signs of those of ``a``. The weights
    suit singular values from ``low`` to 1 and draw all of them to 1 in about six steps.
    """
    x, low, one = a / np.linalg.norm(a), _PRECISION, np.eye(len(a))
    for _ in range(12):
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        u = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + d))) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, one]))
        before, x = x, v / w * x + (u - v / w) / np.sqrt(w) * q[:len(a)] @ q[len(a):].T
        x = (x + x.T) / 2
        low = min(low * (u + v * low ** 2) / (1 + w * low ** 2), 1.0)
        if 1 - low < 10 * _PRECISION and np.linalg.norm(x - before) < np.cbrt(_PRECISION):
            break
    return x


def _basis(projector: np.ndarray, rank: int) -> np.ndarray:
    """Orthonormal columns that span what ``projector`` projects on."""
    basis = np.random.default_rng(rank).standard_normal((len(projector), rank))
    for _ in range(3):
        basis, _ = np.linalg.qr(projector @ basis)
    return basis


def strongest(a: np.ndarray, wanted: int, size: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n, middle = len(a), np.trace(a) / max(len(a), 1)
    size = np.linalg.norm(a) if size is None else size
    wanted = min(wanted, n)
    if wanted <= 0:
        return np.zeros(0), np.zeros((n, 0))
    spread = np.linalg.norm(a - middle * np.eye(n))
    if n == 1 or spread <= n * _PRECISION * size:  # all directions vary alike
        return np.full(wanted, middle), np.eye(n)[:, :wanted]
    # An eigenvalue that equals the shift has no sign; then the next shift is tried.
    for nudge in (0.0, 0.01, -0.01, 0.003, -0.003):
        sign = polar_factor(a - (middle + nudge * spread / n) * np.eye(n))
        rank = round((np.trace(sign) + n) / 2)
        if 0 < rank < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-10 * n:
            break
    rank = min(max(rank, 1), n - 1)
    values, vectors = [], []
    for side, part in ((1, rank), (-1, n - rank)):
        basis = _basis((np.eye(n) + side * sign) / 2, part)
        inner = basis.T @ a @ basis
        found = strongest((inner + inner.T) / 2, wanted - sum(map(len, values)), size)
        values.append(found[0])
        vectors.append(basis @ found[1])
    return np.concatenate(values), np.hstack(vectors)


def whitened(df: DataFrame, components: int = COMPONENTS, scale: int = SCALE, id_column: str = "vec_id",
             vector_column: str = "embedding") -> DataFrame:
    """The strongest ``components`` of each vector, scaled to unit variance.

    Vectors are taken as whole numbers, ``floor(scale * c)``. Means and covariance are those of the
    different vectors, so copies don't weigh more. Rows whose vector is null or holds a null, NaN
    or infinite component are left out; shorter vectors count as ending in zeros. Directions
    without variance have no row, so a table with fewer than two different vectors gives none.

    Columns: the id, ``component`` from 1, ``n`` different vectors, ``deviation`` (squared distance of
    the vector from the mean, times ``n`` squared; null beyond 64 bits), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error``, how far the covariance of the
    result is from the identity.
    """
    kind = df.schema[id_column].dataType.simpleString()
    schema = (f"id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    rows = stored(df.select(F.col(id_column).alias("id"), whole_numbers(vector_column, scale).alias("x"))
                  .filter("x is not null"), "whitening-vectors")
    least, length = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if not length:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    if least < length:
        rows = rows.withColumn("x", of_length("x", length))
    fit = stored(rows.select("x").distinct(), "whitening-different")
    n, sums = fit.count(), totals(fit, lambda x: x.sum(axis=0, dtype=np.int64), "bigint")

    mean = sums / n
    covariance = totals(fit, lambda x: (x - mean).T @ (x - mean)).reshape(length, length) / n
    values, vectors = strongest(covariance, components)
    varied = values > length * _PRECISION * max(np.trace(covariance), _PRECISION)
    values, vectors = values[varied], vectors[:, varied]
    k = len(values)
    if not k:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    projection, explained = vectors / np.sqrt(values), values / np.trace(covariance)

    def projected(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ projection

    spread = totals(fit, lambda x: projected(x).T @ projected(x)).reshape(k, k) / n
    identity_error = float(np.abs(spread - np.eye(k)).max())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch["x"].flatten()).reshape(batch.num_rows, length).astype(np.int64)
            far = x * n - sums
            too_large = np.square(far.astype(float)).sum(axis=1) > 9.2e18
            deviation = pa.array(np.square(far).sum(axis=1), mask=too_large)
            row = np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(row), n)), deviation.take(pa.array(row)), pa.array(projected(x).ravel()),
                pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(len(row), identity_error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return mapped(rows, work, schema).withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of the embedding table."""
    return whitened(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
