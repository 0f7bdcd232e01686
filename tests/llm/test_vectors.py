"""Codes and whitening of embeddings against dense versions in numpy."""

import hashlib

import numpy as np
import pytest

from reviewlens.llm.vector_codes import _search, assigned, coded_embeddings, vector_codes
from reviewlens.llm.whitening import polar_factor, strongest, whitened

KIND = "vec_id bigint, embedding array<float>, label int, code string"


def made_up_rows(n=700, length=16, seed=3):
    """Vectors in clusters, with copies, and odd rows that must not count."""
    random = np.random.default_rng(seed)
    centres = random.normal(0, 0.3, (12, length))
    rows = [(k, (centres[k % 12] + random.normal(0, 0.05, length)).astype(np.float32).tolist(),
             None if k % 7 == 0 else k % 3, "input") for k in range(n)]
    rows += [(n + k, rows[5][1], 1, None) for k in range(300)]
    return rows, [(5000, None, 1, None), (5001, [None] + [0.0] * (length - 1), 1, None),
                  (5002, [float("nan")] * length, None, None), (5003, [float("inf")] * length, 0, None)]


def dense_codes(rows, entries=256, parts=4, rounds=4):
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(np.int64)
    x = x.reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def nearest():
        return [np.square(x[:, p, None] - books[p]).sum(2) for p in range(parts)]

    for _ in range(rounds):
        for p, distances in enumerate(nearest()):
            codes = distances.argmin(1)
            for k in set(codes):
                books[p, k] = x[codes == k, p].sum(0) // (codes == k).sum()
    distances = nearest()
    codes = np.stack([d.argmin(1) for d in distances], 1).astype(np.uint8)
    return {r[0]: (c.tobytes().hex(), int(sum(d[k].min() for d in distances)))
            for k, (r, c) in enumerate(zip(rows, codes))}, books


def test_codes_equal_a_dense_search(spark, tmp_path):
    rows, odd = made_up_rows()
    spark.createDataFrame(odd + rows[::-1], KIND).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, books = dense_codes(rows)
    found = coded_embeddings(spark, str(tmp_path)).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected
    sums = {label: sum(expected[r[0]][1] for r in rows if r[2] == label) for label in (None, 0, 1, 2)}
    labels = {r[0]: r[2] for r in rows}
    assert all(r["label_error"] == sums[labels[r["vec_id"]]] for r in found)
    digest = hashlib.sha256(",".join(str(v) for book in books for entry in book for v in entry).encode()).hexdigest()
    assert {r["codebooks_sha256"] for r in found} == {digest}


def test_bounds_never_change_the_nearest_entry():
    random = np.random.default_rng(1)
    parts, book = random.integers(-40, 40, (400, 3)), random.integers(-40, 40, (64, 3))
    book[10] = book[3]  # ties go to the lower index
    near = low = None
    moved = np.zeros(64)
    for keep in (12, 12, 6, 2):
        near, low, error, needed = assigned(parts, book, near, low, moved, keep)
        exact = np.square(parts[:, None] - book).sum(2)
        assert (near[:, 0] == exact.argmin(1)).all() and (error == exact.min(1)).all()
        step = random.integers(-2, 3, book.shape) * (random.random((64, 1)) < 0.3)
        book, moved = book + step, np.sqrt(np.square(step).sum(1))
    assert (needed <= 2).any()


def test_search_with_more_equal_entries_than_are_kept():
    book = np.repeat([[5, 5], [1, 1]], [3, 30], axis=0)
    near, exact, _ = _search(np.array([[1, 2]]), book, 4)
    assert near[0].tolist() == [3, 4, 5, 6] and exact[0, 0] == 1


def test_codes_of_odd_tables(spark):
    empty, books = vector_codes(spark.createDataFrame([], KIND), carry=["label", "code"])
    assert empty.count() == 0 and books.size == 0
    # fewer vectors than entries, lengths that differ and that parts don't divide, repeated rows, a null id
    rows = [(1, [1.0, 2.0, 3.0], 0, "a"), (1, [1.0, 2.0, 3.0], 0, "a"), (2, [1.0], 0, "b"), (None, [], 1, "c")]
    codes, books = vector_codes(spark.createDataFrame(rows, KIND), carry=["label"])
    assert books.shape == (4, 4, 1) and {r["error"] for r in codes.collect()} == {0}
    assert sorted((r["vec_id"] or 0) for r in codes.collect()) == [0, 1, 1, 2]
    with pytest.raises(ValueError):
        vector_codes(spark.createDataFrame(rows, KIND), entries=257)


def test_spectral_division_equals_a_dense_solver():
    random = np.random.default_rng(5)
    for n in (1, 2, 7, 40):
        a = random.standard_normal((n, n))
        a = a @ a.T
        values, vectors = strongest(a, 5)
        expected, basis = np.linalg.eigh(a)
        assert np.allclose(values, expected[::-1][:5], rtol=1e-12)
        assert np.allclose(np.abs(np.einsum("ij,ij->j", vectors, basis[:, ::-1][:, :5])), 1, atol=1e-12)
    # equal eigenvalues, one that equals the first shift, and no variance at all
    values, vectors = strongest(np.diag([3.0, 2.0, 2.0, 2.0, 1.0]), 5)
    assert np.allclose(values, [3, 2, 2, 2, 1]) and np.allclose(vectors.T @ vectors, np.eye(5))
    assert np.allclose(strongest(np.zeros((3, 3)), 2)[0], 0)
    sign = polar_factor(np.diag([1.0, -1e-9, 4.0]))
    assert np.allclose(sign, np.diag([1, -1, 1]))


def test_whitening_equals_a_dense_version(spark):
    rows, odd = made_up_rows()
    found = whitened(spark.createDataFrame(odd + rows, KIND).repartition(4)).toPandas()
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(0)
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - fit.mean(0)) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    wide = found.pivot(index="vec_id", columns="component", values="whitened").loc[[r[0] for r in rows]].to_numpy()
    assert np.allclose(wide * np.sign((wide * expected).sum(0)), expected, atol=1e-9)
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    assert np.allclose(sorted(set(found["explained"])), sorted(values[::-1][:4] / values.sum()))
    deviation = dict(zip((r[0] for r in rows), np.square(n * x - fit.sum(0)).sum(1)))
    assert all(deviation[v] == d for v, d in zip(found["vec_id"], found["deviation"]))


def test_whitening_of_odd_tables(spark):
    assert whitened(spark.createDataFrame([], KIND)).count() == 0
    same = [(k, [1.0, 2.0], 0, None) for k in range(5)]
    assert whitened(spark.createDataFrame(same, KIND)).count() == 0
    # two different vectors vary in one direction only; the shorter one counts as ending in zeros
    found = whitened(spark.createDataFrame([*same, (None, [1.0], 0, None)], KIND)).collect()
    assert [r["component"] for r in found] == [1] * 6 and all(abs(abs(r["whitened"]) - 1) < 1e-9 for r in found)
