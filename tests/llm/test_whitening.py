"""Whitening against whole-number sums and a dense eigenvalue routine."""

import math
from fractions import Fraction

import numpy as np

from pulsecube.llm.whitening import leading_components, whiten


def test_eigenvalues_and_vectors_of_many_matrices():
    rng = np.random.default_rng(4)
    cases = [rng.normal(size=(size, size)) for size in (1, 2, 3, 8, 40, 120)]
    cases = [c @ c.T for c in cases] + [np.eye(12), np.diag([5.0, 5.0, 5.0, 1.0]), np.zeros((6, 6)), np.ones((9, 9))]
    cases += [1e9 * np.diag(np.arange(20.0)), 1e-9 * cases[4]]
    for symmetric in cases:
        values, vectors = leading_components(symmetric, 8)
        wanted = np.linalg.eigvalsh(symmetric)[::-1][:8]
        scale = max(1e-300, np.abs(wanted).max())
        assert np.abs(values - wanted).max() <= 1e-12 * scale
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() <= 1e-12
        assert np.abs(symmetric @ vectors - vectors * values).max() <= 1e-11 * scale


def rows_of(vectors):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], 7) for i, v in enumerate(vectors)]


SCHEMA = "vec_id long, embedding array<float>, component int"


def test_whitened_rows_equal_dense_algebra(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) / 5).astype(np.float32)
    vectors[100:300] = vectors[100]  # a common vector
    odd = [None, [math.nan] * 12, [None] + [1.0] * 11, [math.inf] * 12]
    found = whiten(spark.createDataFrame(rows_of([*vectors, *odd]), SCHEMA).repartition(7)).collect()

    whole = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    sums, n = whole.sum(axis=0), len(whole)
    covariance = np.cov(whole.T, bias=True)
    values, components = (each[..., ::-1][..., :8] for each in np.linalg.eigh(covariance))
    wanted = (whole - sums / n) @ components / np.sqrt(values)
    assert len(found) == 8 * n
    got = np.zeros((n, 8))
    for row in found:
        got[row["vec_id"], row["component"] - 1] = row["whitened"]
        assert row["n"] == n and row["deviation"] == int(((n * whole[row["vec_id"]] - sums) ** 2).sum())
        assert math.isclose(row["explained"], values[row["component"] - 1] / np.trace(covariance), rel_tol=1e-9)
        assert row["identity_error"] < 1e-9
    assert np.abs(got * np.sign((got * wanted).sum(axis=0)) - wanted).max() < 1e-8


def test_large_entries_and_sums(spark):
    vectors = [[1e3 * i, -5e6 * (i % 3), 2.5e7 * (i == 4)] for i in range(50)]
    found = {(r["vec_id"], r["component"]): r for r in whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).collect()}
    whole = [[math.floor(Fraction(float(np.float32(x))) * 1024) + 100_000 for x in v] for v in vectors]
    sums = [sum(column) for column in zip(*whole)]
    for at, vector in enumerate(whole):
        exact = sum((50 * x - s) ** 2 for x, s in zip(vector, sums))
        assert found[at, 1]["deviation"] == (exact if exact < 2**63 else None)
    assert found[0, 1]["identity_error"] < 1e-4


def test_vectors_without_variance_give_no_rows(spark):
    for vectors in ([], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        found = whiten(spark.createDataFrame(rows_of(vectors), SCHEMA))
        assert found.columns[:2] == ["vec_id", "component"] and found.count() == 0
    line = whiten(spark.createDataFrame(rows_of([[i, 2 * i] for i in range(9)] + [[3]]), SCHEMA).where("vec_id < 9"))
    assert {row["component"] for row in line.collect()} == {1}
