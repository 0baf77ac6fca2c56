"""Whitened vectors against numpy, and the exact polynomial against its definition."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from revhist.llm import charpoly, whitening

SCHEMA = "id bigint, steps array<bigint>, n string, component string"


def test_whitened_vectors_equal_those_of_numpy(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 300).astype(int) + 10**9
    x[7] = x[8]
    rows = [(k, [int(v) for v in row], "x", None) for k, row in enumerate(x)]
    rows += [(900, None, "x", None), (901, [1, 2], "x", None), (902, [], "x", None), (903, [None] * 6, "x", None)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA), "id", "steps", components=4).orderBy("id", "component").toPandas()
    assert len(got) == 1600 and set(got["n"]) == {400}
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    scores = (x - x.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(got["whitened"].to_numpy().reshape(400, 4)), np.abs(scores), atol=1e-6)
    assert np.allclose(got["explained"][:4], values[::-1][:4] / values.sum())
    wide = x.astype(object)
    assert [int(v) for v in got["deviation"][::4]] == list(((400 * wide - wide.sum(0)) ** 2).sum(1))
    assert got["identity_error"].max() < 1e-9


def test_rows_without_variance_give_nothing(spark):
    same = spark.createDataFrame([(k, [4, 5], "x", None) for k in range(3)], SCHEMA)
    assert whitening.whiten(same, "id", "steps").isEmpty() and whitening.whiten(same.limit(0), "id", "steps").isEmpty()
    flat = spark.createDataFrame([(k, [k, 2 * k, 7], "x", None) for k in range(9)], SCHEMA)
    assert {r["component"] for r in whitening.whiten(flat, "id", "steps").collect()} == {1}


def test_steps_leave_out_vectors_with_bad_entries(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(whitening.to_steps(F.col("v"), 1024).alias("s")).collect()
    assert [r["s"] for r in found] == [[512, -2], None, None, None, None]


def test_roots_and_directions_of_repeated_eigenvalues():
    matrix = [[5, 0, 0, 0], [0, 3, 2, 0], [0, 2, 3, 0], [0, 0, 0, 0]]  # eigenvalues 5, 5, 1, 0
    primes = charpoly.primes_for(11, 4)
    polynomial = charpoly.join_residues(charpoly.polynomial_modulo(matrix, primes), primes)
    assert polynomial == [0, -25, 35, -11, 1]
    roots, directions = charpoly.leading_pairs(matrix, polynomial, 4)
    assert [round(float(r), 12) for r in roots] == [5, 5, 1] and abs(roots[2] - 1) < Fraction(1, 1 << 150)
    assert np.allclose(directions @ np.array(matrix), directions * np.array([[5], [5], [1]]))
    assert np.allclose(directions @ directions.T, np.eye(3))
