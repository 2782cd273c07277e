"""Whitened vectors, against one NumPy computation over all of them."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvina.llm.whitening import whiten, whitened_embeddings, whole_steps

SCHEMA = "vec_id long, embedding array<float>, n int"


def _expected(vectors, by_count=False):
    """Fitted list, eigenvalues and whitening matrix of whole-number vectors."""
    x = np.array(vectors if by_count else sorted(set(map(tuple, vectors))), dtype=object)
    centred = (x - x.sum(0) / len(x)).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)
    return x, values[order], axes[:, order]


def _check(rows, vectors, fitted, by_count=False, components=4):
    x, values, axes = _expected(list(vectors.values()), by_count)
    n, s = len(x), x.sum(0)
    assert fitted.weight == n and fitted.identity_error < 1e-9
    assert fitted.variances == pytest.approx(values[:components])
    for r in rows:
        v = np.array(vectors[r["id"]], dtype=object)
        assert int(r["deviation"]) == ((n * v - s) ** 2).sum()
        white = ((v - s / n).astype(float) @ axes[:, :components]) / np.sqrt(values[:components])
        assert np.abs(r["whitened"]) == pytest.approx(np.abs(white), abs=1e-9)


def test_copies_count_once_or_each(spark):
    rng = np.random.default_rng(3)
    data = [(i, [float(v) for v in rng.normal(0.1, 0.3, 6)], 0) for i in range(300)]
    data += [(300 + i, data[0][1], 1) for i in range(200)]  # a vector that many rows share
    rows = spark.createDataFrame(data, SCHEMA)
    vectors = {i: [math.floor(256 * np.float32(e)) for e in v] for i, v, _ in data}
    for by_count in (False, True):
        result, fitted = whiten(rows, whole_steps(F.col("embedding")), by_count=by_count)
        found = result.collect()
        assert sorted(r["id"] for r in found) == sorted(vectors)
        assert {r["n"] for r in found if r["id"] >= 300} == {201}
        _check(found, vectors, fitted, by_count)


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    good = [[1.0, 2.0, 0.5], [0.5, -0.0, 1.0], [0.25, 3.0, 1.0], [2.0, 1.0, -1.0], [3e15, 1.0, 0.0]]
    odd = [None, [], [None, 1.0, 1.0], [inf, 0.0, 0.0], [0.0, nan, 1.0], [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(good + odd)] + [(None, good[0], 0)], SCHEMA)
    result, fitted = whiten(rows, whole_steps(F.col("embedding")), components=1)
    found = result.collect()
    assert sorted(r["id"] for r in found if r["id"] is not None) == [0, 1, 2, 3, 4] and len(found) == 6
    vectors = {i: [math.floor(256 * float(np.float32(e))) for e in v] for i, v in enumerate(good)} | {None: [256, 512, 128]}
    _check(found, vectors, fitted, components=1)


def test_nothing_that_varies(spark):
    for data in ([], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], [(1, None, 0)]):
        result, fitted = whiten(spark.createDataFrame(data, SCHEMA), whole_steps(F.col("embedding")))
        assert result.count() == 0 and not len(fitted.variances)


def test_whole_table(spark, small_data):
    rows = whitened_embeddings(spark, small_data).collect()
    table = spark.read.parquet(os.path.join(small_data, "embeddings.parquet")).collect()
    assert len(rows) == 4 * len(table)
    white = np.array([[r["whitened"]] for r in sorted(rows, key=lambda r: (r["vec_id"], r["component"]))]).reshape(-1, 4)
    different = np.unique(np.array([[math.floor(256 * e) for e in r["embedding"]] for r in table]), axis=0)
    assert rows[0]["n"] == len(different) and rows[0]["identity_error"] < 1e-9
    if len(different) == len(table):
        assert np.cov(white.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)
