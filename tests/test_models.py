"""Regression, Naive Bayes, ALS and embedding laws, checked against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from corvina.operators import regression as RG
from corvina.operators.features import slot_layout
from corvina.plans import rentals


def test_gradient_descent_fixture():
    x = np.array([[1, 0, 0.2], [0, 1, 0.4], [1, 0, 0.6], [0, 1, 0.9]])
    y = np.array([10, 20, 30, 40.0])
    w = RG.gradient_descent(RG.GramSummary(x.T @ x, x.T @ y, 4))
    assert w == pytest.approx([1.725892, 2.582529, 2.773937], abs=1e-6)


def test_gram_summary_matches_numpy(spark, sf001):
    r = rentals.model_rows(rentals.rentals(spark, sf001))
    layout = slot_layout(r, rentals.CATEGORICAL, rentals.NUMERIC)
    summary = RG.gram_summary(r, layout, "cnt")
    rows = r.collect()
    x = np.zeros((len(rows), layout.width))
    for i, row in enumerate(rows):
        for c in rentals.CATEGORICAL:
            x[i, layout.index_of[c][str(row[c])]] = 1.0
        for k, c in enumerate(rentals.NUMERIC):
            x[i, layout.numeric_index(k)] = row[c]
    y = np.array([row["cnt"] for row in rows], dtype=float)
    assert summary.n == len(rows)
    assert np.allclose(summary.gram, x.T @ x)
    assert np.allclose(summary.xty, x.T @ y)
    w = RG.least_squares(summary)
    resid = y - x @ w
    assert np.abs(x.T @ resid).max() < 1e-6 * max(1.0, np.abs(x.T @ y).max())


def test_least_squares_has_smallest_norm():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 3, 500), rng.integers(0, 4, 500)
    a[7] = 3  # a value seen once
    x = np.hstack([np.eye(4)[a], np.eye(4)[b], rng.random((500, 1)), np.zeros((500, 1))])
    y = rng.random(500) * 100
    many = 3e11  # as if each row but the rare one came this often
    weight = np.where(a == 3, 1.0, many)
    w = RG.least_squares(RG.GramSummary((x.T * weight) @ x, (x.T * weight) @ y, 500))
    assert (x @ w)[7] == pytest.approx(y[7], rel=1e-3)
    w = RG.least_squares(RG.GramSummary(x.T @ x, x.T @ y, 500))
    assert w == pytest.approx(np.linalg.lstsq(x, y)[0], abs=1e-6)


def test_forecast_error(spark, sf001):
    r = rentals.model_rows(rentals.rentals(spark, sf001))
    got = rentals.forecast_error(r, "2026-10-01").first()
    rows = r.toPandas()
    early = rows["dteday"].astype(str) < "2026-10-01"
    blocks = [rows[c].to_numpy()[:, None] == np.unique(rows[c][early]) for c in rentals.CATEGORICAL]
    x = np.hstack([*blocks, rows[rentals.NUMERIC].to_numpy()]).astype(float)
    y = rows["cnt"].to_numpy(dtype=float)

    def error(prediction):
        return pytest.approx(np.sqrt(np.mean((prediction - y)[~early] ** 2)), rel=1e-6)

    assert (got.n_train, got.n_test) == (early.sum(), (~early).sum())
    assert got.mean_rmse == error(np.full(len(y), y[early].mean()))
    assert got.least_squares_rmse == error(x @ np.linalg.lstsq(x[early], y[early])[0])
    xe, ye = x[early], y[early]
    assert got.descent_rmse == error(x @ RG.gradient_descent(RG.GramSummary(xe.T @ xe, xe.T @ ye, len(ye))))
    assert 0 < got.tree_rmse < got.mean_rmse
    assert tuple(rentals.forecast_error(r, "1999-01-01").first()) == (0, len(y), None, None, None, None)
    assert tuple(rentals.forecast_error(r, "2999-01-01").first()) == (len(y), 0, None, None, None, None)


def test_regression_tree_laws(spark, sf001):
    rows = rentals.rental_regression_tree(spark, sf001).collect()
    labels = np.array([r["label"] for r in rows])
    preds = np.array([r["prediction"] for r in rows])
    assert len(set(preds)) <= 32
    for p in set(preds):
        assert labels[preds == p].mean() == pytest.approx(p)
    assert preds.mean() == pytest.approx(labels.mean())
    assert ((labels - preds) ** 2).sum() <= ((labels - labels.mean()) ** 2).sum()
