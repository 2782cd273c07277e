"""Linear models with few and with many slots."""

from __future__ import annotations

import numpy as np
import pytest

from corvina.operators.linear_model import fit_linear
from corvina.plans import rentals


def _predictions(model, rows):
    return {r["instant"]: r["prediction"] for r in model.predict(rows).select("instant", "prediction").collect()}


@pytest.mark.parametrize("exact", [False, True])
def test_both_solvers_agree(spark, sf001, exact):
    rows = rentals.model_rows(rentals.rentals(spark, sf001)).where("instant % 4 = 0")
    args = rows, rentals.CATEGORICAL, rentals.NUMERIC, rentals.LABEL, exact
    dense = fit_linear(*args, iterations=12)
    sparse = fit_linear(*args, iterations=12, max_slots=10)
    expected = _predictions(dense, rows)
    assert _predictions(sparse, rows) == pytest.approx(expected, rel=1e-5, abs=1e-3)
    weights = [{r["slot"]: r["weight"] for r in m.weights.collect()} for m in (dense, sparse)]
    assert weights[0].keys() == weights[1].keys()
    if not exact:
        assert weights[1] == pytest.approx(weights[0], abs=1e-9)


def test_more_slots_than_a_dense_solver_takes(spark):
    rng = np.random.default_rng(2)
    shops, value = rng.permutation(6000).tolist() * 2, rng.normal(size=6000)
    data = [(i, shop, float(i % 7), float(value[shop] + 2 * (i % 7))) for i, shop in enumerate(shops)]
    rows = spark.createDataFrame(data, "instant long, shop int, x double, y double")
    model = fit_linear(rows, ["shop"], ["x"], "y", exact=True)
    assert _predictions(model, rows) == pytest.approx({i: y for i, _, _, y in data}, abs=1e-5)
    assert model.weights.count() == 6001
    # A shop without a slot adds nothing.
    new = spark.createDataFrame([(0, 99999, 3.0, 0.0), (1, None, 1.0, 0.0)], rows.schema)
    assert _predictions(model, new) == pytest.approx({0: 6.0, 1: 2.0}, abs=1e-4)


def test_no_rows(spark):
    rows = spark.createDataFrame([], "instant long, shop int, x double, y double")
    for most in (10, 0):
        assert fit_linear(rows, ["shop"], ["x"], "y", max_slots=most).predict(rows).count() == 0
