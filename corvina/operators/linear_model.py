"""Linear models over one-hot and numeric fields, with the solver that their number of slots allows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvina.operators import regression as RG
from corvina.operators import sparse_regression as SP
from corvina.operators.features import MAX_SLOTS, TooManySlots, slot_layout


@dataclass
class LinearModel:
    """``weights`` has a ``slot`` and ``weight`` for each feature; ``predict`` adds ``prediction`` to a table."""

    weights: DataFrame
    predict: Callable[[DataFrame], DataFrame]


def fit_linear(df: DataFrame, categorical: list[str], numeric: list[str], label: str, exact: bool = False,
               iterations: int = 100, step: float = 0.01, max_slots: int = MAX_SLOTS) -> LinearModel:
    """Fit by gradient descent, or to the least squares if ``exact``.

    Up to ``max_slots``, one summary of the data answers every step.  Beyond,
    each step passes over the rows and gives the same descent; the exact fit
    has the same predictions, but not always the same weights, as these are not unique.
    """
    try:
        layout = slot_layout(df, categorical, numeric, max_slots)
    except TooManySlots:
        return _fit_sparse(df, categorical, numeric, label, exact, iterations, step)
    summary = RG.gram_summary(df, layout, label)
    w = RG.least_squares(summary) if exact else RG.gradient_descent(summary, iterations, step)
    return LinearModel(RG.weights_table(df.sparkSession, layout, w), lambda rows: RG.predict(rows, layout, w))


def _fit_sparse(df: DataFrame, categorical: list[str], numeric: list[str], label: str, exact: bool,
                iterations: int, step: float) -> LinearModel:
    slots = SP.number_slots(df, categorical)
    rows = SP.encode_rows(df, slots, categorical, numeric, label)
    w = SP.conjugate_gradients(rows) if exact else RG.gradient_descent(rows, iterations, step)
    names = F.array(*[F.lit(c) for c in categorical])
    numbered = slots.select("slot", F.concat(F.get(names, F.col("column")), F.lit("="), "value").alias("name"))
    numbers = df.sparkSession.createDataFrame([(rows.width - len(numeric) + i, c) for i, c in enumerate(numeric)],
                                              "slot int, name string")
    weights = df.sparkSession.createDataFrame(pa.table({"slot": range(len(w)), "weight": w}))
    return LinearModel(numbered.union(numbers).join(weights, "slot").select(F.col("name").alias("slot"), "weight"),
                       lambda new: SP.encode_rows(new, slots, categorical, numeric, label).predict(w))
