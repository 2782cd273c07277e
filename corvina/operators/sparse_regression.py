"""Least squares over any number of one-hot slots, from passes over the rows.

Every pass multiplies a vector by ``X'X`` on the cluster.  The driver holds a
few vectors with a number for each slot, never a matrix, so the solvers of
:mod:`corvina.operators.regression` take their steps with hundreds of
thousands of slots too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvina.operators.ratings import dense_index
from corvina.session import scratch_path


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_slots(df: DataFrame, categorical: list[str]) -> DataFrame:
    """``column, value, slot``: a slot for each value, by column and then ascending, numbered in parallel."""
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("key"), F.col(c).cast("string").alias("value"))
        for i, c in enumerate(categorical)])).alias("v")).where("v.value is not null")
    return _saved(dense_index(values, "v", "slot").select("v.column", "v.value", "slot"), "slots")


@dataclass
class SparseRows:
    """Rows with the slots that they set, their numbers and label (``__slots``, ``__numbers``, ``__label``)."""

    rows: DataFrame
    width: int

    @cached_property
    def _totals(self) -> tuple[int, np.ndarray]:
        return self.rows.count(), self._pass(None)

    @property
    def n(self) -> int:
        return self._totals[0]

    @property
    def xty(self) -> np.ndarray:
        return self._totals[1]

    @property
    def gram(self) -> SparseRows:
        """``X'X``, as something to multiply vectors by."""
        return self

    def __matmul__(self, w: np.ndarray) -> np.ndarray:
        return self._pass(w)

    def _pass(self, w: np.ndarray | None) -> np.ndarray:
        """``X'Xw``, or ``X'y`` without ``w``."""
        width, weights = self.width, self.rows.sparkSession.sparkContext.broadcast(w)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(width)
            for batch in filter(len, batches):
                row, slots, numbers = _cells(batch)
                each = batch.column(2).to_numpy() if weights.value is None else _products(row, slots, numbers, weights.value)
                total += np.bincount(slots, each[row], width)
                total[width - numbers.shape[1]:] += each @ numbers
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "part"])

        sums = self.rows.select("__slots", "__numbers", "__label").mapInArrow(run, "slot long, part double") \
            .groupBy("slot").agg(F.sum("part").alias("sum")).toArrow()
        result = np.zeros(width)
        result[sums.column("slot").to_numpy()] = sums.column("sum").to_numpy()
        weights.destroy()
        return result

    def predict(self, w: np.ndarray) -> DataFrame:
        """The rows' own columns and ``prediction``; a value without a slot adds nothing."""
        others = [c for c in self.rows.columns if c not in ("__slots", "__numbers", "__label")]
        schema = self.rows.select(*others, F.col("__label").alias("prediction")).schema
        weights = self.rows.sparkSession.sparkContext.broadcast(w)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(_products(*_cells(batch), weights.value))],
                                                 schema.names)

        return self.rows.select("__slots", "__numbers", *others).mapInArrow(run, schema)


def _cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and slot of every set slot, and the matrix of numbers."""
    slots, numbers = batch.column(0), batch.column(1)
    return (np.repeat(np.arange(len(batch)), slots.value_lengths().to_numpy()), slots.flatten().to_numpy(),
            numbers.flatten().to_numpy().reshape(len(batch), -1))


def _products(row: np.ndarray, slots: np.ndarray, numbers: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``x . w`` of every row."""
    return np.bincount(row, w[slots], len(numbers)) + numbers @ w[len(w) - numbers.shape[1]:]


def encode_rows(df: DataFrame, slots: DataFrame, categorical: list[str], numeric: list[str], label: str) -> SparseRows:
    """Encode ``df`` with numbered slots, beside its own columns; the numeric fields follow the last slot."""
    own_columns = df.columns
    width = (slots.agg(F.max("slot")).first()[0] or 0) + 1 + len(numeric)
    for i, c in enumerate(categorical):
        own = slots.where(F.col("column") == i).select(F.col("value").alias(f"__value{i}"), F.col("slot").alias(f"__slot{i}"))
        df = df.join(own, F.col(c).cast("string") == F.col(f"__value{i}"), "left")
    rows = df.select(*own_columns, F.col(label).cast("double").alias("__label"),
                     F.array_compact(F.array(*[f"__slot{i}" for i in range(len(categorical))])).alias("__slots"),
                     F.array(*[F.col(c).cast("double") for c in numeric]).alias("__numbers"))
    return SparseRows(_saved(rows, "encoded-rows"), width)


def conjugate_gradients(rows: SparseRows, tolerance: float = 1e-10, most: int = 500) -> np.ndarray:
    """Weights of the least-squares fit; only the fitted values are unique.

    Slots are scaled by how many rows set them.  Each step is one pass; it
    ends when the gradient is ``tolerance`` times its first length.
    """
    # With one-hot slots, a slot's square sum is at most its product with a vector of ones.
    scale = 1 / np.sqrt(np.maximum(np.abs(rows @ np.ones(rows.width)), 1e-12))
    w, rest = np.zeros(rows.width), scale * rows.xty
    step, size = rest, rest @ rest
    first = size
    for _ in range(most):
        if size <= tolerance ** 2 * first:
            break
        image = scale * (rows @ (scale * step))
        length = size / (step @ image)
        w, rest = w + length * step, rest - length * image
        size, before = rest @ rest, size
        step = rest + size / before * step
    return scale * w
