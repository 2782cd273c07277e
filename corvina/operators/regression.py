"""Linear least squares over one-hot plus numeric features.

Both solvers work from the sufficient statistics ``X'X`` and ``X'y``, which
one distributed aggregate computes: rows are first grouped by their
categorical combination (so each task holds at most one partial sum per
combination), then every combination contributes its share of the Gram
matrix.  Only the ``d x d`` summary, bounded by the slot layout, reaches
the driver; the updates then iterate on it without touching the data.
Full-batch gradient descent on that summary takes exactly the steps a
per-iteration pass over the rows would take.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvina.operators.features import SlotLayout


@dataclass
class GramSummary:
    gram: np.ndarray   # X'X
    xty: np.ndarray    # X'y
    n: int


def gram_summary(df: DataFrame, layout: SlotLayout, label: str) -> GramSummary:
    """Aggregate ``X'X``, ``X'y`` and the row count on the cluster."""
    cats, nums = layout.categorical, layout.numeric
    idx = layout.index_columns()
    base = df.select(*idx, *[F.col(c).cast("double").alias(f"_x{k}") for k, c in enumerate(nums)],
                     F.col(label).cast("double").alias("_y"))
    keys = [f"_i_{c}" for c in cats]
    sums = [F.count(F.lit(1)).alias("n"), F.sum("_y").alias("y")]
    for k in range(len(nums)):
        sums += [F.sum(f"_x{k}").alias(f"s{k}"), F.sum(F.col(f"_x{k}") * F.col("_y")).alias(f"ys{k}")]
        for m in range(len(nums)):
            sums.append(F.sum(F.col(f"_x{k}") * F.col(f"_x{m}")).alias(f"q{k}_{m}"))
    combos = base.groupBy(*keys).agg(*sums)

    def entry(i, j, v):
        return F.struct(F.lit(i).cast("int").alias("i") if isinstance(i, int) else i.cast("int").alias("i"),
                        F.lit(j).cast("int").alias("j") if isinstance(j, int) else j.cast("int").alias("j"),
                        v.cast("double").alias("v"))

    entries = []
    for a in keys:
        for b in keys:
            entries.append(entry(F.col(a), F.col(b), F.col("n")))
        for k in range(len(nums)):
            nk = layout.numeric_index(k)
            entries.append(entry(F.col(a), nk, F.col(f"s{k}")))
            entries.append(entry(nk, F.col(a), F.col(f"s{k}")))
        entries.append(entry(F.col(a), -1, F.col("y")))
    for k in range(len(nums)):
        for m in range(len(nums)):
            entries.append(entry(layout.numeric_index(k), layout.numeric_index(m), F.col(f"q{k}_{m}")))
        entries.append(entry(layout.numeric_index(k), -1, F.col(f"ys{k}")))
    entries.append(entry(-1, -1, F.col("n")))
    cells = (combos.select(F.explode(F.array(*entries)).alias("e"))
             .groupBy("e.i", "e.j").agg(F.sum("e.v").alias("v")).collect())
    d = layout.width
    gram = np.zeros((d, d))
    xty = np.zeros(d)
    n = 0
    for r in cells:
        i, j, v = r["i"], r["j"], r["v"]
        if i == -1 and j == -1:
            n = int(v)
        elif j == -1:
            xty[i] = v
        else:
            gram[i, j] = v
    return GramSummary(gram, xty, n)


def gradient_descent(summary: GramSummary, iterations: int = 100, step: float = 0.01,
                     tolerance: float = 0.001) -> np.ndarray:
    """Full-batch gradient descent on least squares from ``w = 0``, no intercept.

    ``w_t = w_{t-1} - step / sqrt(t) * (X'X w_{t-1} - X'y) / n``, stopping
    from the second step on once the update is small relative to ``w``.
    """
    d = summary.xty.shape[0]
    w = np.zeros(d)
    if summary.n == 0:
        return w
    for t in range(1, iterations + 1):
        grad = (summary.gram @ w - summary.xty) / summary.n
        w_new = w - (step / np.sqrt(t)) * grad
        if t >= 2 and np.linalg.norm(w_new - w) < tolerance * max(np.linalg.norm(w_new), 1.0):
            return w_new
        w = w_new
    return w


def least_squares(summary: GramSummary, rcond: float = 1e-10) -> np.ndarray:
    """The solution of the normal equations with the smallest norm.

    One-hot blocks make ``X'X`` singular: some directions change no fitted
    value.  They are told from the others after scaling every column to
    length one, so that a slot counts however few of the rows use it.  The
    fitted values ``X w`` are the projection of ``y`` onto the feature columns.
    """
    length = np.sqrt(np.diag(summary.gram))
    scale = 1.0 / np.where(length > 0, length, 1.0)
    vals, vecs = np.linalg.eigh(summary.gram * np.outer(scale, scale))
    null = vals <= rcond * max(vals.max(initial=0.0), 1.0)
    used = vecs[:, ~null]
    w = scale * (used @ ((used.T @ (scale * summary.xty)) / vals[~null]))
    free, _ = np.linalg.qr(scale[:, None] * vecs[:, null])
    return w - free @ (free.T @ w)


def weights_table(spark, layout: SlotLayout, w: np.ndarray) -> DataFrame:
    """``slot, weight`` rows of a fitted weight vector."""
    return spark.createDataFrame([(s, float(v)) for s, v in zip(layout.slots, w)], "slot string, weight double")


def predict(df: DataFrame, layout: SlotLayout, w: np.ndarray) -> DataFrame:
    """Add ``prediction = x . w``; the weights travel as a literal of ``d`` numbers.

    A categorical value without a slot adds nothing.
    """
    warr = F.array(*[F.lit(float(v)) for v in w])
    terms = [F.coalesce(F.element_at(warr, c + 1), F.lit(0.0)) for c in layout.index_columns(named=False)]
    terms += [F.col(c).cast("double") * F.lit(float(w[layout.numeric_index(k)]))
              for k, c in enumerate(layout.numeric)]
    pred = terms[0]
    for t in terms[1:]:
        pred = pred + t
    return df.withColumn("prediction", pred)
