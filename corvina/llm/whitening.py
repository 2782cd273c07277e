"""Whitens embedding vectors: their leading components become uncorrelated, with variance one.

Equal vectors are grouped first, and only the different ones are fitted and
whitened, each with its count or with one as its weight.  The results then go
back to all rows.  The cluster sums the centred products of all vectors in
blocks; only a matrix of dimensions by dimensions comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.llm.tables import materialize
from corvina.sources.tables import read_table

#: A vector that this share of all rows have is sent to all tasks, so that its rows stay where they are.
HOT_SHARE = 1 / 1000


@dataclass
class Fit:
    """What was fitted: the total weight, exact weighted sums, and components by falling variance."""

    weight: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float = 0.0


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """The vector in whole steps of ``1 / steps``, rounded down; null if it holds a null or an entry without a value."""
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda e: F.coalesce(F.abs(e) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(entries, lambda e: F.floor(e * steps)))


def _rows_of(column: pa.Array) -> np.ndarray:
    """A list column, all lists being equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _mean(vectors: DataFrame, column: str, kind: str) -> list:
    """``[total weight, weighted sum of each dimension...]``, computed as ``kind``."""
    sums = vectors.select("weight", F.posexplode(column).alias("dimension", "x")).groupBy("dimension") \
        .agg(F.sum("weight").alias("weight"), F.sum(F.col("x").cast(kind) * F.col("weight")).alias("sum")) \
        .orderBy("dimension").collect()
    return [sums[0]["weight"], *[r["sum"] for r in sums]] if sums else [0]


def _covariance(vectors: DataFrame, column: str, weight: int, mean: np.ndarray) -> np.ndarray:
    """Weighted covariance, with ``weight`` in total as divisor; vectors are centred before they are multiplied."""
    d = len(mean)
    upper = np.triu_indices(d)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((d, d))
        for batch in batches:
            if batch.num_rows:
                x = _rows_of(batch.column(1)) - mean
                products += (x * batch.column(0).to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(products[upper])],
                                         ["i", "j", "product"])

    cells = vectors.select("weight", column).mapInArrow(run, "i long, j long, product double") \
        .groupBy("i", "j").agg(F.sum("product").alias("product")).toArrow()
    covariance = np.zeros((d, d))
    i, j, product = (cells.column(c).to_numpy() for c in ("i", "j", "product"))
    covariance[i, j] = covariance[j, i] = product / weight
    return covariance


def fit(vectors: DataFrame, components: int) -> Fit:
    """Fit to ``vectors`` (x array<long>, weight long), all equally long.

    Components along which the vectors do not vary are left out.
    """
    weight, *sums = map(int, _mean(vectors, "x", "decimal(38,0)"))
    if not sums:
        return Fit(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    covariance = _covariance(vectors, "x", weight, np.array([s / weight for s in sums]))
    variances, axes = np.linalg.eigh(covariance)
    leading = [i for i in np.argsort(-variances)[:components]
               if variances[i] > max(variances[-1], 0.0) * len(sums) * np.finfo(float).eps * 10]
    return Fit(weight, sums, axes[:, leading].T, variances[leading], float(np.trace(covariance)))


def _whitened(vectors: DataFrame, fitted: Fit) -> DataFrame:
    """``whitened`` and ``deviation`` of every vector, beside its other columns (not ``x``)."""
    mean = np.array([s / fitted.weight for s in fitted.sums])
    matrix = (fitted.components / np.sqrt(fitted.variances)[:, None]).T
    others = [c for c in vectors.columns if c != "x"]
    schema = vectors.select(*others, F.array(F.lit(0.0)).alias("whitened"),
                            F.lit(0).cast("decimal(38,0)").alias("deviation")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows_of(batch.column(batch.num_columns - 1))
            largest = max(map(abs, fitted.sums)) + fitted.weight * max(abs(int(x.min(initial=0))), int(x.max(initial=0)))
            # Whole numbers of any size where 64 bits could overflow.
            exact = np.int64 if largest ** 2 * x.shape[1] < 2 ** 63 else object
            deviation = ((x.astype(exact) * fitted.weight - np.array(fitted.sums, exact)) ** 2).sum(1).tolist()
            values = (x - mean) @ matrix
            lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], "i4"), values.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists, pa.array(deviation, pa.decimal128(38, 0))],
                                             schema.names)

    return vectors.select(*others, "x").mapInArrow(run, schema)


def whiten(rows: DataFrame, x: Column, id_col: str = "vec_id", components: int = 4, by_count: bool = False) \
        -> tuple[DataFrame, Fit]:
    """Whiten the vector ``x`` (whole numbers) of every row on up to ``components`` leading components.

    Returns the fit and a table ``(id, n, whitened, deviation)``: how many
    rows have the vector, its whitened values, and the sum over the dimensions
    of ``(total weight * x - sum)^2``, exactly.  The fit takes each different
    vector once, or ``by_count`` as often as it occurs.  Rows whose vector is
    null or empty, or not as long as most of the different ones, have no result; if no
    vector varies, none has.
    """
    # Two 64-bit hashes stand for a vector, so that vectors are not shuffled again to find their rows.
    key = [F.xxhash64("x").alias("k"), F.xxhash64(F.lit(1), "x").alias("l")]
    valid = rows.select(F.col(id_col).alias("id"), x.alias("x")).where(F.size("x") > 0)
    keyed = materialize(valid.select("id", *key), "vector-keys")
    groups = materialize(valid.groupBy("x").agg(F.count("*").alias("n")).select(
        "x", "n", *key, (F.col("n") if by_count else F.lit(1)).cast("long").alias("weight")), "different-vectors")
    length = groups.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    same_length = groups.where(F.size("x") == (length["length"] if length else 0))
    fitted = fit(same_length, components)
    if not len(fitted.variances):
        return keyed.select("id", F.lit(0).cast("long").alias("n"), F.array(F.lit(0.0)).alias("whitened"),
                            F.lit(0).cast("decimal(38,0)").alias("deviation")).where("false"), fitted
    whitened = materialize(_whitened(same_length, fitted), "whitened-vectors")
    weight, *sums = _mean(whitened, "whitened", "double")
    error = _covariance(whitened, "whitened", weight, np.array(sums) / weight) - np.eye(len(sums))
    fitted.identity_error = float(np.abs(error).max())

    results = whitened.drop("weight")
    hot = F.col("n") >= keyed.count() * HOT_SHARE  # at most 1 / HOT_SHARE vectors
    often = F.broadcast(results.where(hot))
    found = keyed.join(often, ["k", "l"]).unionByName(
        keyed.join(often.select("k", "l"), ["k", "l"], "left_anti").join(results.where(~hot), ["k", "l"]))
    return found.select("id", "n", "whitened", "deviation"), fitted


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 4) -> DataFrame:
    """Whitened embeddings, a row for each component, fitted on each different vector once.

    Vectors are taken in steps of 1/256.  ``deviation`` is null where it exceeds a long.
    """
    rows, fitted = whiten(read_table(spark, data_dir, "embeddings"), whole_steps(F.col("embedding")), "vec_id", components)
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    return rows.select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(fitted.weight).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), F.col("value").alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
