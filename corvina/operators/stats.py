"""Column summaries: scalar moments, per-dimension vector statistics, quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numeric_summary(df: DataFrame, column: str | Column) -> DataFrame:
    """``n, mean, min_value, max_value, total, var_pop, std_pop`` of a column read as double.

    Nulls are left out; the variances divide by ``n``.  One global
    aggregate, partial on every task.
    """
    x = (F.col(column) if isinstance(column, str) else column).cast("double")
    return df.select(x.alias("x")).agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"),
        F.min("x").alias("min_value"), F.max("x").alias("max_value"),
        F.sum("x").alias("total"), F.var_pop("x").alias("var_pop"),
        F.stddev_pop("x").alias("std_pop"))


def vector_summary(df: DataFrame, components: list[str | Column]) -> DataFrame:
    """``d, mean, variance, nnz`` per dimension of the vector made of ``components``.

    Rows with a null component are left out.  The variance divides by
    ``rows - 1`` and is 0 for a single row.  All dimensions are summarised
    by one global aggregate (no shuffle of rows) and then unpivoted.
    """
    cols = [(F.col(c) if isinstance(c, str) else c).cast("double") for c in components]
    rows = df.select(*[c.alias(f"x{i}") for i, c in enumerate(cols)]).dropna()
    aggs = [F.count(F.lit(1)).alias("cnt")]
    for i in range(len(cols)):
        aggs += [F.avg(f"x{i}").alias(f"m{i}"), F.var_samp(f"x{i}").alias(f"v{i}"),
                 F.count_if(F.col(f"x{i}") != 0).alias(f"z{i}")]
    summary = rows.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("d"), F.col(f"m{i}").alias("mean"),
                 F.when(F.col("cnt") == 1, F.lit(0.0)).otherwise(F.col(f"v{i}")).alias("variance"),
                 F.col(f"z{i}").cast("long").alias("nnz"))
        for i in range(len(cols))]))
    return summary.where(F.col("cnt") > 0).select(stacked.alias("s")).select("s.*")


def grouped_quantiles(df: DataFrame, group_col: str, value_col: str,
                      qs: tuple[float, ...] = (0.5, 0.9, 0.99), rank_error: float = 0.01) -> DataFrame:
    """``group, q, value``: approximate quantiles per group with a bounded rank error.

    ``percentile_approx`` keeps a mergeable sketch per group whose size
    depends on the accuracy, not the data, so a hot group stays bounded.
    The accuracy is set ten times tighter than ``rank_error``.
    """
    accuracy = max(int(10 / rank_error), 1)
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    per = df.groupBy(group_col).agg(F.percentile_approx(value_col, qarr, accuracy).alias("vals"))
    z = F.arrays_zip(qarr.alias("q"), F.col("vals").alias("value"))
    return per.select(group_col, F.explode(z).alias("z")).select(group_col, "z.q", "z.value")
