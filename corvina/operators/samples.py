"""Fair samples of each group's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(rows: DataFrame, group_col: str, k: int = 100, seed: int = 42) -> DataFrame:
    """``k`` rows of each group, or all if it has fewer, drawn without replacement.

    A row's place in the draw is a hash of its values, the seed and its number
    among equal rows, so the sample does not depend on how the table is
    ordered or split.  Every task keeps ``k`` rows of a group before the rows
    are brought together, which bounds the memory for a group of any size.
    """
    columns = [F.col(c) for c in rows.columns]
    counted = rows.groupBy(*columns).agg(F.count("*").alias("__copies"))
    each = counted.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "__copies")).alias("__copy"))
    draw = F.xxhash64(F.lit(seed), *columns, F.col("__copy"))
    order = Window.partitionBy(group_col).orderBy(draw, *columns, "__copy")
    return each.withColumn("__place", F.row_number().over(order)).where(F.col("__place") <= k).select(*columns)
