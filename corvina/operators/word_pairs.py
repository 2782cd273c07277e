"""Word pairs that follow each other far more often than chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def adjacent_pairs(documents: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``a, b, n``: how often token ``b`` comes right after ``a`` within a document."""
    following = F.arrays_zip(F.slice(tokens_col, 1, F.greatest(F.size(tokens_col) - 1, F.lit(0))).alias("a"),
                             F.slice(tokens_col, 2, F.size(tokens_col)).alias("b"))
    return documents.select(F.explode(following).alias("p")).groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")) \
        .agg(F.count("*").alias("n"))


def associated_pairs(pairs: DataFrame, least: int = 5, score: float = 10.83) -> DataFrame:
    """``a, b, n, score``: pairs seen ``least`` times or more, and more often than their words' counts suggest.

    The score is the log-likelihood ratio of the table "first word is a or
    not" by "second word is b or not".  ``pairs`` is read three times.
    """
    first = pairs.groupBy("a").agg(F.sum("n").alias("f"))
    second = pairs.groupBy("b").agg(F.sum("n").alias("s"))
    total = F.lit(pairs.agg(F.sum("n")).first()[0]).cast("double")
    n, f, s = F.col("n"), F.col("f"), F.col("s")

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * total / (row.cast("double") * column))).otherwise(0.0)

    ratio = 2 * (cell(n, f, s) + cell(f - n, f, total - s) + cell(s - n, total - f, s)
                 + cell(total - f - s + n, total - f, total - s))
    return pairs.where(n >= least).join(first, "a").join(second, "b").where(n * total > f.cast("double") * s) \
        .select("a", "b", "n", ratio.alias("score")).where(F.col("score") >= score)
