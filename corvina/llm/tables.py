"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvina.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The written files cut the lineage: whatever reads the result survives
    the loss of any executor and repeats none of the work before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A key that only equal texts have: 128 bits of two hashes."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"))


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column ``name`` that tells all rows apart, the same on every reading.

    A row of a Parquet table is known by its file and its number there, however the files are
    split among tasks.  Other tables are written with numbered rows first.
    """
    try:
        return df.withColumn(name, F.concat_ws("-", F.xxhash64("_metadata.file_path"), "_metadata.row_index"))
    except AnalysisException:
        return materialize(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")
