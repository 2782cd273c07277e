"""Stored summaries of each artist's listeners, which can be added to, merged and intersected.

A summary is a theta sketch of bounded size.  Estimates are off by about one
part in 64; small sets are counted exactly.  Listeners that are added
again change nothing, so a load that is repeated after a failure does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def add_listeners(plays: DataFrame, location: str) -> None:
    """Add the listeners of play records (``user_id, artist_id``) to the summaries at ``location``."""
    plays.groupBy("artist_id").agg(F.theta_sketch_agg("user_id").alias("listeners")) \
        .write.mode("append").parquet(location)


def listener_summaries(spark: SparkSession, location: str) -> DataFrame:
    """``artist_id, listeners``: one summary for each artist, merged from all that was added."""
    return spark.read.schema("artist_id long, listeners binary").parquet(location) \
        .groupBy("artist_id").agg(F.theta_union_agg("listeners").alias("listeners"))


def shared_listeners(spark: SparkSession, location: str, artist: int) -> DataFrame:
    """``artist_id, listeners, shared``: estimates for every other artist, and of what it shares with ``artist``.

    Without summaries of ``artist``, nothing is shared.
    """
    summaries = listener_summaries(spark, location)
    own = summaries.where(F.col("artist_id") == artist).first()
    shared = F.theta_sketch_estimate(F.theta_intersection("listeners", F.lit(bytes(own["listeners"])))) if own else F.lit(0)
    return summaries.where(F.col("artist_id") != artist).select(
        "artist_id", F.theta_sketch_estimate("listeners").alias("listeners"), shared.cast("long").alias("shared"))
