"""Rating events in a warehouse table that is laid out by item.

The table is bucketed by item, so counting by item and joining on it move no
ratings.  An item with more than a thousandth of all events is spread over
several parts of about that size, each in a bucket of its own; there are at
most a thousand such items.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.operators.ratings import rating_events

#: Parts of this share of all events, at most, are kept together.
PART_SHARE = 1 / 1000
LAYOUT = ["item_id", "part"]


def store_by_item(ratings: DataFrame, name: str, buckets: int = 64, location: str | None = None) -> DataFrame:
    """Store all rating events under the name ``name`` and return them from there, with their ``part``.

    Each run writes a table of its own, at ``location`` if given, and then
    points the view ``name`` to it, so that a repeated run replaces the rows.
    """
    spark, events = ratings.sparkSession, rating_events(ratings)
    counts = events.groupBy("item_id").agg(F.count("*").alias("n"))
    total = events.count()
    parts = counts.where(F.col("n") > total * PART_SHARE) \
        .select("item_id", F.ceil(F.col("n") / (total * PART_SHARE)).alias("parts"))
    part = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("user_id", "rated_at", "rating"), "parts"))
    placed = events.join(F.broadcast(parts), "item_id", "left").withColumn("part", part.cast("int")).drop("parts")
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    writer = placed.repartition(buckets, *LAYOUT).write.bucketBy(buckets, *LAYOUT).sortBy(*LAYOUT)
    (writer.option("path", location) if location else writer).saveAsTable(table)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    return spark.table(name)


def with_item_means(stored: DataFrame) -> DataFrame:
    """Every stored event with ``item_ratings`` and ``item_mean``, the number and mean of its item's events.

    Only the sums of the parts are moved, never the events.
    """
    parts = stored.groupBy(*LAYOUT).agg(F.count("*").alias("n"), F.sum("rating").alias("sum"))
    means = parts.groupBy("item_id").agg(F.sum("n").alias("item_ratings"), (F.sum("sum") / F.sum("n")).alias("item_mean"),
                                         F.collect_list("part").alias("parts"))
    return stored.join(means.withColumn("part", F.explode("parts")).drop("parts").hint("merge"), LAYOUT).drop("part")
