"""Products that the same buyers buy."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvina.session import scratch_path


def bought_together(purchases: DataFrame, least_buyers: int = 10, least_share: float = 0.02,
                    least_confidence: float = 0.5) -> DataFrame:
    """``bought, also, buyers, confidence, lift`` from purchases (``buyer, product``).

    A set of products is frequent if ``least_buyers`` and ``least_share`` of
    all buyers bought all of it.  For each frequent set and each product ``also``
    in it, ``confidence`` is the share of those who bought the others that
    bought it too, and ``lift`` compares that with its share of all buyers.

    Rare products go before baskets are formed: what is left of a basket is bounded
    by the number of frequent products, however much one buyer bought.
    """
    spark = purchases.sparkSession
    path = scratch_path(spark, "bought")
    purchases.select("buyer", "product").distinct().write.parquet(path)
    pairs = spark.read.schema(purchases.select("buyer", "product").schema).parquet(path)
    all_buyers = pairs.select("buyer").distinct().count()
    # The small step back keeps a share such as 0.02 * 50 from being rounded up past a whole number.
    need = max(least_buyers, math.ceil(all_buyers * least_share - 1e-9))
    frequent = pairs.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= need).select("product")
    baskets = pairs.join(frequent, "product").groupBy("buyer").agg(F.collect_set("product").alias("items"))
    count = baskets.count()
    # The least support is a share of the baskets; half a basket less rounds up to ``need``.
    support = min(1.0, (need - 0.5) / max(count, 1))
    sets_path = scratch_path(spark, "frequent-sets")
    FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets.where(F.col("freq") >= need) \
        .select(F.array_sort("items").alias("items"), F.col("freq").alias("n")).write.parquet(sets_path)
    sets = spark.read.schema("items array<string>, n bigint").parquet(sets_path)
    rules = sets.where(F.size("items") > 1).withColumn("also", F.explode("items")) \
        .select(F.array_remove("items", F.col("also")).alias("bought"), "also", F.col("n").alias("buyers"))
    others = sets.select(F.col("items").alias("bought"), F.col("n").alias("had"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("also"), F.col("n").alias("alone"))
    confidence = F.col("buyers") / F.col("had")
    return rules.join(others, "bought").join(single, "also").where(F.col("buyers") >= least_confidence * F.col("had")) \
        .select("bought", "also", "buyers", confidence.alias("confidence"),
                (confidence / (F.col("alone") / F.lit(all_buyers))).alias("lift"))
