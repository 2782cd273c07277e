"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvina.llm.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (its first two columns, comparable ids) to its component.

    Returns ``(node, component)``, where the component is the smallest node
    reachable.  Rows with a null end and loops link nothing; nodes without
    links do not appear.

    Every edge points from the larger node to the smaller.  Each round links a
    node and all its neighbours to its smallest neighbour and skips one hop
    towards the root, so that paths shrink until only stars are left.  The
    smallest neighbours are partial aggregates, so a node with very many
    links is never gathered in one task.
    """
    a, b = edges.columns[:2]
    links = edges.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")) \
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("src") != F.col("dst"))).distinct()
    links, before = materialize(links, "links"), None
    while (state := _digest(links)) != before:
        before = state
        roots = materialize(links.groupBy("src").agg(F.min("dst").alias("root")), "roots")
        stars = links.join(roots, "src").select(
            F.explode(F.array(F.struct("src", "root"), F.struct(F.col("dst").alias("src"), "root"))).alias("e")) \
            .select("e.src", F.col("e.root").alias("dst")).where("src != dst").distinct()
        above = roots.select(F.col("src").alias("dst"), F.col("root").alias("above"))
        links = materialize(stars.join(above, "dst", "left").select(
            "src", F.coalesce("above", "dst").alias("dst")).distinct(), "links")
    members = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return members.union(links.select("dst", "dst").distinct())


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free hash sum: equal exactly when a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
