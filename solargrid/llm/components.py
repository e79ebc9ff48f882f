"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solargrid.llm.tables import stage


def _to_smallest(directed: DataFrame, keep_own: bool) -> DataFrame:
    """Links every neighbour ``v`` of ``u`` to the smallest node around ``u``."""
    smallest = directed.groupBy("u").agg(F.min("v").alias("m"))
    smallest = smallest.withColumn("m", F.least("u", "m"))
    linked = directed.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if keep_own:
        linked = linked.union(smallest.select("u", F.col("m").alias("v")))
    return linked.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per node of ``links(u, v)``; the component is its smallest node.

    Each round links the larger neighbours of every node, then its smaller ones, to the smallest node
    seen, until every node hangs on its component's smallest one. Links are spread by node and
    aggregated before each shuffle; every round is stored, so a lost executor repeats one round at
    most. Self links are ignored; without links the result is empty.
    """
    links = stage(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (
            both.where("v > u").join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u <> v").distinct()
        )
        links = stage(_to_smallest(large, keep_own=True), "links")
        now = links.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = now
