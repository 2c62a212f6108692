"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertcast.llm.staging import staged


def _toward_smallest(links: DataFrame, larger_side: bool) -> DataFrame:
    """Re-link neighbours of each node to the smallest node among them and itself.

    ``larger_side`` moves the neighbours above the node, otherwise the node and
    its neighbours below it. Minima are aggregated before the shuffle, so a node
    with very many links costs one row per task.
    """
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    if not larger_side:
        both = both.where("v < u")
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    if larger_side:
        moved = both.where("v > u").join(lowest, "u").select(F.col("low").alias("a"), F.col("v").alias("b"))
    else:
        moved = both.join(lowest, "u").select(F.col("low").alias("a"), F.col("v").alias("b")).unionByName(
            lowest.select(F.col("low").alias("a"), F.col("u").alias("b"))
        )
    return moved.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it reaches.

    Nodes that are their own root are not returned. Links and
    every half round are written to the shared folder, which keeps the plans small; the number of rounds grows with the logarithm of the
    longest chain, and no component is gathered in one place.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links, state = staged(links, "links"), None
    while True:
        links = staged(_toward_smallest(links, True), "components")
        links = staged(_toward_smallest(links, False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        state = now
