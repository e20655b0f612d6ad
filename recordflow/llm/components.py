"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.storage import stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with ``low``, the smallest node among itself and its neighbours ``b``."""
    return stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest-neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """(member, component) for every node of ``links`` (a, b); the component is its smallest node.

    Rounds of two steps as in Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): every node connects its larger neighbours,
    then its smaller ones, to the smallest node it knows. The rounds end when
    all members point at their smallest node. No node's neighbours are ever
    gathered in one place. Links to itself and repeated links are ignored.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("component"))
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct(), "links")
        small = large.join(_lowest(large), "a")
        small = small.select("a", F.col("low").alias("b")).union(small.select(F.col("b").alias("a"), "low"))
        edges = stored(small.where("a <> b").distinct(), "links")
