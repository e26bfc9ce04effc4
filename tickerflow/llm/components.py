"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.corpus import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    ``links`` has two columns of nodes.  Alternating large-star and small-star
    steps hang every node's neighbours on the smallest one, until each component
    is a star around its smallest node.  A step is a map-side minimum per node and
    one join, so a node with very many neighbours is split like any skewed key.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = checkpointed(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    before = None
    while True:
        # Large star: neighbours above a node go to its smallest neighbour.
        both = stars.select("node", "to").union(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        stars = _hang(both, both.filter("to > node"))
        # Small star: neighbours below a node, and the node itself, go to its smallest neighbour.
        stars = checkpointed(_hang(stars, stars.union(stars.select("node", F.col("node").alias("to")))))
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select("node", F.col("to").alias("component")).union(
                stars.select("to", "to").distinct())
        before = state


def _hang(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Each ``moved`` neighbour linked to the smallest neighbour of its node."""
    least = neighbours.groupBy("node").agg(F.min(F.least("node", "to")).alias("least"))
    return moved.join(least, "node").filter("to != least").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
