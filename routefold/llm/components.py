"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefold.session import materialize


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps: every node's links move to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    large = (both.join(least, "a").filter("b > a")
             .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).filter("a != b").distinct())
    # now every link leads from a node to a smaller one
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    down = large.join(least, "a")
    return (down.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """node, component for every node of ``links`` (a, b): the component is its smallest node.

    Each round is written to the checkpoint folder, so lineage stays short; the number of rounds grows
    with the logarithm of the longest chain of links. Nodes may be of any type that can be ordered.
    """
    state = None
    links = materialize(links.select("a", "b").filter("a != b"), "links")
    while True:
        links = materialize(_toward_smallest(links), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
