"""Connected components of a link graph as a few joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.stored import stored


def _nearest_to_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node among them and itself.

    With ``larger_only`` only neighbours above the node move, otherwise only
    the node itself and those below it. Links stay (larger, smaller) pairs.
    The minimum is aggregated first and joined back, so a node with very many
    neighbours is never gathered in one place.
    """
    if larger_only:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a")
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(moved.select("a", "m"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: rows ``id``, ``component`` (the smallest id in it).

    ``links`` has two columns of ids; direction and repeats do not matter, links
    of a node to itself and null ids are left out. Alternates the two steps of
    star contraction until each node links straight to its component's minimum,
    which takes a number of rounds that grows with the logarithm of the size.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, seen = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = stored(_nearest_to_minimum(_nearest_to_minimum(links, True), False), "links")
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
