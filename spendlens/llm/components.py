"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node:
    the larger neighbours, or the smaller ones and the node itself."""
    if larger_only:
        sides = _both_ways(links)
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = sides.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("low"))
    near = sides.join(lowest, "a")
    if larger_only:
        moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where a component
    is named by its smallest node.

    Two steps alternate: hang larger neighbours, then smaller ones, on each
    node's smallest neighbour.  Every round shortens the paths to about half,
    until the links are stars.  Links stay distributed; only a count and a
    checksum of them reach the driver.  Each round is a stored table.
    """
    current = stored(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    before = None
    while True:
        state = tuple(current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        before = state
        current = stored(_to_smallest(_to_smallest(current, True), False), "links")
