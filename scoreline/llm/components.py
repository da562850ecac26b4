"""Connected components of a graph given as links between whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, component.

    ``links`` has the columns a and b, in any order and repetition. Each step
    points every node's larger neighbours at its smallest one, then its smaller
    ones (large-star and small-star), until the links are stars around the
    smallest nodes. Minima are partial aggregates and links are joined, never
    gathered by node, so a node with very many links is no hot spot. A
    written table cuts the lineage after each step.
    """

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def point(table: DataFrame, both_ways: bool) -> DataFrame:
        # a is the node that looks around, b its neighbour.
        seen = table.select("a", "b")
        if both_ways:
            seen = seen.unionByName(table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = seen.groupBy("a").agg(F.min("b").alias("least"))
        pairs = seen.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))
        if both_ways:
            new = pairs.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            new = pairs.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(pairs.select("a", F.col("least").alias("b")))
        return new.where("a != b").distinct()

    table = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before, now = None, state(table)
    while now != before:
        table = materialize(point(point(table, True), False))
        before, now = now, state(table)
    return table.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(table.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
