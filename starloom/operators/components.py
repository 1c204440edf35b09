"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every
    node of ``edges`` (columns u and v).

    Each step hangs neighbours on the smallest node around them, first those above a
    node, then those below, until nothing moves. The number of edges never grows, and
    the number of steps follows the logarithm of the largest component.
    """
    links = written(edges.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .distinct(), "edges")
    seen = None
    while True:
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _least(both)
        above = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))
        links = written(above.distinct(), "edges")
        least = _least(links)
        below = links.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).where(F.col("u") != F.col("v"))
        links = written(below.unionByName(least.withColumnRenamed("least", "v")).distinct(), "edges")


def _least(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself. Written, so that a join with a node of
    very many edges can be split."""
    return written(edges.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("least")), "least")
