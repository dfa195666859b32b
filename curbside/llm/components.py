"""Connected components of a table of links, by alternating star contractions.

Every round rewrites the links so that they point to smaller nodes; the number of rounds grows
with the logarithm of the longest chain.  Links stay in tables: neither the driver nor a task
sees a component as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.materialize import stage


def _point_to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replace each node's links by links from its neighbours to the least of them.

    Both ways, a node gathers all neighbours and passes on the larger ones; else it gathers
    only the smaller ones and passes on them and itself.

    The least neighbours are written before the join: only a join of two plain shuffles can
    have a node with very many links split over several tasks.
    """
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    around = down.union(down.select(F.col("other"), F.col("node"))) if both_ways else down
    least = around.groupBy("node").agg(F.min("other").alias("least"))
    least = stage(least.withColumn("least", F.least("node", "least")), "least-neighbours")
    moved = around.join(least, "node")
    if both_ways:
        moved = moved.filter(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: the least node it is linked with,
    directly or through others.  Roots themselves are not listed."""
    current, before = stage(links.select("a", "b").filter("a <> b").distinct(), "links"), None
    while True:
        marks = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if marks == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = marks
        current = stage(_point_to_least(_point_to_least(current, True), False), "links")
