"""Connected components of a graph given as links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.tables import stored


def _digest(links: DataFrame) -> tuple:
    """Tells one set of links from another: their number and two sums over them."""
    mixed = [F.sum(F.pmod(F.xxhash64("node", "root", F.lit(salt)), F.lit(1 << 40))) for salt in (1, 2)]
    return tuple(links.agg(F.count("*"), *mixed).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node: the smallest node of its component.

    ``links`` has columns ``a, b`` in any order and any number of times. Large-star steps tie
    each node's larger neighbours to its smallest one, small-star steps tie the smaller ones.
    They keep components whole and end with one link from each node to its root, after a
    number of steps that grows with the logarithm of the component's size. Each step is
    written to the shared folder.
    """
    oriented = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    current = stored(oriented, "links")
    seen = _digest(current)
    while seen[0]:
        both = current.union(current.select(F.col("root"), F.col("node")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = current.withColumnRenamed("node", "larger").join(least.withColumnRenamed("node", "root"), "root")
        large = large.select(F.col("larger").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        small = small.select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("link"))
        current = stored(small.select("link.*").where("node <> root").distinct(), "links")
        now = _digest(current)
        if now == seen:
            break
        seen = now
    nodes = current.union(current.select("root", "root"))
    return nodes.distinct()
