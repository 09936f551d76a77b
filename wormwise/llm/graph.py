"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wormwise.storage import materialize


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component, as rows ``node``, ``root``.

    ``links`` has two columns of comparable, non-null nodes. Alternating star
    operations (Kiveris et al., 2014) move every node next to the smallest
    node it can see; the number of rounds grows with the logarithm of the
    longest path, and every round is a grouped minimum and a join.
    """
    a, b = links.columns
    edges = materialize(links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
                        .where("low < high").distinct())
    before = None
    while (now := _summary(edges)) != before:
        before = now
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("near")).select("node", F.least("node", "near").alias("near"))
        large = (both.where("other > node").join(nearest, "node").select(F.col("near").alias("low"), F.col("other").alias("high"))
                 .where("low < high").distinct())
        smallest = large.groupBy("high").agg(F.min("low").alias("near"))
        small = large.join(smallest, "high").select(F.explode(F.array(
            F.struct(F.col("near").alias("low"), F.col("low").alias("high")),
            F.struct(F.col("near").alias("low"), F.col("high").alias("high")))).alias("edge"))
        edges = materialize(small.select("edge.*").where("low < high").distinct())
    roots = edges.groupBy("high").agg(F.min("low").alias("root")).select(F.col("high").alias("node"), "root")
    return roots.union(edges.select("low", "low").distinct())
