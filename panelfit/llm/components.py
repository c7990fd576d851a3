"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with its ``component``, the smallest node reachable.

    ``links`` has integer columns ``a`` and ``b``. Rounds of two steps draw
    every node towards the smallest one around it: its larger neighbours, then
    its smaller ones, are linked to the smallest neighbour instead. That turns
    long chains into stars in few rounds and never adds links. Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    stars = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(stars.select("b", "b")).distinct())
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars = materialize(inner.select("e.*").where("a <> b").distinct())
