"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_revenue.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root for every node of `links` (a, b), where root is
    the smallest node reachable; without links, no rows.

    Links are rewired towards the smallest neighbour, first on the larger and
    then on the smaller side of each node, until nothing changes. Both steps
    are an aggregate and a join, so no task holds all neighbours of a node, and
    the number of steps grows with the logarithm of the longest chain. Every
    step is written to the shared folder, which also cuts the lineage.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    links, state = stored(links.distinct(), "component-links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        state = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))))
        links = stored(small.select("col.u", F.col("col.m").alias("v")).where("u != v").distinct(), "component-links")
