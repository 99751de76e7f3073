"""Connected components of an undirected graph given as pairs of ids.

Two steps alternate until nothing changes, each of them an aggregation and a
join on the node, so no node's neighbours are ever gathered in one place:

* *large star* links every neighbour above a node to the smallest id around it;
* *small star* does so for the neighbours below the node and the node itself.

The pairs shrink to one per node, pointing at the smallest id of its
component, in a number of rounds that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from follownet.sources.staging import staged


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.where("v > u").join(smallest, "u")
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    below = pairs.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return below.unionByName(smallest.withColumnRenamed("m", "v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` that is not its component's smallest.

    ``links`` has two columns of integer ids. Self-links, repeats and either
    order of a pair make no difference; pairs with a null are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    )
    pairs, before = staged(pairs.distinct(), "links"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        pairs, before = staged(_small_star(_large_star(pairs)), "links"), state
