"""Connected components of a link table, by repeatedly hanging nodes below smaller ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.session import TableStore


def connected_components(links: DataFrame, store: TableStore) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round runs two steps. The first links a node's larger neighbours to its smallest
    neighbour, the second does so for its smaller neighbours, so chains shorten by about half a round
    and a hub never gathers its neighbours in one place. It ends when every node hangs directly below
    its smallest one. Every round is a table in the shared folder, so a lost executor costs at most
    one round.
    """
    def lowest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    pairs = store.write("links", links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        small = large.join(lowest(large), "u")
        pairs = store.write("links", small.select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        # Stars only: no node has two parents, or a parent and a child.
        ends = pairs.select(F.explode(F.array(
            F.struct(F.col("u").alias("node"), F.lit(1).alias("up")),
            F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))).alias("e")).select("e.*")
        above = ends.groupBy("node").agg(F.sum("up").alias("parents"), F.min("up").alias("lowest"))
        if above.where("parents > 1 or (parents = 1 and lowest = 0)").limit(1).count() == 0:
            break
    roots = pairs.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
