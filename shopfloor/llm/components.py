"""Connected components of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.plans.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links(a, b), where root is the smallest node it reaches.

    Alternates two steps until nothing changes: hand the smallest neighbour
    of a node to its larger neighbours, then to its smaller ones. The number
    of rounds grows with the logarithm of the longest path, and a node with
    very many neighbours costs a minimum and a join, never a list.
    """
    checkpoint_dir(links.sparkSession)
    tree = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
            .filter("node != root").distinct().checkpoint())
    before = None
    while (now := tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        both = tree.unionByName(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("least"))
        larger = (both.filter("root > node").join(smallest, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        tree = (larger.join(smallest, "node")
                .select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
                .filter("node != root").distinct().checkpoint())
    return tree.unionByName(tree.select(F.col("root").alias("node"), "root").distinct())
