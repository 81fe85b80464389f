"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.common import stored


def _mark(links: DataFrame) -> tuple:
    """Row count and order-free checksum of a link table."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node onto the least node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _among_smaller(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours onto the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    around = links.join(least, "u")
    return (around.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v"))).distinct())


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, least): the smallest ``least`` of all nodes that a node can reach.

    ``nodes`` holds (node long, least), ``links`` holds (a long, b long).  Both
    steps keep the components and flatten them; they repeat until each
    component is one star around its least node.  Chains shorten by more than
    half each time, so the number of repeats grows with the logarithm of a chain.
    """
    stars = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = _mark(stars)
    while before[0]:
        stars = stored(_among_smaller(_to_least_neighbour(stars)), "links")
        after = _mark(stars)
        if after == before:
            break
        before = after
    rooted = (nodes.join(stars, nodes["node"] == stars["u"], "left")
              .select("node", "least", F.coalesce("v", "node").alias("root")))
    roots = rooted.groupBy("root").agg(F.min("least").alias("root_least"))
    return rooted.join(roots, "root").select("node", F.col("root_least").alias("least"))
