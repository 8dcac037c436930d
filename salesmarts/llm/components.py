"""Connected components of a graph of links, as repeated joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmarts.sources.catalog import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (a, b), root being its smallest reachable node.

    Alternates two steps until the links stop changing. First every node hands
    its larger neighbours to its smallest neighbour, then every node ties its
    smaller neighbours to the smallest of them. The links end as stars around
    the roots after a number of steps that grows with the logarithm of the
    longest path. No task holds a node's neighbours together; links of a node
    with NULL or of a node to itself are ignored.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before or after[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b"), F.col("b")).distinct()
            )
        before = after
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(small.union(smallest.select("a", "m")).distinct())
