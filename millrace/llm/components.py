"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import checkpoint_root


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b: long), root the smallest node reachable.

    Links in either direction, repeated links and links of a node to itself
    are fine; a node that is linked only to itself gets no row, links with a
    null end are ignored. Every pass hangs each node under the smallest
    neighbour it has seen, so the number of passes grows with the logarithm
    of the longest chain. Smallest neighbours are grouped minima (combined
    before the shuffle), never collected lists, so a node may have any number
    of links.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a != b")
             .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
             .distinct().checkpoint())
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.select(F.col("child").alias("node"), F.col("parent").alias("other")).unionByName(
            edges.select(F.col("parent").alias("node"), F.col("child").alias("other")))
        low = both.groupBy("node").agg(F.min("other").alias("low"))
        hung = (both.where("other > node").join(low, "node")
                .select(F.col("other").alias("child"), F.least("low", "node").alias("parent")).distinct())
        low = hung.groupBy("child").agg(F.min("parent").alias("low"))
        moved = (hung.join(low, "child").where("parent != low")
                 .select(F.col("parent").alias("child"), F.col("low").alias("parent")))
        edges = moved.unionByName(low.select("child", F.col("low").alias("parent"))).distinct().checkpoint()
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("root")).distinct()
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("root")).unionByName(roots)
