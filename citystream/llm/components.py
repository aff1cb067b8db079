"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.session import materialize


def _star(links: DataFrame) -> DataFrame:
    """Hang every node ``b`` of a node ``a``, and ``a`` itself, on the smallest node around ``a``."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: larger neighbours of a node move
    to its smallest neighbour, then smaller ones do.  The number of rounds grows
    with the logarithm of the longest chain.  Each round is one aggregate and one
    join, so a node with very many links is split like any skewed key, and is
    written to the checkpoint folder.  Self-links and repeated links are harmless.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _star(large.distinct())
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        links = materialize(small.filter("a > b").distinct())
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
