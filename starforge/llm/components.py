"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.tables import stored


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Hangs the neighbours of every node on the smallest of them.

    ``larger``: links run both ways and only larger neighbours move; otherwise each node
    has its smaller neighbours only, and they and the node itself move.
    """
    if larger:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    joined = both.join(least, both["a"] == least["k"])
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    out = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        out = out.union(least.select(F.col("k").alias("a"), F.col("m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots: root is the component's smallest node.

    ``links`` has the columns a and b. Each round contracts the links towards the smallest
    nodes and writes them to the shared folder; the number of rounds grows with the logarithm
    of the longest chain. The table never holds more links than it started with.
    """

    def settled(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(down.where(F.col("a") != F.col("b")).distinct(), "components")
    state = settled(edges)
    while state[0]:
        edges = stored(_hang(_hang(edges, larger=True), larger=False), "components")
        last, state = state, settled(edges)
        if state == last:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
