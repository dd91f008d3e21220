"""Connected components of links between documents, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every linked node.

    ``links`` has two columns of one type that name linked nodes. Each pass
    hangs every node's larger neighbours, then its smaller ones, on the
    smallest neighbour; the links become stars after few passes, however long
    the chains. Links stay distributed and each pass is written to the shared
    folder, so a lost executor costs one pass at most.
    """
    a, b = links.columns
    edges = staged(_directed(links.select(F.col(a).alias("u"), F.col(b).alias("v"))), "links")
    state = None
    while True:
        # Large star: neighbours above a node hang on the smallest of the node and its neighbours.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _directed(_hang(both, larger=True))
        # Small star: what lies below a node, and the node, hang on the smallest of them.
        edges = staged(_directed(_hang(edges, larger=False)), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        state = now


def _directed(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), F.least("u", "m").alias("m"))
    joined = edges.join(least, F.col("u") == F.col("n"))
    if larger:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    hung = joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.union(least.select(F.col("n").alias("u"), F.col("m").alias("v")))
