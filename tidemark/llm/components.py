"""Connected components of a link table, found by repeated star contraction on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def _stars(edges: DataFrame) -> DataFrame:
    """One contraction of ``(low, high)`` edges; keeps every component connected."""
    both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
    around = both.groupBy("low").agg(F.min("high").alias("least"))
    # Every larger neighbour of a node moves to the node's smallest neighbour (or the node itself).
    large = (
        both.join(around, "low")
        .where("high > low")
        .select(F.least("low", "least").alias("low"), "high")
        .distinct()
    )
    # Every smaller neighbour of a node, and the node, move to the smallest of them.
    below = large.groupBy("high").agg(F.min("low").alias("least"))
    return (
        large.join(below, "high")
        .select(F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        .where("low < high")
        .distinct()
    )


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node of a link; ``root`` is the smallest node it can reach.

    Each pass reads and writes one row per remaining edge; the number of
    passes grows with the logarithm of the longest chain.  Links with a null
    end and links of a node to itself join nothing; an empty table gives an
    empty result.
    """
    edges = stored(
        links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "components",
    )
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark, edges = now, stored(_stars(edges), "components")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    )
