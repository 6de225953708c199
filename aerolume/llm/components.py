"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolume.llm.storage import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of an edge; a component is named by its smallest node.

    Every round hangs each node's neighbours on the smallest of them, first the
    larger neighbours and then the smaller ones, which turns any component into
    a star within a number of rounds that grows with the logarithm of its size,
    not with its diameter.  A round is two grouped minima, each joined back, so
    a node with very many edges is never gathered in one place.  Edges with a
    NULL end and loops are ignored.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    links = stored(edges.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct())
    seen = _fingerprint(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        hung = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = hung.distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        moved = hung.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
