"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b, long); root is the smallest member.

    Alternates large-star and small-star steps: every node hangs its larger, then its
    smaller neighbours onto the smallest one, until only stars are left. That takes a
    number of steps logarithmic in the graph's size. Each step's edges and each
    node's smallest neighbour are stored, which keeps plans short and lets joins split the
    rows of a node with very many edges.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return stored(pairs.groupBy("a").agg(F.min("b").alias("root")), "components")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    pairs = stored(
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    before = None
    while (now := state(pairs)) != before:
        before = now
        both = pairs.union(pairs.select("b", "a"))
        large = (
            both.join(least(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "root").alias("b")).distinct()
        )
        large = stored(large, "components")
        roots = least(large)
        small = large.join(roots, "a").where("b != root").select(F.col("b").alias("a"), "root")
        pairs = stored(small.union(roots).toDF("a", "b").distinct(), "components")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select("b", "b").distinct()
    )
