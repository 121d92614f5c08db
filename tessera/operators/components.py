"""Connected components of an undirected graph by repeated local contraction.

In every round each vertex moves to whichever of itself and its neighbours has the least
hash, and the edges between the vertices that are left make the next, smaller graph. A
chain loses about half of its vertices per round, so the number of rounds grows with the
logarithm of the graph, and all rounds together handle a few times its edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import fresh_dir, write_parquet_replacing


def _stored(table: DataFrame) -> DataFrame:
    """A written copy. A checkpoint would hand on what is known of its columns, which grows every round."""
    return write_parquet_replacing(table, fresh_dir(table.sparkSession, "components"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns a and b); equal roots mean connected.

    Directions, repeated links and self-loops don't matter. A node that occurs in self-loops
    alone gets no row.
    """
    edges = _stored(
        links.where("a != b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        .select("col.*").distinct()
    )
    moves = []
    while not edges.isEmpty():
        # Hashes change every other round: a star is gone after two rounds with the same ones.
        seed = F.lit(len(moves) // 2)

        def ranked(node: str, seed: Column = seed) -> Column:
            return F.struct(F.xxhash64(node, seed).alias("hash"), F.col(node).alias("node"))

        nearest = edges.groupBy("a").agg(F.min(ranked("b")).alias("least"))
        step = _stored(nearest.select("a", F.least("least", ranked("a"))["node"].alias("to")))
        moves.append(step)
        onto = step.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        edges = _stored(
            edges.join(step, "a").join(onto, "b").where("to != b_to")
            .select(F.col("to").alias("a"), F.col("b_to").alias("b")).distinct()
        )
    if not moves:
        return links.where("a != b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    # From the last round back to the first, each vertex takes the root of where it moved. Storing
    # each round keeps the plan short: planning time grows fast with the number of joins.
    roots = moves[-1].select(F.col("a").alias("node"), F.col("to").alias("root"))
    for step in reversed(moves[:-1]):
        later = roots.select(F.col("node").alias("to"), "root")
        moved = step.join(later, "to", "left")
        roots = _stored(moved.select(F.col("a").alias("node"), F.coalesce("root", "to").alias("root")))
    return roots
