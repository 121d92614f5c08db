"""Graph jobs as joins and aggregations: edge expansion, PageRank rounds, hop counts.

Vertices are rows ``(node_id)`` and edges rows ``(src, dst)``. Messages move
by shuffle and never reach the driver. The driver only runs the loop of
rounds. Rounds are planned lazily in short blocks, and each block's result is
checkpointed to the shared folder, so the plan does not grow with the rounds
and a lost executor costs at most one block. The link table is stored once
per job; a large one is bucketed by source so rounds read it in place.

Hub vertices that receive a large share of all edges are handled by partial
aggregation: messages to a hub are summed on the map side before the shuffle,
so the hub's task receives one partial sum per upstream task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import DEFAULT_BROADCAST_BYTES, fits_broadcast
from tessera.operators.vertex_blocks import (
    block_round, even_scores, extrapolate, pack_links, place_vertices, unpack_scores,
)
from tessera.sources.storage import fresh_dir, materialize

#: Checkpoints that a search for the fixed point extrapolates from.
REMEMBERED_CHECKS = 3
#: Hops of a breadth-first search whose new vertices are stored apart before they are merged.
HOPS_PER_MERGE = 10


def adjacency_to_edges(
    adjacency: DataFrame, node_col: str = "node_id", list_col: str = "neighbors"
) -> DataFrame:
    """One ``(src, dst, src_out_degree)`` row per non-null entry of every neighbour list.

    Repeated entries repeat, self-loops stay, null and empty lists give nothing.
    The out-degree counts every non-null entry, including entries naming
    vertices that are not declared.
    """
    entries = F.filter(F.col(list_col), lambda x: x.isNotNull())
    # The degree is taken once per list, before the explode: taken after it,
    # it would be recomputed for every entry of a long list.
    lists = adjacency.select(F.col(node_col).alias("src"), entries.alias("_entries")).select(
        "src", "_entries", F.size("_entries").cast("long").alias("src_out_degree")
    )
    return lists.select("src", F.explode("_entries").alias("dst"), "src_out_degree")


def declared_sources(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose source is a declared vertex (a left-semi join)."""
    return edges.join(vertices.select(F.col("node_id").alias("src")), "src", "left_semi")


def rank_contributions(edges: DataFrame, vertices: DataFrame, start: float = 1.0) -> DataFrame:
    """First-round messages: ``start / out_degree`` along every edge of a declared source."""
    return declared_sources(edges, vertices).select(
        "src", "dst", (F.lit(float(start)) / F.col("src_out_degree")).alias("share")
    )


def rank_links(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges between declared vertices, repeats combined into one weighted link.

    ``weight`` is (number of repeats) / out-degree of the source. Shares sent to
    undeclared targets are lost, so those edges are dropped here, after the
    out-degree has counted them.
    """
    return declared_edges(edges, vertices).groupBy("src", "dst").agg(
        (F.count(F.lit(1)) / F.max("src_out_degree")).alias("weight")
    )


class StoredLinks:
    """The link table stored once for every round of an iterative job.

    A table within the broadcast limit is checkpointed, and Spark may broadcast
    it to every round's join. A larger table is written once as a table bucketed
    by ``key`` (an external table in the shared folder). Each round then joins it
    with a shuffled hash join built on the scores: the links are read in place,
    neither shuffled nor sorted, and only the scores move. The scores come out of
    the previous round's aggregation already partitioned to match the buckets.
    ``close()`` drops the catalog entry; the stored files stay with the other
    checkpoints.
    """

    def __init__(
        self, links: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, key: str = "src"
    ):
        spark = links.sparkSession
        stored = materialize(links)
        self.table_name: str | None = None
        self.bucketed = not fits_broadcast(stored, max_broadcast_bytes)
        if self.bucketed:
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            self.table_name = f"tessera_links_{uuid.uuid4().hex}"
            (
                stored.write.bucketBy(buckets, key)
                .option("path", fresh_dir(spark, "rank_links"))
                .saveAsTable(self.table_name)
            )
            stored = spark.table(self.table_name)
        self.df = stored
        self._spark = spark

    def close(self) -> None:
        if self.table_name:
            self._spark.sql(f"DROP TABLE IF EXISTS {self.table_name}")
            self.table_name = None


def rank_round(
    scores: DataFrame,
    links: DataFrame,
    vertices: DataFrame,
    damping: float,
    n: int | Column,
    hash_join_scores: bool = False,
) -> DataFrame:
    """One synchronous round: ``(1 - d) / N + d * (sum of incoming shares)``.

    Messages along the links and a zero message per declared vertex are summed
    in one partial-then-final aggregation, so a round is a single shuffle of
    partial sums and its output stays partitioned by vertex for the next
    round's join. ``scores`` is read once, or a chain of lazily planned rounds
    would double in size each round. With ``hash_join_scores`` the join builds a hash table on the scores and
    streams the links (for links bucketed by ``src``).
    """
    senders = scores.withColumnRenamed("node_id", "src")
    if hash_join_scores:
        senders = senders.hint("shuffle_hash")
    messages = links.join(senders, "src").select(
        F.col("dst").alias("node_id"), (F.col("score") * F.col("weight")).alias("_x")
    )
    own = vertices.select("node_id", F.lit(0.0).alias("_x"))
    summed = messages.unionByName(own).groupBy("node_id").agg(F.sum("_x").alias("_in"))
    base = F.lit(1.0 - damping) / (n if isinstance(n, Column) else F.lit(float(n)))
    return summed.select("node_id", (base + F.lit(damping) * F.col("_in")).alias("score"))


def pagerank_rounds(
    vertices: DataFrame,
    edges: DataFrame,
    rounds: int = 5,
    damping: float = 0.85,
    start: float = 1.0,
    checkpoint_every: int = 5,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> Iterator[DataFrame]:
    """Scores after each of ``rounds`` synchronous rounds.

    Scores start at ``start`` and are not normalised: a dead end's score leaves
    the graph. N is the number of declared vertices, computed inside the plan as
    a scalar subquery. The link table is stored once (see :class:`StoredLinks`).
    Rounds between checkpoints are planned lazily and run as one job; every
    ``checkpoint_every`` rounds (and after the last) the scores are checkpointed,
    which bounds both the plan and the recomputation after an executor loss.
    """
    vertices = vertices.select("node_id")
    n = vertices.select(F.count(F.lit(1)).cast("double")).scalar()
    links = StoredLinks(rank_links(edges, vertices), max_broadcast_bytes)
    try:
        scores = vertices.select("node_id", F.lit(float(start)).alias("score"))
        for done in range(1, rounds + 1):
            scores = rank_round(
                scores, links.df, vertices, damping, n, hash_join_scores=links.bucketed
            )
            if done % checkpoint_every == 0 or done == rounds:
                scores = materialize(scores)
            yield scores
    finally:
        links.close()


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    rounds: int = 5,
    damping: float = 0.85,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Scores after ``rounds`` synchronous rounds."""
    scores = None
    for scores in pagerank_rounds(
        vertices, edges, rounds, damping, max_broadcast_bytes=max_broadcast_bytes
    ):
        pass
    if scores is None:
        return vertices.select("node_id", F.lit(1.0).alias("score"))
    return scores


def pagerank_to_fixed_point(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    relative_error: float = 5e-7,
    rounds_per_check: int = 5,
    max_rounds: int = 100_000,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> tuple[DataFrame, int]:
    """The unique fixed point of the round, within ``relative_error`` per vertex.

    If a round moves every score by at most ``e * (1 - d) / N``, every score is
    within relative error ``e`` of the fixed point, whatever scores the round started
    from. So each ``rounds_per_check`` lazily planned rounds (one job, checkpointed)
    may start from any guess: the scores that ``extrapolate`` makes of the last
    checkpoints. Scores and links are packed in blocks of vertices (see
    :mod:`tessera.operators.vertex_blocks`). Returns the scores and the number of
    rounds used.
    """
    vertices = materialize(vertices.select("node_id"))
    n = vertices.count()
    if n == 0:
        return vertices.select("node_id", F.lit(0.0).alias("score")), 0
    places = materialize(place_vertices(vertices, n))
    links = StoredLinks(pack_links(rank_links(edges, vertices), places), max_broadcast_bytes, key="block")
    b = (1.0 - damping) / n
    scores = even_scores(places, b)
    checks: list[DataFrame] = []
    try:
        for done in range(rounds_per_check, max_rounds + 1, rounds_per_check):
            for _ in range(rounds_per_check):
                scores = block_round(scores, links.df, damping, b, links.bucketed)
            check = materialize(scores)
            if check.agg(F.max("moved")).first()[0] <= relative_error * b:
                return unpack_scores(check, places), done
            checks = [check, *checks[: REMEMBERED_CHECKS - 1]]
            scores = extrapolate(checks)
    finally:
        links.close()
    raise RuntimeError(f"no fixed point within {max_rounds} rounds")


def declared_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose source and target are both declared vertices, repeats kept."""
    declared = vertices.select(F.col("node_id").alias("dst"))
    return declared_sources(edges, vertices).join(declared, "dst", "left_semi")


def most_entered_vertex(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """The declared vertex with the most incoming entries (ties: smallest id), as one row.

    ``edges`` should hold declared edges with repeats; each entry counts.
    """
    incoming = edges.groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("_in"))
    return (
        vertices.select("node_id")
        .join(incoming, "node_id", "left")
        .orderBy(F.coalesce(F.col("_in"), F.lit(0)).desc(), F.col("node_id").asc())
        .limit(1)
        .select("node_id")
    )


def hops_from(
    source: DataFrame,
    links: DataFrame,
    max_rounds: int | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Fewest directed hops from the vertex in ``source`` to every reachable vertex.

    Breadth-first, one round per hop: the frontier joins the links, targets
    already reached are removed with an anti-join, and the round is
    checkpointed. The loop ends when a round reaches nothing new. The distinct
    links are stored once (see :class:`StoredLinks`); when they are stored
    bucketed, each hop builds its hash table on the frontier and reads the
    links in place.
    """
    stored = StoredLinks(links.select("src", "dst").distinct(), max_broadcast_bytes)
    try:
        frontier = materialize(source.select("node_id", F.lit(0).alias("hops")))
        reached = frontier
        hop = 0
        while max_rounds is None or hop < max_rounds:
            hop += 1
            senders = frontier.select(F.col("node_id").alias("src"))
            if stored.bucketed:
                senders = senders.hint("shuffle_hash")
            step = (
                stored.df.join(senders, "src")
                .select(F.col("dst").alias("node_id"))
                .distinct()
                .join(reached.select("node_id"), "node_id", "left_anti")
                .select("node_id", F.lit(hop).alias("hops"))
            )
            frontier = materialize(step)
            if frontier.isEmpty():
                break
            # Mostly a union of checkpointed frontiers. It is rewritten as one table every few
            # hops, so that the plan of a long chain stays short.
            reached = reached.unionByName(frontier)
            if hop % HOPS_PER_MERGE == 0:
                reached = materialize(reached.repartition("node_id"))
        return reached
    finally:
        stored.close()
