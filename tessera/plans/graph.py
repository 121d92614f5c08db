"""PageRank and route jobs over ``graph_nodes`` and ``graph_adjacency``.

The PageRank variant: V is the set of declared vertices, N = |V|, d = 0.85.
Scores start at 1.0, and each synchronous round computes
``score'(v) = (1 - d) / N + d * sum(score(u) / out_degree(u))`` over edges
u -> v with u declared. It is not normalised. A dead end's score leaves the
graph, shares to undeclared targets are lost, and lists of undeclared sources
are ignored. Out-degrees count every non-null list entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.operators.components import connected_components
from tessera.operators.detours import detour_counts
from tessera.operators.ranking import top_k_dense
from tessera.sources.storage import materialize
from tessera.sources.tables import read_table

DAMPING = 0.85
ROUNDS = 5


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    nodes = read_table(spark, data_dir, "graph_nodes")
    edges = g.adjacency_to_edges(read_table(spark, data_dir, "graph_adjacency"))
    return nodes, edges


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge row per neighbour-list entry, with the source's out-degree."""
    return g.adjacency_to_edges(read_table(spark, data_dir, "graph_adjacency"))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared vertex with the least vertex and the size of its island.

    Two vertices are joined if either lists the other. An entry that isn't declared joins nothing.
    """
    nodes, edges = _graph(spark, data_dir)
    declared = nodes.select("node_id")
    links = (
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .join(declared.withColumnRenamed("node_id", "a"), "a", "left_semi")
        .join(declared.withColumnRenamed("node_id", "b"), "b", "left_semi")
    )
    found = materialize(connected_components(links))
    islands = found.groupBy("root").agg(F.min("node").alias("least"), F.count("*").alias("size"))
    placed = found.join(islands, "root").select(F.col("node").alias("node_id"), "least", "size")
    return declared.join(placed, "node_id", "left").select(
        "node_id", F.coalesce("least", "node_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("component_size"),
    )


def link_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link between two declared vertices with the number of its two-hop detours.

    A link without a detour leaves no short way round when it fails.
    """
    nodes, edges = _graph(spark, data_dir)
    return detour_counts(g.declared_edges(edges, nodes).where("src != dst").select("src", "dst"))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round messages from every declared vertex: 1.0 / out-degree per edge."""
    nodes, edges = _graph(spark, data_dir)
    return g.rank_contributions(edges, nodes)


def rank_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores after one synchronous round."""
    nodes, edges = _graph(spark, data_dir)
    return g.pagerank(nodes, edges, rounds=1, damping=DAMPING)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores after five synchronous rounds."""
    nodes, edges = _graph(spark, data_dir)
    return g.pagerank(nodes, edges, rounds=ROUNDS, damping=DAMPING)


def pagerank_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex's score after each round; iteration 0 is after the first round."""
    nodes, edges = _graph(spark, data_dir)
    trace = None
    # Every round is output, so every round is stored once and read by the next round and
    # by the trace, rather than recomputed inside the union.
    rounds = g.pagerank_rounds(nodes, edges, ROUNDS, DAMPING, checkpoint_every=1)
    for i, scores in enumerate(rounds):
        step = scores.select(F.lit(i).alias("iteration"), "node_id", "score")
        trace = step if trace is None else trace.unionByName(step)
    return trace


def union_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round messages of region-A sources followed by those of all other sources."""
    nodes, edges = _graph(spark, data_dir)
    msgs = g.rank_contributions(edges, nodes)
    regions = nodes.select(F.col("node_id").alias("src"), "region")
    tagged = msgs.join(regions, "src")
    part_a = tagged.where(F.col("region") == F.lit("A")).select("src", "dst", "share")
    part_b = tagged.where(~F.coalesce(F.col("region") == F.lit("A"), F.lit(False)))
    return part_a.unionAll(part_b.select("src", "dst", "share"))


def pagerank_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final score totals and vertex counts per graph region (null its own row)."""
    nodes, edges = _graph(spark, data_dir)
    scores = g.pagerank(nodes, edges, rounds=ROUNDS, damping=DAMPING)
    return (
        nodes.join(scores, "node_id")
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("vertex_count"), F.sum("score").alias("score_sum"))
    )


def twelve_digits(score):
    """A score rounded to 12 significant digits, so float noise does not split ties."""
    return F.format_string("%.11e", score).cast("double")


def pagerank_top_vertices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Vertices whose final score is among the ``k`` highest distinct scores."""
    nodes, edges = _graph(spark, data_dir)
    scores = g.pagerank(nodes, edges, rounds=ROUNDS, damping=DAMPING)
    top = top_k_dense(scores, twelve_digits(F.col("score")), k, rank_col="score_rank")
    return top.select("node_id", "score", F.col("score_rank").cast("int"))


def pagerank_fixed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same variant run to its fixed point (every score within 5e-7 relative)."""
    nodes, edges = _graph(spark, data_dir)
    scores, rounds = g.pagerank_to_fixed_point(nodes, edges, DAMPING)
    return scores.select("node_id", "score", F.lit(rounds).cast("int").alias("rounds"))


def route_hops(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """Fewest directed hops from ``source`` (default: the most-entered vertex) to each reachable vertex."""
    nodes, edges = _graph(spark, data_dir)
    inside = g.declared_edges(edges, nodes)
    if source is None:
        start = g.most_entered_vertex(inside, nodes)
    else:
        start = nodes.where(F.col("node_id") == F.lit(source)).select("node_id")
    return g.hops_from(start, inside).select("node_id", F.col("hops").cast("int"))


# Reference SQL (DuckDB) over the raw tables registered as views, used by tests.
_EDGES = """
edges AS (
  SELECT src, dst, deg FROM (
    SELECT node_id AS src, unnest(neighbors) AS dst,
           CAST(list_count(neighbors) AS BIGINT) AS deg
    FROM graph_adjacency
  ) WHERE dst IS NOT NULL
)"""

ADJACENCY_TO_EDGES_SQL = f"WITH {_EDGES} SELECT src, dst, deg AS src_out_degree FROM edges"

RANK_CONTRIBUTIONS_SQL = f"""
WITH {_EDGES}
SELECT src, dst, 1.0 / deg AS share FROM edges WHERE src IN (SELECT node_id FROM graph_nodes)
"""


def _pagerank_sql(rounds: int) -> str:
    parts = [
        _EDGES,
        "links AS (SELECT src, dst, deg FROM edges WHERE src IN (SELECT node_id FROM graph_nodes)"
        " AND dst IN (SELECT node_id FROM graph_nodes))",
        "s0 AS (SELECT node_id, CAST(1.0 AS DOUBLE) AS score FROM graph_nodes)",
    ]
    for r in range(1, rounds + 1):
        parts.append(
            f"s{r} AS (SELECT v.node_id, 0.15 / (SELECT count(*) FROM graph_nodes)"
            f" + 0.85 * coalesce(m.total, 0) AS score FROM graph_nodes v LEFT JOIN"
            f" (SELECT l.dst, sum(p.score / l.deg) AS total FROM links l"
            f" JOIN s{r - 1} p ON l.src = p.node_id GROUP BY l.dst) m ON v.node_id = m.dst)"
        )
    return "WITH " + ",\n".join(parts)


RANK_UPDATE_SQL = _pagerank_sql(1) + "\nSELECT node_id, score FROM s1"
PAGERANK_SQL = _pagerank_sql(ROUNDS) + f"\nSELECT node_id, score FROM s{ROUNDS}"
PAGERANK_TRACE_SQL = _pagerank_sql(ROUNDS) + "\n" + "\nUNION ALL\n".join(
    f"SELECT {r - 1} AS iteration, node_id, score FROM s{r}" for r in range(1, ROUNDS + 1)
)
PAGERANK_REGION_TOTALS_SQL = _pagerank_sql(ROUNDS) + f"""
SELECT n.region, count(*) AS vertex_count, sum(s.score) AS score_sum
FROM graph_nodes n JOIN s{ROUNDS} s USING (node_id) GROUP BY n.region
"""
PAGERANK_TOP_VERTICES_SQL = _pagerank_sql(ROUNDS) + f"""
SELECT node_id, score, score_rank FROM (
  SELECT node_id, score,
         CAST(dense_rank() OVER (ORDER BY CAST(printf('%.11e', score) AS DOUBLE) DESC) AS INTEGER)
           AS score_rank
  FROM s{ROUNDS}
) WHERE score_rank <= 10
"""
UNION_ALL_MESSAGES_SQL = RANK_CONTRIBUTIONS_SQL

LINK_DETOURS_SQL = f"""
WITH {_EDGES}, links AS (
  SELECT DISTINCT src, dst FROM edges
  WHERE src <> dst AND src IN (SELECT node_id FROM graph_nodes) AND dst IN (SELECT node_id FROM graph_nodes)
), found AS (
  SELECT l.src, l.dst, count(*) AS n
  FROM links l JOIN links a ON a.src = l.src JOIN links b ON b.src = a.dst AND b.dst = l.dst GROUP BY ALL
)
SELECT l.src, l.dst, coalesce(n, 0) AS detour_count FROM links l LEFT JOIN found USING (src, dst)
"""
