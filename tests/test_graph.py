import numpy as np
import pytest

from tessera.operators import graph as g
from tessera.plans import graph
from tests.oracle import assert_same, duck

CASES = [
    (graph.adjacency_to_edges, graph.ADJACENCY_TO_EDGES_SQL),
    (graph.rank_contributions, graph.RANK_CONTRIBUTIONS_SQL),
    (graph.rank_update, graph.RANK_UPDATE_SQL),
    (graph.pagerank, graph.PAGERANK_SQL),
    (graph.pagerank_trace, graph.PAGERANK_TRACE_SQL),
    (graph.union_all_messages, graph.UNION_ALL_MESSAGES_SQL),
    (graph.pagerank_region_totals, graph.PAGERANK_REGION_TOTALS_SQL),
    (graph.pagerank_top_vertices, graph.PAGERANK_TOP_VERTICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, digits=9)


def _tables(spark, vertices, adjacency):
    nodes = spark.createDataFrame([(v, None) for v in vertices], "node_id long, region string")
    adj = spark.createDataFrame(list(adjacency.items()), "node_id long, neighbors array<long>")
    return nodes, g.adjacency_to_edges(adj)


DEMO = {1: [3, 4], 2: [1, 3], 3: [2], 4: [1, 2]}
DEMO_TRACE = [
    [0.8875, 1.3125, 0.8875, 0.4625],
    [0.791875, 0.9884375, 0.9725, 0.4146875],
    [0.633828125, 1.0403671875, 0.7941328125, 0.374046875],
    [0.638625976562, 0.8714828125, 0.749033007813, 0.306876953125],
    [0.538302900391, 0.804600761719, 0.679296235352, 0.308916040039],
]


def test_demo_graph_rounds(spark):
    nodes, edges = _tables(spark, [1, 2, 3, 4], DEMO)
    for want, scores in zip(DEMO_TRACE, g.pagerank_rounds(nodes, edges, 5, 0.85)):
        got = dict(scores.collect())
        assert [got[v] for v in (1, 2, 3, 4)] == pytest.approx(want, abs=1e-9)


def test_edge_cases_after_one_round(spark):
    # Repeated edge, self-loop, dead end, isolated vertex, undeclared target and source.
    adjacency = {1: [2, 2, 3, 99], 2: [2], 77: [1], 5: [], 6: None, 7: [None, 1]}
    nodes, edges = _tables(spark, [1, 2, 3, 4, 7], adjacency)
    got = dict(g.pagerank(nodes, edges, rounds=1).collect())
    base = 0.15 / 5
    want = {1: base + 0.85 * 1.0, 2: base + 0.85 * (0.5 + 1.0), 3: base + 0.85 * 0.25, 4: base, 7: base}
    assert got == pytest.approx(want, abs=1e-12)
    degrees = {r.src: r.src_out_degree for r in edges.collect()}
    assert degrees == {1: 4, 2: 1, 77: 1, 7: 1}


def _exact_fixed_point(nodes, edges):
    ids = [r.node_id for r in nodes.collect()]
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for r in edges.collect():
        if r.src in pos and r.dst in pos:
            m[pos[r.dst], pos[r.src]] += 1.0 / r.src_out_degree
    s = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    return {v: s[pos[v]] for v in ids}


def test_fixed_point_within_relative_error(spark, sf):
    nodes = spark.read.parquet(f"{sf}/graph_nodes.parquet")
    edges = g.adjacency_to_edges(spark.read.parquet(f"{sf}/graph_adjacency.parquet"))
    want = _exact_fixed_point(nodes, edges)
    got = {r.node_id: (r.score, r.rounds) for r in graph.pagerank_fixed_point(spark, sf).collect()}
    assert set(got) == set(want)
    worst = max(abs(got[v][0] - want[v]) / want[v] for v in want)
    assert worst < 1e-6


def _bfs(nodes, edges, source):
    ids = {r.node_id for r in nodes.collect()}
    adj = {}
    for r in edges.collect():
        if r.src in ids and r.dst in ids:
            adj.setdefault(r.src, set()).add(r.dst)
    hops, frontier, h = {source: 0}, [source], 0
    while frontier:
        h += 1
        nxt = []
        for u in frontier:
            for v in adj.get(u, ()):
                if v not in hops:
                    hops[v] = h
                    nxt.append(v)
        frontier = nxt
    return hops


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_route_hops_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    nodes = spark.read.parquet(f"{data_dir}/graph_nodes.parquet")
    edges = g.adjacency_to_edges(spark.read.parquet(f"{data_dir}/graph_adjacency.parquet"))
    counts = {}
    ids = {r.node_id for r in nodes.collect()}
    for r in edges.collect():
        if r.src in ids and r.dst in ids:
            counts[r.dst] = counts.get(r.dst, 0) + 1
    source = min(ids, key=lambda v: (-counts.get(v, 0), v))
    got = dict(graph.route_hops(spark, data_dir).collect())
    assert got == _bfs(nodes, edges, source)
    got = dict(graph.route_hops(spark, data_dir, source=min(ids)).collect())
    assert got == _bfs(nodes, edges, min(ids))
    inside = g.declared_edges(edges, nodes)
    start = nodes.where(nodes.node_id == min(ids)).select("node_id")
    bucketed = dict(g.hops_from(start, inside, max_broadcast_bytes=0).collect())
    assert bucketed == _bfs(nodes, edges, min(ids))


def test_bucketed_links_give_the_same_scores(spark, sf):
    nodes = spark.read.parquet(f"{sf}/graph_nodes.parquet")
    edges = g.adjacency_to_edges(spark.read.parquet(f"{sf}/graph_adjacency.parquet"))
    small = dict(g.pagerank(nodes, edges, rounds=5).collect())
    rounds = g.pagerank_rounds(nodes, edges, 5, 0.85, checkpoint_every=2, max_broadcast_bytes=0)
    first = next(rounds)
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "ShuffledHashJoin" in plan
    big = None
    for big in rounds:
        pass
    big = dict(big.collect())
    assert big.keys() == small.keys()
    assert all(abs(big[v] - small[v]) <= 1e-12 * max(1.0, small[v]) for v in small)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("tessera_links_")]
    fixed_small, r1 = g.pagerank_to_fixed_point(nodes, edges)
    fixed_big, r2 = g.pagerank_to_fixed_point(nodes, edges, max_broadcast_bytes=0)
    a, b = dict(fixed_small.collect()), dict(fixed_big.collect())
    assert r1 == r2 and all(abs(a[v] - b[v]) <= 1e-12 * a[v] for v in a)


def test_hops_along_a_chain_keep_the_plan_short(spark):
    length = 2 * g.HOPS_PER_MERGE + 3
    links = spark.createDataFrame([(i, i + 1) for i in range(length)], "src long, dst long")
    start = spark.createDataFrame([(0,)], "node_id long")
    reached = g.hops_from(start, links)
    assert dict(reached.collect()) == {i: i for i in range(length + 1)}
    plan = reached._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") <= g.HOPS_PER_MERGE + 1


def test_fixed_point_of_a_slowly_mixing_graph(spark):
    # A ring passes each score on for many rounds; one vertex leaks half of its own.
    nodes, edges = _tables(spark, range(12), {i: [(i + 1) % 12] for i in range(11)} | {11: [0, 99]})
    want = _exact_fixed_point(nodes, edges)
    got = dict(g.pagerank_to_fixed_point(nodes, edges)[0].collect())
    assert got == pytest.approx(want, rel=1e-6)
