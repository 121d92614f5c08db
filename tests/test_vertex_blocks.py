import numpy as np
import pytest

from tessera.operators import graph as g
from tessera.operators import vertex_blocks as vb


def test_fixed_point_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vb, "ROOT_PER_BLOCK", 1)
    # A hub, repeats, a self-loop, dead ends, a vertex without links, undeclared vertices, a null and a repeated vertex.
    lists = {i: [0, (7 * i + 1) % 50, (3 * i) % 50, (3 * i) % 50] for i in range(40)} | {41: [], 42: None, 43: [99], 77: [1]}
    nodes = spark.createDataFrame([(v,) for v in [*range(50), None, 3]], "node_id long")
    edges = g.adjacency_to_edges(spark.createDataFrame(list(lists.items()), "node_id long, neighbors array<long>"))
    matrix = np.zeros((50, 50))
    for source, targets in lists.items():
        for target in targets or []:
            if source < 50 and target < 50:
                matrix[target, source] += 1 / len(targets)
    base = 0.15 / 52
    want = dict(enumerate(np.linalg.solve(np.eye(50) - 0.85 * matrix, np.full(50, base)))) | {None: base}
    scores, _ = g.pagerank_to_fixed_point(nodes, edges, max_broadcast_bytes=0)
    rows = scores.collect()
    assert len(rows) == 51
    assert dict(rows) == pytest.approx(want, rel=1e-6)


def test_a_round_moves_few_rows_however_many_links(spark):
    n = 2000
    vertices = spark.range(n).withColumnRenamed("id", "node_id")
    places = vb.place_vertices(vertices, n)
    links = spark.range(n * 10).selectExpr(f"id % {n} AS src", f"(id * 7 + id DIV {n}) % {n} AS dst", "0.1D AS weight")
    blocks = places.select("block").distinct().count()
    packed = vb.pack_links(links, places)
    scores = vb.block_round(vb.even_scores(places, 1.0), packed, 0.85, 0.5, False)
    assert blocks < 10 and packed.count() == scores.count() == blocks
    assert dict(vb.unpack_scores(scores, places).collect()) == pytest.approx(dict.fromkeys(range(n), 0.5 + 0.85), rel=1e-12)
