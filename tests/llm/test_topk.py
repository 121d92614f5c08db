import math

import numpy as np
import pytest

from tessera.llm import topk

NAN, INF = float("nan"), float("inf")


def brute_force(rows, k, each):
    usable = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for q, a in {i: v for i, v in usable if i % each == 0}.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in usable if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def search(spark, rows, k=5, each=10):
    table = spark.createDataFrame(
        [(i, v, 1.5) for i, v in rows], "vec_id long, vector array<float>, score double"
    ).repartition(3)
    found = [tuple(r) for r in topk.nearest(table, "vec_id", "vector", f"vec_id % {each} = 0", k).collect()]
    assert len(found) == len(set(found))
    return set(found)


def vectors(n, width, seed=0):
    rng = np.random.default_rng(seed)
    return [(i, rng.normal(size=width).astype(np.float32).tolist()) for i in range(n)]


@pytest.mark.parametrize("block", [7, 10_000])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "QUERY_BLOCK", block)
    rows = vectors(300, 12)
    assert search(spark, rows) == brute_force(rows, 5, 10)


def test_ties_negative_scores_and_unusable_vectors(spark):
    rows = [(i, [0.5, -0.25, 1.0, 0.0]) for i in range(60)]
    rows += [(100, None), (101, [1.0, None, 1.0, 1.0]), (110, [NAN, 1.0, 1.0, 1.0]), (120, [INF, 0.0, 0.0, 0.0]),
             (None, [1.0] * 4), (130, [-9.0, 9.0, -9.0, -9.0]), (131, [3e7, 1.0, -3e7, 2.0])]
    assert search(spark, rows) == brute_force(rows, 5, 10)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_rows_than_asked_for(spark, n):
    rows = vectors(n, 3)
    assert search(spark, rows) == brute_force(rows, 5, 10)
