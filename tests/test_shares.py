"""Detours, covering ranges and equal shares against brute force and their laws."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.detours import detour_counts
from tessera.operators.overlap import covering_ranges
from tessera.operators.running import equal_shares, running_total
from tessera.plans import shots
from tests.oracle import duck


def test_detours_equal_brute_force_around_a_hub(spark):
    rng = random.Random(3)
    links = {(rng.randrange(40), rng.randrange(40)) for _ in range(300)}
    links |= {(0, n) for n in range(1, 200)} | {(n, 0) for n in range(1, 200, 2)}
    links = {(a, b) for a, b in links if a != b}
    after = {a: {b for x, b in links if x == a} for a, _ in links}
    want = {(a, b): sum(b in after.get(w, ()) for w in after[a]) for a, b in links}
    got = detour_counts(spark.createDataFrame(sorted(links), "src long, dst long")).collect()
    assert {(r.src, r.dst): r.detour_count for r in got} == want and len(got) == len(want)
    example = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 1)], "src long, dst long")
    assert {(r.src, r.dst): r.detour_count for r in detour_counts(example).collect()} == {
        (1, 2): 0, (2, 3): 0, (1, 3): 1, (3, 1): 0}


def test_repeated_links_count_once(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 1)] * 3, "src long, dst long")
    assert sorted(tuple(r) for r in detour_counts(links).collect()) == [(1, 2, 0), (1, 3, 1), (2, 3, 0), (3, 1, 0)]


def test_lists_travel_from_the_vertex_with_more_links(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (1, 3)], "src long, dst long")
    plan = detour_counts(links)._jdf.queryExecution().optimizedPlan().toString()
    last, first = [line for line in plan.splitlines() if "Join Inner" in line]
    assert "(high#" in first and "(low#" in last


def test_covering_ranges_equal_brute_force(spark):
    rng = random.Random(5)
    points = [(rng.choice([1, 1, 2, None]), rng.randint(-50, 20_000)) for _ in range(300)]
    ranges = [(i, rng.choice([1, 1, 3, None]), s, s + rng.choice([0, 1, 2, 7, 300, 15_000]))
              for i, s in enumerate(rng.randint(-60, 20_000) for _ in range(200))]
    got = covering_ranges(
        spark.createDataFrame(points, "k int, at long"), spark.createDataFrame(ranges, "id int, k int, s long, e long"),
        "k", "at", "s", "e",
    )
    want = sorted((k, at, i) for k, at in points for i, other, s, e in ranges if k is not None and k == other and s <= at < e)
    assert want and sorted((r.k, r.at, r.id) for r in got.collect()) == want


@pytest.mark.parametrize("values", [[1] * 500, [1] * 300 + [10_000], [0, 0, 5], [], [7]])
@pytest.mark.parametrize("count", [1, 7, 64])
def test_shares_keep_their_bounds(spark, values, count):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    rows = equal_shares(df, "id", "v", count, "share").collect()
    assert sorted(r.id for r in rows) == list(range(len(values)))
    sums = [sum(r.v for r in rows if r.share == s) for s in range(count)]
    mean, longest = sum(values) / count, max(values, default=0)
    assert sum(sums) == sum(values) and all(abs(s - mean) <= longest for s in sums)


def test_running_total_leaves_no_gap(spark):
    rows = running_total(spark.range(1, 1000).withColumn("v", F.col("id") % 5 + 1), "id", "v").collect()
    at = 0
    for row in sorted(rows, key=lambda r: r.total_before):
        assert row.total_before == at
        at += row.v


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("workers", [64, 3])
def test_encode_worker_plan(spark, request, which, workers):
    data_dir = request.getfixturevalue(which)
    rows = shots.encode_worker_plan(spark, data_dir, workers).collect()
    want = duck(data_dir).execute(f"""
        SELECT DISTINCT shot_id, input, start_seconds, duration_seconds, output_file FROM ({shots.SEGMENT_MANIFEST_SQL})
        WHERE input IS NOT NULL AND start_seconds IS NOT NULL AND duration_seconds > 0""").fetchall()
    assert sorted((r.shot_id, r.input, r.start_seconds, r.duration_seconds, r.output_file) for r in rows) == sorted(want)
    loads = [sum(r.duration_seconds for r in rows if r.worker == w) for w in range(workers)]
    mean, longest = sum(loads) / workers, max(r.duration_seconds for r in rows)
    assert all(0 <= r.worker < workers for r in rows)
    assert all(abs(load - mean) <= longest + 1e-6 for load in loads)
