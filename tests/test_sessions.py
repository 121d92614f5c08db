import pytest
from pyspark.sql import functions as F

from tessera.operators import joins
from tessera.plans import sessions
from tests.oracle import rows_of, assert_same, duck

CASES = [
    (sessions.session_tier_join_broadcast, sessions.SESSION_TIER_JOIN_SQL),
    (sessions.session_tier_join_sort_merge, sessions.SESSION_TIER_JOIN_SQL),
    (sessions.sessions_per_tier, sessions.SESSIONS_PER_TIER_SQL),
    (sessions.repartition_round_robin, sessions.SESSION_ROWS_SQL),
    (sessions.session_label, sessions.SESSION_LABEL_SQL),
    (sessions.modulo_tier, sessions.MODULO_TIER_SQL),
    (sessions.range_source, sessions.RANGE_SOURCE_SQL),
    (sessions.synthetic_join_broadcast, sessions.STAND_IN_JOIN_SQL),
    (sessions.synthetic_join_sort_merge, sessions.STAND_IN_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _final_plan(df) -> str:
    """The adaptive plan after running the DataFrame itself (its final, re-optimized form)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    return plan


def test_broadcast_plan_keeps_sessions_in_place(spark, sf):
    plan = _final_plan(sessions.session_tier_join_broadcast(spark, sf))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_sort_merge_plan_never_broadcasts(spark, sf):
    plan = _final_plan(sessions.session_tier_join_sort_merge(spark, sf))
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" not in plan
    assert "BroadcastExchange" not in plan


def test_large_side_is_broadcast_in_slices(spark, sf):
    s = spark.read.parquet(f"{sf}/user_sessions.parquet")
    t = spark.read.parquet(f"{sf}/user_tiers.parquet")
    third = joins.measured_bytes(t) // 3 + 1
    sliced = joins.broadcast_join(s, t, "user_id", max_bytes=third)
    plan = _final_plan(sliced)
    assert plan.count("BroadcastHashJoin") >= 3
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert rows_of(sliced) == rows_of(joins.broadcast_join(s, t, "user_id"))
    for how in ("left", "full"):
        assert rows_of(joins.broadcast_join(s, t, "user_id", how, third)) == rows_of(s.join(t, "user_id", how))


def test_round_robin_partitions_are_even(spark, sf):
    df = sessions.repartition_round_robin(spark, sf, n=200)
    sizes = [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert df.rdd.getNumPartitions() == 200
    assert max(sizes) - min(sizes) <= 1 + max(sizes) // 10


def test_preview_rows_come_from_the_join(spark, sf):
    preview = sessions.preview_limit(spark, sf, n=5)
    rows = preview.collect()
    assert len(rows) == 5
    full = sessions.session_tier_join_broadcast(spark, sf)
    assert preview.exceptAll(full).count() == 0


def test_labels_of_negative_and_null_ids(spark):
    from tessera.functions.text import remainder_label, wrap_label

    df = spark.createDataFrame([(-4,), (None,), (1000000000007,)], "user_id bigint")
    got = df.select(wrap_label("user_id", "Client_", "_log"), remainder_label("user_id", "Tier_")).collect()
    assert [tuple(r) for r in got] == [
        ("Client_-4_log", "Tier_-1"), (None, None), ("Client_1000000000007_log", "Tier_2"),
    ]


def test_range_source_bounds(spark, sf):
    assert sessions.range_source(spark, sf, start=5, end=5).count() == 0
    assert sessions.range_source(spark, sf, start=5, end=2).count() == 0
    assert [r.id for r in sessions.range_source(spark, sf, start=-2, end=2).collect()] == [-2, -1, 0, 1]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_tier_changes(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = sessions.tier_changes(spark, data_dir)
    assert_same(got, duck(data_dir), sessions.TIER_CHANGES_SQL)
    assert got.count() > 0


def test_join_fixture_null_unmatched_and_repeated_keys(spark):
    from tessera.functions.text import remainder_label, wrap_label

    # Generated keys 1..999 plus a null key, an unmatched key and key 5 twice on each side.
    ids = list(range(1, 1000))
    logs = spark.createDataFrame([(i,) for i in ids + [None, 5000, 5]], "user_id long").withColumn(
        "session_metrics", wrap_label("user_id", "Client_", "_log")
    )
    tiers = spark.createDataFrame([(i,) for i in ids + [None, 7000, 5]], "user_id long").withColumn(
        "subscription_tier", remainder_label("user_id", "Tier_")
    )
    for join in (joins.broadcast_join, joins.sort_merge_join):
        rows = join(logs, tiers, "user_id").collect()
        assert len(rows) == 998 + 4
        assert [tuple(r) for r in rows if r.user_id == 4] == [(4, "Client_4_log", "Tier_1")]
        per_tier = {}
        for r in rows:
            per_tier[r.subscription_tier] = per_tier.get(r.subscription_tier, 0) + 1
        assert per_tier == {"Tier_0": 333, "Tier_1": 333, "Tier_2": 332 + 4}


def test_broadcast_joins_leave_the_log_side_unshuffled(spark, sf):
    import contextlib
    import io

    plan = _final_plan(sessions.session_tier_join_broadcast(spark, sf))
    assert "hashpartitioning" not in plan
    with contextlib.redirect_stdout(io.StringIO()) as shown:
        stand_in = sessions.synthetic_join_broadcast(spark, sf)
    assert "== Physical Plan ==" in shown.getvalue() and "only showing top 5 rows" in shown.getvalue()
    plan = _final_plan(stand_in)
    assert "RoundRobinPartitioning(200)" in plan and "BroadcastHashJoin" in plan
    # The only hash exchange is the distinct over user ids, below the round-robin deal.
    join_line = next(i for i, line in enumerate(plan.splitlines()) if "BroadcastHashJoin" in line)
    assert "Exchange hashpartitioning" not in "\n".join(plan.splitlines()[join_line:join_line + 2])


def test_sort_merge_stand_in_join_shuffles_both_sides(spark, sf):
    import contextlib
    import io

    with contextlib.redirect_stdout(io.StringIO()):
        df = sessions.synthetic_join_sort_merge(spark, sf)
    plan = _final_plan(df)
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    assert plan.count("Exchange hashpartitioning(user_id") >= 2
