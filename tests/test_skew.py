"""Hot keys: one key holding a third of the rows changes neither results nor task balance."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.operators.joins import sort_merge_join
from tessera.operators.windows import late_rows
from tessera.sources.tables import SCHEMAS

SKEW_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _with_conf(spark, conf, fn):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        return fn()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_sort_merge_join_splits_a_hot_user(spark):
    hot = [(7, f"s{i}") for i in range(20_000)]
    rest = [(u, f"t{u}") for u in range(40_000)]
    sessions = spark.createDataFrame(hot + rest, "user_id long, session string").repartition(8)
    tiers = spark.createDataFrame([(u, f"Tier_{u % 3}") for u in range(40_000)], "user_id long, tier string")

    def run():
        joined = sort_merge_join(sessions, tiers, "user_id")
        rows = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        counts = {}
        for r in rows:
            counts[r.tier] = counts.get(r.tier, 0) + 1
        return plan, counts

    plan, counts = _with_conf(spark, SKEW_CONF, run)
    assert "SortMergeJoin(skew=true)" in plan and "skewed" in plan
    assert counts == {"Tier_0": 13334, "Tier_1": 13333 + 20_000, "Tier_2": 13333}


def test_lateness_with_a_hot_arrival_instant(spark):
    t0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = []
    # A third of the rows arrive at one instant; made up for the test.
    for i in range(300):
        rows.append((i, 1, None, "web", t0 + timedelta(minutes=i), Decimal("1.00"), t0 + timedelta(minutes=i)))
    for i in range(150):
        rows.append((1000 + i, 2, None, "web", t0 + timedelta(minutes=i % 40), Decimal("1.00"), t0 + timedelta(hours=3)))
    df = spark.createDataFrame(rows, SCHEMAS["card_txns"]).repartition(6)
    late = late_rows(df, "event_time", "ingest_time", 600)
    got = sorted(r.txn_id for r in late.collect())
    # Rows of the hot instant see the max event time of earlier arrivals: minute 179.
    seen = t0 + timedelta(minutes=179)
    want = sorted(
        1000 + i for i in range(150)
        if (t0 + timedelta(minutes=i % 40 // 5 * 5 + 5)) <= seen - timedelta(minutes=10)
    )
    assert got == want
    marks = {r.watermark for r in late.select("watermark").distinct().collect()}
    assert marks == {(seen - timedelta(minutes=10)).replace(tzinfo=None)}
    assert late.where(F.col("user_id") == 1).count() == 0
