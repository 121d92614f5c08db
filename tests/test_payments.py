import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators.scan import strict_prefix_max
from tessera.plans import payments
from tessera.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck

CASES = [
    (payments.tumbling_window, payments.TUMBLING_WINDOW_SQL),
    (payments.windowed_sum, payments.WINDOWED_SUM_SQL),
    (payments.velocity_alerts_batch, payments.VELOCITY_ALERTS_SQL),
    (payments.spend_by_user, payments.SPEND_BY_USER_SQL),
    (payments.alert_counts_by_day, payments.ALERT_COUNTS_BY_DAY_SQL),
    (payments.alerts_by_tier, payments.ALERTS_BY_TIER_SQL),
    (payments.late_txns, payments.LATE_TXNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _txns(spark, rows):
    return spark.createDataFrame(
        [(i, u, None, "web", T0 + ev if ev is not None else None, Decimal(a) if a else None, T0 + ing)
         for i, (u, ev, a, ing) in enumerate(rows)],
        SCHEMAS["card_txns"],
    )


def test_alert_edges(spark):
    m = timedelta(minutes=1)
    rows = [
        (1, 1 * m, "6000.00", 1 * m),
        (1, 4 * m + timedelta(seconds=59), "4000.01", 5 * m),  # last second of the window
        (2, 2 * m, "10000.00", 2 * m),  # exactly the limit: no alert
        (3, 4 * m + timedelta(seconds=59), "6000.00", 5 * m),
        (3, 5 * m, "6000.00", 5 * m),  # first instant of the next window: split
        (4, 3 * m, "10001.00", 3 * m),  # one payment alone alerts
        (5, None, "99999.00", 3 * m),  # no event time: dropped
        (6, 3 * m, None, 3 * m),  # null amount only: never alerts
    ]
    got = {(r.user_id, r.window_start.minute, str(r.total_amount))
           for r in payments.velocity_alerts_of(_txns(spark, rows)).collect()}
    assert got == {(1, 0, "10000.01"), (4, 0, "10001.00")}


def test_current_tier_is_the_latest_row_even_when_null(spark):
    rows = [(1, "gold", T0), (1, None, T0 + timedelta(days=1)), (2, None, T0), (2, "free", T0 + timedelta(days=1))]
    tiers = spark.createDataFrame(rows, "user_id long, subscription_tier string, updated_at timestamp")
    assert {tuple(r) for r in payments.current_tiers(tiers).collect()} == {(1, None), (2, "free")}


def test_strict_prefix_max_matches_brute_force(spark):
    rnd = random.Random(7)
    base = datetime(2026, 3, 1, 23, 59, 58, tzinfo=timezone.utc)
    rows = []
    for i in range(600):
        # Arrivals cluster within seconds and straddle an hour and day boundary;
        # some share an instant exactly, some carry no value.
        ing = base + timedelta(microseconds=rnd.choice([0, 1, 2, 500_000]) + rnd.randrange(0, 5) * 1_000_000)
        val = None if rnd.random() < 0.1 else base + timedelta(seconds=rnd.randrange(-3600, 3600))
        rows.append((i, ing, val))
    df = spark.createDataFrame(rows, "id long, ing timestamp, val timestamp")
    got = {r.id: r.p for r in strict_prefix_max(df, "ing", F.col("val"), "p").collect()}
    for i, ing, _ in rows:
        earlier = [v for _, g, v in rows if g < ing and v is not None]
        want = max(earlier) if earlier else None
        assert got[i] == (want.replace(tzinfo=None) if want else None), i


def test_least_keeps_the_rows_that_reach_it(spark):
    rnd = random.Random(8)
    base = datetime(2026, 3, 1, 23, 45)
    hot = base + timedelta(minutes=25)  # many rows arrive at one instant
    rows = []
    for i in range(600):
        ing = hot if i % 5 == 0 else base + timedelta(seconds=rnd.randrange(3600), microseconds=rnd.randrange(3))
        val = None if rnd.random() < 0.1 else ing - timedelta(seconds=rnd.choice([1, 5, 2000]))
        rows.append((i // 2 * 2 if i % 7 == 0 else i, ing, val, val and val + timedelta(seconds=600)))
    # A row without an arrival time counts as the earliest and gets no result itself.
    rows += [rows[1], (-1, None, base - timedelta(hours=1), base - timedelta(days=1)), (-2, base, base, None)]
    want = []
    for i, ing, val, least in rows:
        earlier = [v for _, g, v, _ in rows if v and ing and (g is None or g < ing)]
        if earlier and least and max(earlier) >= least:
            want.append((i, max(earlier)))
    df = spark.createDataFrame(rows, "id long, ing timestamp, val timestamp, least timestamp")
    got = strict_prefix_max(df, "ing", F.col("val"), "p", F.col("least"))
    assert want and got.columns == [*df.columns, "p"]
    assert sorted((r.id, r.p) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_late_txns_by_channel(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = payments.late_txns_by_channel(spark, data_dir)
    assert_same(got, duck(data_dir), payments.LATE_TXNS_BY_CHANNEL_SQL)
