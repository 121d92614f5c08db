import time
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tessera.plans import payments, streams
from tessera.sources.tables import SCHEMAS, read_table
from tessera.streaming.jobs import (
    HEARTBEAT_SCHEMA,
    landing_stream,
    run_to_end,
    start_timely_payments,
    start_velocity_alerts,
    velocity_alert_stream,
)
from tests.oracle import rows_of

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _at(h, m, s=0):
    return T0 + timedelta(hours=h, minutes=m, seconds=s)


# Payments made up for the test, landed in three files.
BATCHES = [
    [(1, _at(0, 1), "6000.00"), (1, _at(0, 4, 59), "4000.01"), (2, _at(0, 2), "10000.00"),
     (3, _at(0, 4, 59), "6000.00"), (3, _at(0, 5), "6000.00"), (4, _at(0, 3), "10001.00"),
     (9, _at(0, 7), "1.00")],
    [(2, _at(0, 3), "20000.00"), (3, _at(0, 6), "5000.00")],
    [(9, _at(1, 0), "1.00")],
]


def _land(spark, folder, n, rows):
    df = spark.createDataFrame(
        [(i, u, None, "web", ts, Decimal(a), ts) for i, (u, ts, a) in enumerate(rows)],
        SCHEMAS["card_txns"],
    )
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={n}")


def _alerts(spark, out):
    return {
        (r.user_id, r.window_start.strftime("%H:%M"), str(r.total_amount))
        for r in spark.read.parquet(out).collect()
    }


def test_alerts_close_once_across_restarts(spark, tmp_path):
    landing, beats = str(tmp_path / "landing"), str(tmp_path / "beats")
    out, cp = str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    spark.createDataFrame([], HEARTBEAT_SCHEMA).write.parquet(beats)
    expected_after = [
        {(1, "00:00", "10000.01"), (4, "00:00", "10001.00")},
        {(1, "00:00", "10000.01"), (4, "00:00", "10001.00")},
        {(1, "00:00", "10000.01"), (4, "00:00", "10001.00"), (3, "00:05", "11000.00")},
    ]
    for n, rows in enumerate(BATCHES):
        _land(spark, landing, n, rows)
        # A fresh query object each time: every run is a restart from the checkpoint.
        stream = landing_stream(spark, landing, SCHEMAS["card_txns"])
        alerts = velocity_alert_stream(
            stream, landing_stream(spark, beats, HEARTBEAT_SCHEMA), lateness="0 seconds"
        )
        q = start_velocity_alerts(alerts, out, cp)
        run_to_end(q)
        assert _alerts(spark, out) == expected_after[n]
        if n == 1:
            dropped = sum(
                op["numRowsDroppedByWatermark"]
                for p in q.recentProgress for op in p["stateOperators"]
            )
            assert dropped == 1
    assert spark.read.parquet(out).count() == 3


def test_heartbeat_closes_quiet_windows(spark, tmp_path):
    landing, beats = str(tmp_path / "landing"), str(tmp_path / "beats")
    out, cp = str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    spark.createDataFrame([], HEARTBEAT_SCHEMA).write.parquet(beats)
    _land(spark, landing, 0, BATCHES[0][:2])

    def run():
        stream = landing_stream(spark, landing, SCHEMAS["card_txns"])
        alerts = velocity_alert_stream(stream, landing_stream(spark, beats, HEARTBEAT_SCHEMA))
        run_to_end(start_velocity_alerts(alerts, out, cp))

    run()
    assert _alerts(spark, out) == set()
    spark.createDataFrame([(_at(100, 0),)], HEARTBEAT_SCHEMA).write.mode("append").parquet(beats)
    run()
    assert _alerts(spark, out) == {(1, "00:00", "10000.01")}


def _split_landing(spark, sf, table, folder, parts=3):
    df = read_table(spark, sf, table)
    for n, piece in enumerate(df.randomSplit([1.0] * parts, seed=11)):
        piece.write.mode("overwrite").parquet(f"{folder}/part={n}")


@pytest.mark.parametrize(
    "job,batch,table",
    [
        (streams.windowed_sum_stream, payments.windowed_sum, "card_txns"),
    ],
)
def test_complete_tables_equal_batch(spark, sf, job, batch, table):
    assert rows_of(job(spark, sf)) == rows_of(batch(spark, sf))


def test_complete_table_restarts_count_nothing_twice(spark, sf, tmp_path):
    from tessera.operators.windows import windowed_totals
    from tessera.streaming.jobs import read_live_table, start_complete_table

    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    pieces = read_table(spark, sf, "card_txns").randomSplit([1.0, 1.0, 1.0], seed=3)
    for n, piece in enumerate(pieces):
        piece.write.parquet(f"{landing}/part={n}")
        stream = landing_stream(spark, landing, SCHEMAS["card_txns"])
        table = windowed_totals(stream, "user_id", "event_time", "total_amount")
        before = rows_of(read_live_table(spark, out)) if n else None
        reader = read_live_table(spark, out) if n else None
        run_to_end(start_complete_table(table, out, cp))
        # A reader that started on the version before the new one still finds it whole.
        assert reader is None or rows_of(reader) == before
    got = read_live_table(spark, out).select(
        "user_id", "window_start", "window_end", "total_amount", "txn_count"
    )
    assert rows_of(got) == rows_of(payments.windowed_sum(spark, sf))


def test_alerts_run_continuously_with_a_processing_trigger(spark, tmp_path):
    landing, beats = str(tmp_path / "landing"), str(tmp_path / "beats")
    out, cp = str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    spark.createDataFrame([], HEARTBEAT_SCHEMA).write.parquet(beats)
    _land(spark, landing, 0, BATCHES[0])
    alerts = velocity_alert_stream(
        landing_stream(spark, landing, SCHEMAS["card_txns"]),
        landing_stream(spark, beats, HEARTBEAT_SCHEMA),
        lateness="0 seconds",
    )
    query = start_velocity_alerts(alerts, out, cp, trigger={"processingTime": "1 second"})
    want = {(1, "00:00", "10000.01"), (4, "00:00", "10001.00"), (3, "00:05", "11000.00")}
    try:
        query.processAllAvailable()
        for n in (1, 2):
            _land(spark, landing, n, BATCHES[n])
            query.processAllAvailable()
        # Windows close in a later micro-batch without data; wait for it.
        deadline = time.time() + 30
        while _alerts(spark, out) != want and time.time() < deadline:
            time.sleep(1)
    finally:
        query.stop()
    assert _alerts(spark, out) == want


@pytest.mark.parametrize("files", [1, 4])
def test_late_payments_are_dropped_row_by_row(spark, sf, tmp_path, files):
    import pyarrow.parquet as pq

    stored = pq.read_table(f"{sf}/card_txns.parquet").sort_by("ingest_time")
    step = stored.num_rows // files + 1
    timely, cp = str(tmp_path / "timely"), str(tmp_path / "cp")
    (tmp_path / "landing").mkdir()
    for n in range(files):
        # Each run is a restart from the checkpoint after one more file has landed.
        pq.write_table(stored.slice(n * step, step), tmp_path / "landing" / f"part-{n}.parquet")
        source = landing_stream(spark, str(tmp_path / "landing"), SCHEMAS["card_txns"])
        run_to_end(start_timely_payments(source, timely, cp, "10 minutes"))
    columns = ["user_id", "event_time", "total_amount"]
    timed = rows_of(read_table(spark, sf, "card_txns").where("event_time IS NOT NULL").select(*columns))
    late = rows_of(payments.late_txns(spark, sf).select(*columns))
    assert late and rows_of(spark.read.parquet(f"{timely}/rows").select(*columns)) == timed - late


def test_alerts_with_a_short_allowance_equal_batch_without_late_payments(spark, sf):
    txns = read_table(spark, sf, "card_txns")
    late = payments.late_txns(spark, sf).select("txn_id").distinct()
    want = rows_of(payments.velocity_alerts_of(txns.join(late, "txn_id", "left_anti")))
    assert want and rows_of(streams.velocity_alerts(spark, sf, lateness="10 minutes")) == want
