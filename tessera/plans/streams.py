"""Streaming versions of the velocity alerts, the per-window payment totals and the revenue ETL.

Each job streams the files of its raw table, those that batch jobs read: the
single file or folder ``<table>.parquet``. Files that land in the folder later join the
stream. The totals jobs keep the full totals table current in a Parquet folder
and checkpoint under the shared folder. A job run processes everything
available and returns the sink folder's table. Running the job again with the
same ``output_dir`` and ``checkpoint_dir`` continues from the checkpoint and
counts no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.windows import windowed_totals
from tessera.plans.sales import revenue_per
from tessera.sources.storage import fresh_dir
from tessera.sources.tables import read_table, stream_table
from tessera.streaming.jobs import (
    HEARTBEAT_SCHEMA,
    landing_stream,
    read_live_table,
    run_to_end,
    start_complete_table,
    start_timely_payments,
    start_velocity_alerts,
    timely_payment_stream,
    velocity_alert_stream,
)

# How late a payment may arrive and still count towards its window.
ALERT_LATENESS = "3 days"


def _run_complete(
    spark: SparkSession,
    table: DataFrame,
    job: str,
    output_dir: str | None,
    checkpoint_dir: str | None,
) -> DataFrame:
    run = fresh_dir(spark, job) if not (output_dir and checkpoint_dir) else None
    out = output_dir or f"{run}/output"
    cp = checkpoint_dir or f"{run}/checkpoint"
    run_to_end(start_complete_table(table, out, cp))
    return read_live_table(spark, out)


def windowed_sum_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Per-user 5-minute window totals and counts, kept current as payments stream in."""
    payments = stream_table(spark, data_dir, "card_txns")
    table = windowed_totals(payments, "user_id", "event_time", "total_amount")
    return _run_complete(spark, table, "windowed_sum_stream", output_dir, checkpoint_dir)


def revenue_by_region_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Completed revenue per region, kept current as sale files stream in."""
    sales = stream_table(spark, data_dir, "sale_records")
    table = revenue_per(sales, ["region_id"]).select("region_id", F.col("total_revenue"))
    return _run_complete(spark, table, "revenue_by_region_stream", output_dir, checkpoint_dir)


def velocity_alerts(spark: SparkSession, data_dir: str, lateness: str = ALERT_LATENESS) -> DataFrame:
    """Every velocity alert of the stored payments, read as a stream.

    A payment counts unless its window had closed, by ``lateness``, when it arrived.

    A finite table leaves its last windows open, since event time only advances when rows
    arrive. When all payments are read, one heartbeat beyond the latest event time and the
    lateness is appended and the stream restarted from its checkpoint, which closes them.
    """
    run = fresh_dir(spark, "velocity_alerts")
    beats, out, cp = f"{run}/heartbeats", f"{run}/alerts", f"{run}/checkpoint"
    spark.createDataFrame([], HEARTBEAT_SCHEMA).write.parquet(beats)
    timely = f"{run}/timely"
    payments = stream_table(spark, data_dir, "card_txns")
    run_to_end(start_timely_payments(payments, timely, f"{run}/timely_checkpoint", lateness))
    payments = timely_payment_stream(spark, timely)
    heartbeats = landing_stream(spark, beats, HEARTBEAT_SCHEMA)
    alerts = velocity_alert_stream(payments, heartbeats, lateness=lateness)
    run_to_end(start_velocity_alerts(alerts, out, cp))
    closing = F.max("event_time") + F.expr(f"INTERVAL {lateness}") + F.expr("INTERVAL 10 MINUTES")
    last = read_table(spark, data_dir, "card_txns").agg(closing.alias("event_time"))
    last.write.mode("append").parquet(beats)
    run_to_end(start_velocity_alerts(alerts, out, cp))
    return spark.read.schema(alerts.schema).parquet(out)
