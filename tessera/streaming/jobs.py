"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads with a declared schema, keeps its progress and state in a
checkpoint folder, and writes to a sink that tolerates restarts:

* ``start_velocity_alerts``: append mode. An alert is written once, when the
  watermark closes its window, to a Parquet file sink whose commit log makes
  the output exactly-once across restarts.
* ``start_complete_table``: complete mode. Each micro-batch writes the full result
  table as the next version of the sink folder, so a replayed batch repeats the same
  rows, nothing is counted twice, and a reader always finds a whole table.

Event time advances only when rows arrive. A source that has gone quiet can be
followed by a heartbeat stream: rows with only an ``event_time``, which move
the watermark so that windows close. Heartbeat rows join the aggregation under
a null user with a null total, so they can never alert. They are deliberately
not filtered out first: a filter that does not read the event time would be
pushed below the watermark and hide them from it.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.windows import WINDOW, timely_rows, windowed_totals
from tessera.sources.versions import read_version, replace_tables

HEARTBEAT_SCHEMA = T.StructType([T.StructField("event_time", T.TimestampType(), True)])

# Default trigger: process everything available now, then stop.
AVAILABLE_NOW = {"availableNow": True}


def landing_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over Parquet files landing in ``folder``.

    ``files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def velocity_alert_stream(
    payments: DataFrame,
    heartbeats: DataFrame | None = None,
    lateness: str = "3 days",
    limit: Decimal = Decimal("10000.00"),
    size: str = WINDOW,
) -> DataFrame:
    """Per user and tumbling window, the summed amount when strictly above ``limit``.

    A row is dropped when its window had already closed under the watermark
    (greatest event time seen minus ``lateness``) at the start of its
    micro-batch; every other row counts, however late.
    """
    events = payments.select("user_id", "event_time", "total_amount")
    if heartbeats is not None:
        events = events.unionByName(heartbeats.select("event_time"), allowMissingColumns=True)
    timed = events.withWatermark("event_time", lateness)
    totals = windowed_totals(timed, "user_id", "event_time", "total_amount", size, count_col=None)
    return totals.where(F.col("total_amount") > F.lit(limit))


def start_velocity_alerts(
    alerts: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each closed window's alert to Parquet at ``output_path``."""
    return (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


PAYMENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType(), True),
    T.StructField("event_time", T.TimestampType(), True),
    T.StructField("total_amount", T.DecimalType(18, 2), True),
])
_SEEN = "ingest_time timestamp, event_time timestamp"


def start_timely_payments(
    payments: DataFrame,
    output_path: str,
    checkpoint_path: str,
    lateness: str = "3 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Store the payments that arrive before their window closes, judged row by row.

    Spark's watermark moves between micro-batches only. Here each payment is compared with
    those that arrived before it, in its own micro-batch and in earlier ones, so the verdicts
    don't depend on how the stream is cut. Payments come in order of ``ingest_time``. What later
    batches need of the earlier ones is two rows: the greatest event time of the latest arrival
    moment and that of all moments before it. A repeated micro-batch replaces its own output.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*PAYMENT_SCHEMA.names, "ingest_time", F.lit(True).alias("new"))
        if epoch_id:
            seen = spark.read.schema(_SEEN).parquet(f"{output_path}/seen/{epoch_id - 1}")
            rows = rows.unionByName(seen, allowMissingColumns=True)
        kept = timely_rows(rows, "event_time", "ingest_time", lateness).where("new")
        kept.select(*PAYMENT_SCHEMA.names).write.mode("overwrite").parquet(f"{output_path}/rows/batch={epoch_id}")
        timed = rows.where("event_time IS NOT NULL")
        latest = timed.agg(F.max("ingest_time")).first()[0]
        timed.groupBy((F.col("ingest_time") == F.lit(latest)).alias("last")).agg(
            F.max("ingest_time").alias("ingest_time"), F.max("event_time").alias("event_time")
        ).drop("last").write.mode("overwrite").parquet(f"{output_path}/seen/{epoch_id}")

    # Readers find the folder also before the first payment.
    payments.sparkSession.createDataFrame([], PAYMENT_SCHEMA).write.mode("overwrite").parquet(
        f"{output_path}/rows/batch=-1")
    return (
        payments.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def timely_payment_stream(spark: SparkSession, path: str) -> DataFrame:
    """The payments that ``start_timely_payments`` stores in ``path``, as a stream."""
    return landing_stream(spark, f"{path}/rows", PAYMENT_SCHEMA)


#: Name of the live table in its versioned folder.
LIVE_TABLE = "live"


def _next_version(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        replace_tables(batch.sparkSession, path, {LIVE_TABLE: batch})

    return write


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest whole result that ``start_complete_table`` keeps in ``path``."""
    return read_version(spark, path, LIVE_TABLE)


def start_complete_table(
    table: DataFrame,
    output_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the full result of a streaming aggregation current in ``output_path``.

    ``read_live_table`` reads it, also while the stream runs.
    """
    return (
        table.writeStream.outputMode("complete")
        .foreachBatch(_next_version(output_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; raise its failure."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure
