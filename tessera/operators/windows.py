"""Event-time tumbling windows, windowed totals and late-row detection.

Windows are epoch-aligned and half-open, ``[start, start + size)``, computed
from microseconds since the epoch, so they are the same in every session time
zone. The same transforms serve batch tables and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.scan import strict_prefix_max

WINDOW = "5 minutes"
WINDOW_MICROS = 5 * 60 * 1_000_000


def with_window(df: DataFrame, event_col: str, size: str = WINDOW) -> DataFrame:
    """Rows with a non-null event time, with ``window_start`` and ``window_end`` added."""
    w = F.window(F.col(event_col), size)
    return (
        df.where(F.col(event_col).isNotNull())
        .withColumn("window_start", w.start)
        .withColumn("window_end", w.end)
    )


def windowed_totals(
    df: DataFrame,
    key: str,
    event_col: str,
    amount_col: str,
    size: str = WINDOW,
    count_col: str | None = "txn_count",
) -> DataFrame:
    """Per key and tumbling window: summed amount (nulls skipped) and row count.

    Grouping on ``window(...)`` keeps the plan valid for streaming, where the
    window column is what a watermark can close.
    """
    aggs = [F.sum(amount_col).alias(amount_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = (
        df.where(F.col(event_col).isNotNull())
        .groupBy(F.col(key), F.window(F.col(event_col), size).alias("w"))
        .agg(*aggs)
    )
    cols = [F.col(key), F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]
    cols.append(F.col(amount_col))
    if count_col:
        cols.append(F.col(count_col))
    return grouped.select(*cols)


def above(df: DataFrame, col: str, limit) -> DataFrame:
    """Rows whose ``col`` is strictly above ``limit``; null never passes (a HAVING filter)."""
    return df.where(F.col(col) > F.lit(limit))


def _judged(
    df: DataFrame, event_col: str, ingest_col: str, delay_micros: Column, window_micros: int, late_only: bool = False
) -> DataFrame:
    """Rows with an event time, with the ``watermark`` at their arrival and whether they are ``_late``."""
    timed = df.where(F.col(event_col).isNotNull())
    end_micros = (
        F.floor(F.unix_micros(F.col(event_col)) / window_micros) * window_micros + window_micros
    )
    closes = F.timestamp_micros(end_micros + delay_micros) if late_only else None
    scanned = strict_prefix_max(timed, ingest_col, F.col(event_col), "_seen_max", closes)
    watermark_micros = F.unix_micros(F.col("_seen_max")) - delay_micros
    return (
        scanned.withColumn("_late", F.coalesce(end_micros <= watermark_micros, F.lit(False)))
        .withColumn("watermark", F.timestamp_micros(watermark_micros))
        .drop("_seen_max")
    )


def late_rows(
    df: DataFrame,
    event_col: str,
    ingest_col: str,
    delay_seconds: int,
    window_micros: int = WINDOW_MICROS,
) -> DataFrame:
    """Rows whose event-time window had closed when they arrived, with that watermark.

    For a row r, M is the greatest event time among rows that arrived strictly
    before r (by ``ingest_col``), and the watermark is M minus the delay. r is late
    when its window end is at or before the watermark. Rows without an event time
    play no part. Copies share their arrival time and so share the verdict.
    """
    delay = F.lit(delay_seconds * 1_000_000)
    return _judged(df, event_col, ingest_col, delay, window_micros, late_only=True).where("_late").drop("_late")


def timely_rows(
    df: DataFrame,
    event_col: str,
    ingest_col: str,
    delay: str,
    window_micros: int = WINDOW_MICROS,
) -> DataFrame:
    """The other rows with an event time: those that ``late_rows`` doesn't list. ``delay`` is like ``3 days``."""
    epoch = F.timestamp_micros(F.lit(0))
    delay_micros = F.unix_micros(epoch + F.expr(f"INTERVAL {delay}"))
    judged = _judged(df, event_col, ingest_col, delay_micros, window_micros)
    return judged.where("NOT _late").drop("_late", "watermark")


def event_time_window_end(event: Column, window_micros: int = WINDOW_MICROS) -> Column:
    """The exclusive end of the tumbling window holding ``event``."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(event) / window_micros) * window_micros + window_micros
    )
