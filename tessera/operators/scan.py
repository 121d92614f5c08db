"""Prefix scans in time order, distributed with bounded window partitions.

"The greatest event time among rows that arrived strictly earlier" is a prefix
maximum over the whole table in arrival order. A window ordered over the whole
table runs in one task. This module splits the scan over three levels of time
buckets instead:

* distinct arrival instants (microseconds), maximum value per instant. Copies
  and hot instants collapse in a partial aggregation before any shuffle;
* per step of ten seconds: a window partitioned by step orders its instants,
  at most 10,000,000;
* per slice of ten minutes: a window partitioned by slice orders its 60 steps;
* slices: one small window over one row per slice of the time span (a year is
  52,560 rows), whatever the row volume.

The prefix maximum of an instant is the greatest of the three strict prefixes
(earlier slices, earlier steps of its slice, earlier instants of its step).
Steps and slices stay few however many rows they hold, so only the instants
move much data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.storage import materialize

MICROS_PER_STEP = 10 * 1_000_000
STEPS_PER_SLICE = 60


def _before(partition: list[str], order: str) -> Window:
    spec = Window.partitionBy(*partition) if partition else Window
    return spec.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _with_step(df: DataFrame) -> DataFrame:
    return df.withColumn("_step", F.floor(F.col("_o") / MICROS_PER_STEP))


def _with_slice(df: DataFrame) -> DataFrame:
    return df.withColumn("_slice", F.floor(F.col("_step") / STEPS_PER_SLICE))


def strict_prefix_max(
    df: DataFrame, order_ts: str, value: Column, out_col: str = "prefix_max", least: Column | None = None
) -> DataFrame:
    """Add ``out_col``: the greatest ``value`` over rows whose ``order_ts`` is strictly earlier.

    Rows sharing an ``order_ts`` share the result, and none of them counts
    toward it. The result is null when no earlier row has a non-null value.
    With ``least``, only rows whose result is at least that are returned. Most other
    rows are then dropped before a shuffle, because their slice never gets that far.
    """
    keyed = df.withColumn("_o", F.unix_micros(F.col(order_ts)))
    if least is not None:
        keyed = keyed.withColumn("_least", least)
    lowest = [] if least is None else [F.min("_least").alias("_lowest")]
    # Stored once: all three levels read it, and none of them scans the table again.
    instants = _with_step(materialize(keyed.groupBy("_o").agg(F.max(value).alias("_m"), *lowest)))
    steps = _with_slice(instants.groupBy("_step").agg(F.max("_m").alias("_ms")))
    # Taken from the instants: fewer rows are shuffled than by way of the steps.
    slices = _with_slice(instants).groupBy("_slice").agg(F.max("_m").alias("_ml"))

    slice_prefix = slices.select("_slice", F.max("_ml").over(_before([], "_slice")).alias("_p_slice"))
    step_prefix = steps.select(
        "_slice", "_step", F.max("_ms").over(_before(["_slice"], "_step")).alias("_p_step")
    )
    instant_prefix = instants.withColumn("_p_o", F.max("_m").over(_before(["_step"], "_o")))

    per_instant = (
        instant_prefix.join(step_prefix, "_step")
        .join(F.broadcast(slice_prefix), "_slice")
        .withColumn(out_col, F.greatest("_p_slice", "_p_step", "_p_o"))
    )
    if least is None:
        return keyed.join(per_instant.select("_o", out_col), "_o", "left").drop("_o")

    reached = slices.select("_slice", F.max("_ml").over(Window.orderBy("_slice")).alias("_reached"))
    near = _with_slice(_with_step(keyed)).join(F.broadcast(reached), "_slice").where("_reached >= _least")
    found = per_instant.where(F.col(out_col) >= F.col("_lowest")).select("_o", out_col)
    kept = near.join(found, "_o").where(F.col(out_col) >= F.col("_least"))
    return kept.drop("_o", "_least", "_step", "_slice", "_reached")
