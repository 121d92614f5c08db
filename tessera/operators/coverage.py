"""Gaps that a set of time ranges leaves open, per group.

A gap opens where a range starts after the greatest end of all ranges before it. That
running maximum is taken in two steps: over slots of a minute, of which a group has few,
and over the distinct starts within a slot. So a group with very many ranges is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 60


def uncovered(ranges: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """``(group, gap_start, gap_end)``: the longest stretches from 0 to a group's greatest end in no range.

    Ranges hold their start but not their end; both are exact decimals of at least 0.
    """
    starts = ranges.groupBy(group, F.col(start).alias("_start")).agg(F.max(end).alias("_end"))
    starts = starts.withColumn("_slot", F.floor(F.col("_start") / SLOT_SECONDS))
    earlier = Window.partitionBy(group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = starts.groupBy(group, "_slot").agg(F.max("_end").alias("_end")).select(
        F.col(group).alias("_group"), "_slot", F.max("_end").over(earlier).alias("_before")
    )
    within = Window.partitionBy(group, "_slot").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    covered = starts.withColumn("_within", F.max("_end").over(within)).join(
        slots.withColumnRenamed("_slot", "_of"),
        F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slot") == F.col("_of")),
    )
    zero = F.lit(0).cast(ranges.schema[end].dataType)
    # greatest() skips nulls, which stand for no range before.
    reached = F.greatest("_within", "_before", zero)
    return covered.select(group, reached.alias("gap_start"), F.col("_start").alias("gap_end")).where("gap_end > gap_start")
