"""As-of join: to each event the latest value known at its time, per key.

Time is cut into slots of an hour. The last value of each (key, slot) is carried to the
slots after it by a window over slots, which has one row per slot however many events a key
has. Inside a slot a second window finds the latest value before each event. So a key that
holds a tenth of all events spreads over as many groups as it has active hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 3600


def as_of_join(
    events: DataFrame, values: DataFrame, key: str, event_time: str, value_time: str, value: str,
) -> DataFrame:
    """Add ``value`` of the row of ``values`` with the greatest ``value_time`` at or before ``event_time``.

    Both tables have the column ``key``. Events without a key or time, or before the first value,
    get null. Rows of ``values`` without a key or time are ignored; of equal times the greatest
    value counts.
    """
    def slot(time: str):
        return F.floor(F.unix_micros(time) / (SLOT_SECONDS * 1_000_000))

    # An event without a key matches nothing; its time's hash spreads such events evenly.
    event_slot = F.when(F.col(key).isNull(), F.xxhash64(event_time)).otherwise(slot(event_time))
    left = events.select(
        F.col(key).alias("_key"), event_slot.alias("_slot"), F.col(event_time).alias("_time"),
        F.struct(*events.columns).alias("_event"),
    )
    # In a struct, a value that is null differs from no value.
    known = values.where(F.col(key).isNotNull() & F.col(value_time).isNotNull()).select(
        F.col(key).alias("_key"), slot(value_time).alias("_slot"), F.col(value_time).alias("_time"),
        F.struct(F.col(value).alias("value")).alias("_value"),
    )
    last = known.groupBy("_key", "_slot").agg(F.max(F.struct("_time", "_value"))["_value"].alias("_last"))
    slots = last.unionByName(
        left.where("_key IS NOT NULL").select("_key", "_slot").distinct(), allowMissingColumns=True
    ).groupBy("_key", "_slot").agg(F.first("_last", ignorenulls=True).alias("_last"))
    before = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("_key", "_slot", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    # A value at the very time of an event counts: values come first, the greatest last.
    so_far = Window.partitionBy("_key", "_slot").orderBy("_time", F.col("_event").isNotNull(), "_value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = (
        left.unionByName(known, allowMissingColumns=True)
        .withColumn("_latest", F.last("_value", ignorenulls=True).over(so_far)).where("_event IS NOT NULL")
    )
    found = F.coalesce("_latest", "_carried")["value"]
    return within.join(carried, ["_key", "_slot"], "left").select("_event.*", found.alias(value))
