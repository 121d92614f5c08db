"""Equi-joins with an explicit strategy: checked broadcast, or shuffle and sort-merge.

``broadcast_join`` replicates the right side to every task only after measuring
it. It runs one aggregation over the candidate side, summing the bytes of its
variable-width values plus a fixed width per row. A side above ``max_bytes`` is cut
by key into slices below it; each slice is broadcast to the left rows of its keys,
so no executor holds more than one bounded slice per running join and the left side
is never shuffled. ``sort_merge_join`` shuffles both sides by the key
and sorts them. With adaptive execution on, a hot key's partition is split by
Spark's skew-join handling instead of landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default ceiling for a broadcast side, measured as data bytes.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

_PER_ROW_OVERHEAD = 16
# Width charged for a fixed-size value (numbers, dates, timestamps, booleans).
_FIXED_WIDTH = 16


def _value_bytes(field: T.StructField):
    dt = field.dataType
    c = F.col(f"`{field.name}`")
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c).cast("long"), F.lit(0))
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)).cast("long"), F.lit(0))
    return F.lit(_FIXED_WIDTH)


def measured_bytes(df: DataFrame) -> int:
    """Bytes held by ``df``: its variable-width values plus a fixed width per row."""
    per_row = F.lit(_PER_ROW_OVERHEAD)
    for field in df.schema.fields:
        per_row = per_row + _value_bytes(field)
    total = df.agg(F.sum(per_row).alias("b")).first()["b"]
    return int(total or 0)


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` is small enough to replicate to every task."""
    return measured_bytes(df) <= max_bytes


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with both sides shuffled by the key and sorted; never broadcast."""
    return left.join(right.hint("merge"), on, how)


def broadcast_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join with ``right`` replicated to every task, in slices of about ``max_bytes``.

    The left side keeps its partitioning: it is not shuffled for the join. It is scanned
    once per slice; a ``right`` within ``max_bytes`` is a single slice.
    """
    slices = max(1, -(-measured_bytes(right) // max_bytes))
    if slices == 1:
        return left.join(F.broadcast(right), on, how)
    part = F.pmod(F.xxhash64(*([on] if isinstance(on, str) else on)), F.lit(slices))
    joined = [
        left.where(part == i).join(F.broadcast(right.where(part == i)), on, how)
        for i in range(slices)
    ]
    return reduce(DataFrame.union, joined)
