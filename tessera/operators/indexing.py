"""Consecutive row numbers 0..n-1 in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves the whole table into one
task. Here the table is range-partitioned on the order (plus a unique
tie-breaker, so even a hot group of identical rows can be split between
partitions) and sorted inside each partition. ``monotonically_increasing_id``
then records each row's partition and its position in it. The result is
checkpointed, which freezes the positions: a range partitioner's sampled
bounds may differ between two executions. Per-partition counts (one row per
partition, a bound set by the caller) give each partition's starting offset,
and a broadcast join adds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.storage import materialize

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def consecutive_index(
    df: DataFrame,
    order: Sequence[Column],
    index_col: str = "index",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: 0..n-1 following ``order``; rows tying on ``order`` take any order.

    ``partitions`` sets how many ranges the sort uses (default: the session's
    shuffle partition count).
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = list(order) + [F.col("_tie").asc()]
    ranged = tagged.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    return consecutive_positions(ranged, index_col).drop("_tie")


def consecutive_positions(ranged: DataFrame, index_col: str) -> DataFrame:
    """Number rows 0..n-1 in the order in which ``ranged`` holds them, and store them so."""
    placed = materialize(ranged.withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    numbered = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    index = F.col("_start") + (F.col("_pos").bitwiseAND(F.lit(_POSITION_MASK)))
    return numbered.withColumn(index_col, index.cast("long")).drop("_pos", "_part", "_start")


def consecutive_index_of_files(
    stored: DataFrame, order: Sequence[Column], index_col: str = "index", identity: Sequence[str] = ()
) -> DataFrame:
    """Like ``consecutive_index`` for rows read from files, without storing the rows.

    Only row identities and positions are kept. ``identity`` names columns that are unique
    together; without it ``stored`` must be a file scan, and a row is known by its file and its
    place in it. Neither depends on how a scan splits the files, so the number of cores may change
    between the scans. A row that finds no number, because the files changed, fails the job.
    """
    if identity:
        tagged, ids = stored, list(identity)
    else:
        ids = ["_file", "_row"]
        tagged = stored.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    keys = [*order, *[F.col(name).asc() for name in ids]]
    parts = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = tagged.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select(*ids)
    numbers = consecutive_positions(ranged, index_col)
    changed = F.raise_error(F.lit("files changed while their rows were numbered")).cast("long")
    numbered = tagged.join(numbers, ids, "left").withColumn(index_col, F.coalesce(F.col(index_col), changed))
    return numbered if identity else numbered.drop(*ids)
