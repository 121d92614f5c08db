"""Running totals over a whole table, and its division into shares of nearly equal size.

Rows are dealt into buckets by a hash of their key. A window adds up each bucket on its own, and
one small window over the buckets' totals says where each bucket begins. So no task sees the
whole table, and one long row or one frequent value doesn't slow a task down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, key: str, value: str, out: str = "total_before", buckets: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before this one, in an order set by the unique ``key``.

    ``value`` is exact (whole numbers or decimals), at least 0 and never null. ``df`` is read
    twice and must give the same rows both times.
    """
    count = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(count)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    starts = dealt.groupBy("_bucket").agg(F.sum(value).alias("_sum")).select(
        "_bucket", F.coalesce(F.sum("_sum").over(before.orderBy("_bucket")), zero).alias("_start")
    )
    within = F.coalesce(F.sum(value).over(before.partitionBy("_bucket").orderBy(key)), zero)
    return (
        dealt.withColumn("_within", within).join(F.broadcast(starts), "_bucket")
        .withColumn(out, F.col("_start") + F.col("_within")).drop("_bucket", "_within", "_start")
    )


def equal_shares(df: DataFrame, key: str, value: str, shares: int, out: str) -> DataFrame:
    """Add ``out``: each row's share, 0 to ``shares`` - 1, so that the shares' sums of ``value`` are nearly equal.

    A share's sum differs from the total over ``shares`` by at most the greatest single value: it
    takes the rows that begin within its stretch of the running total.
    """
    if shares < 1:
        raise ValueError("at least one share is needed")
    total = float(df.agg(F.sum(value)).first()[0] or 0)
    placed = running_total(df, key, value, "_before")
    share = F.floor(F.col("_before").cast("double") / F.lit(total or 1.0) * shares)
    return placed.withColumn(out, F.least(share, F.lit(shares - 1)).cast("int")).drop("_before")
