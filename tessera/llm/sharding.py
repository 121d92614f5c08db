"""Deal rows into shards of exact size by a uniform random permutation.

A shuffle that draws a shard for each row on its own gives uneven shards. Here the
numbers come first: how many rows of each input partition go to each shard follows
the multivariate hypergeometric law, the same as in a uniform permutation cut into
shards. Each partition then permutes its rows and deals them by those numbers, the
rows are exchanged, and each shard permutes what it received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import number_within, stored


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Good items among ``drawn`` taken without replacement from ``good + bad``.

    Inverts the distribution summed outwards from its mode, from exact ratios of
    neighbouring probabilities, so populations of any size can be drawn. Outcomes
    further than 12 standard deviations off, below double precision, are left out.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    total = good + bad
    mode = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    spread = (drawn * (good / total) * (bad / total) * ((total - drawn) / max(total - 1, 1))) ** 0.5
    reach = int(12 * spread) + 30
    first, last = max(low, mode - reach), min(high, mode + reach)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log((good - k) * (drawn - k) / ((k + 1) * (bad - drawn + k + 1)))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return first + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard.

    Row sums are the partitions' counts; column sums differ by at most one.
    """
    rng = np.random.default_rng(seed)
    room = [sum(counts) // shards + (s < sum(counts) % shards) for s in range(shards)]
    matrix = np.zeros((len(counts), shards), dtype=np.int64)
    for p, left in enumerate(counts):
        others = sum(room)
        for s in range(shards):
            others -= room[s]
            matrix[p, s] = taken = draw_hypergeometric(rng, room[s], others, left)
            left -= taken
            room[s] -= taken
    return matrix


def deal_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Give every row a ``shard`` (0 to shards - 1) and a ``slot`` in it (from 0, no gaps).

    Returns ``row`` (a struct of all input columns, whatever their names), ``shard``
    and ``slot``. Shard sizes differ by at most one. Repeated rows and nulls are dealt
    like any others; an empty input gives an empty result. Only one number per input
    partition reaches the driver.
    """
    spark = rows.sparkSession
    placed = stored(
        rows.select(
            F.struct("*").alias("row"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row_id"),
        ),
        "sharding",
    )
    counts = sorted((r["part"], r["count"]) for r in placed.groupBy("part").count().collect())
    total = sum(n for _, n in counts)
    ends = np.cumsum(communication_matrix([n for _, n in counts], shards, seed), axis=1)
    deals = spark.createDataFrame(
        [(part, row.tolist()) for (part, _), row in zip(counts, ends, strict=True)],
        "part int, ends array<long>",
    )
    permuted = number_within(
        placed.withColumn("key", F.xxhash64(F.lit(f"leave {seed}"), "row_id")),
        "part", "key", "place", total,
    )
    dealt = permuted.join(deals, "part").select(
        "row",
        F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"),
        F.xxhash64(F.lit(f"arrive {seed}"), "row_id").alias("key"),
    )
    return number_within(dealt, "shard", "key", "slot", total).select("row", "shard", "slot")


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write dealt rows to one folder per shard, each file a run of consecutive slots."""
    (
        dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
        .select("row.*", "shard", "slot").write.partitionBy("shard").parquet(path)
    )
