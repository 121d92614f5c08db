"""Fixed-size byte blocks read directly from files in storage.

The block scan over a table cuts values that are already rows. Files in
storage can be far larger than one row may hold (Spark values stop at 2 GiB)
and should not be read whole by one task. ``file_blocks`` lists the files with
the ``binaryFile`` source, reading only ``path`` and ``length`` (the content
column is pruned, so no bytes are read). It turns each file into one row per
block offset and deals the offsets round-robin over the cluster, so one huge
file's blocks spread over many tasks. Each task then reads just its byte
ranges. Offsets, not bytes, are what the shuffle moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.shipping import ship_to_workers

BLOCK_SIZE = 50 * 1024 * 1024

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("block_index", T.LongType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("block_bytes", T.LongType(), False),
        T.StructField("data", T.BinaryType(), False),
    ]
)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs

    schema = pa.schema(
        [
            ("path", pa.string()),
            ("block_index", pa.int64()),
            ("offset", pa.int64()),
            ("block_bytes", pa.int64()),
            ("data", pa.binary()),
        ]
    )
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, inner = fs.FileSystem.from_uri(row["path"])
            with filesystem.open_input_file(inner) as handle:
                data = bytes(handle.read_at(row["block_bytes"], row["offset"]))
            if len(data) != row["block_bytes"]:
                raise OSError(f"short read of {row['path']} at {row['offset']}")
            # One block per batch keeps a task's memory to one block.
            yield pa.RecordBatch.from_pylist(
                [dict(row, data=data)], schema=schema
            )


def file_listing(spark: SparkSession, paths: str | list[str], glob: str | None = None) -> DataFrame:
    """``(path, length)`` of every file under ``paths``; file contents are not read."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(paths).select("path", "length")


def file_blocks(
    spark: SparkSession,
    paths: str | list[str],
    block_size: int = BLOCK_SIZE,
    glob: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``(path, block_index, offset, block_bytes, data)`` for every block of every file.

    Block i of a file of L bytes covers ``[i * B, min((i + 1) * B, L))``. Empty
    files give no rows, and a file that disappears or shrinks fails the task.
    """
    if block_size < 1:
        raise ValueError("block size must be at least 1 byte")
    ship_to_workers(spark)
    listing = file_listing(spark, paths, glob).where(F.col("length") > 0)
    count = F.floor((F.col("length") + F.lit(block_size - 1)) / F.lit(block_size)).cast("long")
    offsets = listing.select(
        "path", "length", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias("block_index")
    ).select(
        "path",
        "block_index",
        (F.col("block_index") * F.lit(block_size)).alias("offset"),
        F.least(F.lit(block_size).cast("long"), F.col("length") - F.col("block_index") * F.lit(block_size))
        .alias("block_bytes"),
    )
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return offsets.repartition(parts).mapInArrow(_read_ranges, BLOCK_SCHEMA)
