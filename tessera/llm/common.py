"""Helpers shared by the text jobs: stored intermediates, text UDFs and balanced numbering."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.shipping import ship_to_workers
from tessera.sources.storage import fresh_dir

ROWS_PER_BLOCK = 100_000
#: Bits of one row of a key filter, and most rows: 16 MB in all, however many keys there are.
FILTER_BITS = 32_768
MOST_FILTER_ROWS = 4096
#: Texts of a batch that a Python worker unpacks at a time.
TEXTS_AT_ONCE = 256
#: Folders that ``stored`` has written in each open ``working_tables`` block.
_WORKING: list[list[str]] = []
# What this Python worker keeps between tasks, and the work that it keeps it for.
_KEPT: list = []
_BEGUN: list[str] = []


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of shared storage and read it back.

    Later steps then read fixed rows: a lost executor cannot change a row id, a
    partition number or a random draw that an earlier step has already used.
    """
    path = fresh_dir(df.sparkSession, job)
    if _WORKING:
        _WORKING[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made with ``fresh_dir``, on whatever storage it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete every table that ``stored`` writes inside the block when the block ends.

    Results that read such tables must be written before that, by other means than ``stored``.
    """
    _WORKING.append([])
    try:
        yield
    finally:
        for path in _WORKING.pop():
            remove_stored(spark, path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def per_worker(make: Callable[[str], object]) -> Callable[[str], object]:
    """Let each Python worker keep the last result of ``make`` until it begins other work."""
    kept = lru_cache(maxsize=1)(make)
    _KEPT.append(kept)
    return kept


def begin_work(name: str) -> None:
    """Free what earlier work of another name has left in this Python worker.

    Workers outlive their tasks, so without this the stores of a job's stages would add up.
    """
    if _BEGUN != [name]:
        _BEGUN[:] = [name]
        for kept in _KEPT:
            kept.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


def few_at_once(batch: pa.Array | pa.RecordBatch, rows: int = TEXTS_AT_ONCE) -> Iterator[pa.Array | pa.RecordBatch]:
    """Parts of a batch, so that a worker never holds all its texts as Python objects."""
    return (batch.slice(start, rows) for start in range(0, len(batch), rows))


def text_udf(
    spark: SparkSession,
    prepare: Callable[[], Callable[[list[str | None]], list[dict]]],
    fields: list[tuple[str, pa.DataType]],
    ddl: str,
    at_once: int = TEXTS_AT_ONCE,
) -> Callable[[Column | str], Column]:
    """An Arrow-batched function from a text column to one struct per row.

    ``prepare`` runs once per task and returns the function applied to the texts, ``at_once`` at a time.
    Each text is handled once, even if a later filter or explode uses the result.
    """
    ship_to_workers(spark)
    kind = pa.struct(fields)
    name = f"{prepare.__module__}.{prepare.__qualname__}"

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        begin_work(name)
        each = prepare()
        for batch in batches:
            for part in few_at_once(batch, at_once):
                yield pa.array(each(part.to_pylist()), type=kind)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Spark copies a deterministic call into the filters that it derives, with a Python worker for each copy.
    return F.arrow_udf(run, ddl).asNondeterministic()


def mark_possible(rows: DataFrame, keys: DataFrame, key: str, total: int) -> DataFrame:
    """Add ``possible`` to ``rows``: false only where ``key`` is not among the ``total`` rows of ``keys``.

    Every task gets a bitmap of the hashed keys. Rows that can't find a partner are then told
    before a join would send them through a shuffle. A few others are marked, too, so the join must follow.
    """
    size = min(MOST_FILTER_ROWS, 16 * total // FILTER_BITS + 1)
    place = F.pmod(F.xxhash64(key), F.lit(size * FILTER_BITS)) + 1  # buckets begin at 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = keys.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (
        rows.withColumn("_bucket", bucket).join(F.broadcast(bitmaps), "_bucket", "left")
        .withColumn("possible", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
        .drop("_bucket", "_bits")
    )


def number_within(rows: DataFrame, group: str, key: str, number: str, total: int) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in an order that ``key`` fixes.

    ``key`` is a unique hash of stored values. Each group is cut by ``key`` into
    blocks of bounded size, so that a group holding a third of all rows is still
    numbered by many tasks: a block's first number is the size of the blocks before it.
    """
    spark = rows.sparkSession
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // ROWS_PER_BLOCK))
    cut = rows.withColumn("_block", F.pmod(F.col(key), F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(group, "_block").count()
        .select(group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy(key))
    return (
        cut.withColumn("_inside", inside)
        .join(starts, [group, "_block"])
        .withColumn(number, F.col("_start") + F.col("_inside") - 1)
        .drop("_block", "_inside", "_start")
    )
