"""Raw-file jobs over ``raw_files``: block scan, block compression, sizes, checks, transfer.

Each file's bytes are cut into blocks of B bytes (default 50 MiB) and each
block is compressed at Zstandard level 3 into its own frame. Frames are
returned as a table, never only printed. The transfer job numbers the frames
in (path, block_index) order and encrypts each frame under one run key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import cipher
from tessera.functions.codec import zstd_decompress
from tessera.functions.records import json_object, text_member, whole_number
from tessera.operators import compression as c
from tessera.operators.crypto import encrypt_indexed
from tessera.operators.indexing import consecutive_index_of_files
from tessera.sources.storage import fresh_dir, input_dir, materialize, write_parquet_replacing
from tessera.sources.tables import read_table
from tessera.sources.versions import replace_tables

BLOCK_SIZE = c.BLOCK_SIZE


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_files")


def binary_block_scan(
    spark: SparkSession, data_dir: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Every file's bytes cut into fixed-size blocks numbered from zero."""
    return c.block_scan(_files(spark, data_dir), block_size)


def compress_files(spark: SparkSession, data_dir: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """One independent Zstandard frame per block, with raw and compressed sizes."""
    return c.compress_blocks(c.block_scan(_files(spark, data_dir), block_size))


def compression_stats(
    spark: SparkSession, data_dir: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Block count, raw and compressed byte totals and their ratio over all files."""
    return c.compression_totals(compress_files(spark, data_dir, block_size))


def compression_stats_by_file(
    spark: SparkSession, data_dir: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Per file, empty files included: blocks, raw and compressed bytes, ratio."""
    files = _files(spark, data_dir)
    return c.compression_by_file(files, compress_files(spark, data_dir, block_size))


def file_kind(path):
    """The lower-case extension after a file name's last dot, or '' when there is none."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))


def compression_by_file_kind(
    spark: SparkSession, data_dir: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Per file kind (extension): files, raw and compressed bytes, and their ratio.

    Shows which kinds of raw files are worth compressing.
    """
    per_file = compression_stats_by_file(spark, data_dir, block_size)
    totals = per_file.groupBy(file_kind(F.col("path")).alias("kind")).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("raw_bytes").cast("long").alias("raw_bytes"),
        F.sum("compressed_bytes").cast("long").alias("compressed_bytes"),
    )
    ratio = F.bround(F.try_divide(F.col("compressed_bytes").cast("double"), F.col("raw_bytes")), 3)
    return totals.withColumn("ratio", ratio)


def decompress_column(
    spark: SparkSession, data_dir: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """The compressed frames turned back into their blocks."""
    return c.decompress_frames(compress_files(spark, data_dir, block_size))


def file_roundtrip_check(
    spark: SparkSession, data_dir: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Whether every file survives block compression and reassembly byte for byte."""
    files = _files(spark, data_dir)
    frames = compress_files(spark, data_dir, block_size)
    return c.roundtrip_check(files, frames, block_size)


def encrypt_compressed_blocks(
    spark: SparkSession,
    data_dir: str,
    key: bytes,
    aad: bytes = cipher.DEFAULT_AAD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Frames numbered in (path, block_index) order, each encrypted for transfer."""
    frames = compress_files(spark, data_dir, block_size)
    order = [F.col("path").asc(), F.col("block_index").asc()]
    numbered = consecutive_index_of_files(frames, order, identity=["path", "block_index"])
    return encrypt_indexed(
        numbered,
        key,
        data_col="frame",
        aad=aad,
        keep=("path", "block_index"),
    )


def restored_blocks(encrypted: DataFrame, key: bytes, aad: bytes = cipher.DEFAULT_AAD) -> DataFrame:
    """``(path, block_index, data)`` of encrypted frames; data is null where a frame is bad."""
    frame = cipher.unseal("nonce", "ciphertext", key, aad)
    return encrypted.select("path", "block_index", zstd_decompress(frame, strict=False).alias("data"))


def restore_encrypted_files(
    spark: SparkSession,
    data_dir: str,
    key: bytes,
    aad: bytes = cipher.DEFAULT_AAD,
    block_size: int = BLOCK_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Recover every raw file from its encrypted blocks with the caller's key and check it.

    The restored blocks are kept in ``output_dir`` as a table of path, block_index and data.
    """
    encrypted = encrypt_compressed_blocks(spark, data_dir, key, aad, block_size)
    sent = write_parquet_replacing(encrypted, fresh_dir(spark, "encrypted_blocks"))
    out = output_dir or fresh_dir(spark, "restored_blocks")
    restored = write_parquet_replacing(restored_blocks(sent, key, aad), out)
    return c.restore_check(_files(spark, data_dir), restored, block_size)


def file_lines(files: DataFrame) -> DataFrame:
    """``(path, line_number, bytes)``: every line of every file, without its line feed."""
    # In Latin-1 every byte is one character, so cutting the text keeps bytes that aren't UTF-8.
    lines = F.split(F.decode("content", "ISO-8859-1"), "\n")
    # What follows the last line feed is a line only if there is something.
    count = F.size(lines) - F.when(F.element_at(lines, -1) == "", 1).otherwise(0)
    cut = files.select("path", F.posexplode(F.slice(lines, F.lit(1), count)).alias("at", "line"))
    return cut.select(
        "path", (F.col("at") + 1).cast("long").alias("line_number"), F.encode("line", "ISO-8859-1").alias("bytes")
    )


def parsed_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed events of the good lines, and the bad lines as they are; blank lines are in neither."""
    record = json_object(F.try_validate_utf8(F.col("bytes").cast("string")))
    parsed = lines.withColumn("record", record).select(
        "path", "line_number", "bytes",
        F.timestamp_millis(whole_number("record", "ts", 13)).alias("event_time"),
        whole_number("record", "user", 13).alias("user_id"), text_member("record", "type").alias("event_type"),
        whole_number("record", "pos_ms", 13).alias("position_ms"), text_member("record", "cdn").alias("cdn"),
    )
    fields = ["event_time", "user_id", "event_type", "position_ms", "cdn"]
    good = F.lit(True)
    for name in fields:
        good = good & F.col(name).isNotNull()
    # Stored once: both tables read it. A filter on the parsed fields would move below them and
    # parse a line again for every field that it tests.
    stored = materialize(parsed.withColumn("bytes", F.when(~good, F.col("bytes"))))
    blank = F.translate(F.decode("bytes", "ISO-8859-1"), " \t\r", "") == ""
    return stored.where(good).drop("bytes"), stored.where(~good & ~blank).select("path", "line_number", "bytes")


def event_log_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the JSON-lines event logs into the tables ``events`` and ``quarantine``, replaced together."""
    logs = _files(spark, data_dir).where(F.col("path").endswith(".jsonl"))
    events, bad = parsed_events(file_lines(logs))
    out = output_dir or input_dir(spark, "event_logs", data_dir)
    return replace_tables(spark, out, {"events": events, "quarantine": bad})["events"]
