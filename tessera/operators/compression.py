"""Block compression of binary tables: cut, compress, measure, decompress, verify.

Files are cut at byte offsets into fixed-size blocks (the last may be short)
and every block is compressed into its own Zstandard frame, so blocks compress
and decompress independently on any executor. Cutting is pure Spark:
``posexplode`` over an array of ``substring`` slices, so a file's bytes are not
copied once per block. Sizes are ``octet_length`` and totals are aggregates.
Round-trip checks compare per-block SHA-256 digests, so verifying a table
shuffles 32 bytes per block rather than the blocks themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.codec import LEVEL, zstd_compress, zstd_decompress

BLOCK_SIZE = 50 * 1024 * 1024


def _ratio(compressed, raw):
    """compressed / raw rounded half-to-even to 3 decimals; null when raw is 0."""
    return F.bround(F.try_divide(compressed.cast("double"), raw.cast("double")), 3)


def block_scan(
    files: DataFrame,
    block_size: int = BLOCK_SIZE,
    path_col: str = "path",
    content_col: str = "content",
) -> DataFrame:
    """``(path, block_index, offset, block_bytes, data)``: one row per block of every file.

    Block i covers bytes ``[i * B, min((i + 1) * B, L))``. Cuts ignore lines and
    characters. An empty file gives no rows.
    """
    if block_size < 1:
        raise ValueError("block size must be at least 1 byte")
    # A value holds less than 2**31 bytes, so any larger block size also gives one block.
    block_size = min(block_size, 2**31 - 1)
    content = F.col(content_col)
    size = F.octet_length(content).cast("long")
    count = F.floor((size + F.lit(block_size - 1)) / F.lit(block_size)).cast("int")
    indexes = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )
    slices = F.transform(
        indexes, lambda i: F.substring(content, i * F.lit(block_size) + 1, F.lit(block_size))
    )
    blocks = files.select(F.col(path_col).alias("path"), F.posexplode(slices).alias("pos", "data"))
    return blocks.select(
        "path",
        F.col("pos").cast("long").alias("block_index"),
        (F.col("pos").cast("long") * F.lit(block_size)).alias("offset"),
        F.octet_length("data").cast("long").alias("block_bytes"),
        "data",
    )


def compress_blocks(blocks: DataFrame, level: int = LEVEL) -> DataFrame:
    """``(path, block_index, frame, raw_bytes, compressed_bytes)``: one frame per block."""
    framed = blocks.select("path", "block_index", "data", zstd_compress("data", level).alias("frame"))
    return framed.select(
        "path",
        "block_index",
        "frame",
        F.octet_length("data").cast("long").alias("raw_bytes"),
        F.octet_length("frame").cast("long").alias("compressed_bytes"),
    )


def decompress_frames(frames: DataFrame) -> DataFrame:
    """``(path, block_index, data)``: each frame decompressed alone; invalid frames fail."""
    return frames.select("path", "block_index", zstd_decompress("frame").alias("data"))


def compression_totals(frames: DataFrame) -> DataFrame:
    """One row: block count, raw and compressed byte totals, and their ratio."""
    totals = frames.agg(
        F.count(F.lit(1)).alias("block_count"),
        F.coalesce(F.sum("raw_bytes"), F.lit(0)).cast("long").alias("raw_bytes"),
        F.coalesce(F.sum("compressed_bytes"), F.lit(0)).cast("long").alias("compressed_bytes"),
    )
    return totals.withColumn("ratio", _ratio(F.col("compressed_bytes"), F.col("raw_bytes")))


def compression_by_file(files: DataFrame, frames: DataFrame) -> DataFrame:
    """Per file (empty files included): blocks, raw and compressed bytes, and ratio."""
    per_path = frames.groupBy("path").agg(
        F.count(F.lit(1)).alias("block_count"),
        F.sum("raw_bytes").alias("raw_bytes"),
        F.sum("compressed_bytes").alias("compressed_bytes"),
    )
    joined = files.select("path").join(per_path, "path", "left")
    raw = F.coalesce(F.col("raw_bytes"), F.lit(0)).cast("long")
    packed = F.coalesce(F.col("compressed_bytes"), F.lit(0)).cast("long")
    return joined.select(
        "path",
        F.coalesce(F.col("block_count"), F.lit(0)).cast("long").alias("block_count"),
        raw.alias("raw_bytes"),
        packed.alias("compressed_bytes"),
        _ratio(packed, raw).alias("ratio"),
    )


def roundtrip_check(files: DataFrame, frames: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per file: does decompressing its frames in block order give its content back?

    ``(path, length, block_count, reassembled_bytes, matches)``. Each frame is
    decompressed and its SHA-256 compared with the digest of the expected slice
    of the file at the same block index. A file matches when every expected
    block has an equal decompressed block, no frame is left over, and the
    decompressed sizes add up to the file's length.
    """
    got = decompress_frames(frames).select(
        "path",
        "block_index",
        F.octet_length("data").cast("long").alias("got_bytes"),
        F.sha2("data", 256).alias("got_digest"),
    )
    want = block_scan(files, block_size).select(
        "path",
        "block_index",
        F.col("block_bytes").alias("want_bytes"),
        F.sha2("data", 256).alias("want_digest"),
    )
    paired = got.join(want, ["path", "block_index"], "full_outer")
    per_path = paired.groupBy("path").agg(
        F.count("got_digest").alias("block_count"),
        F.coalesce(F.sum("got_bytes"), F.lit(0)).alias("reassembled_bytes"),
        F.coalesce(F.sum("want_bytes"), F.lit(0)).alias("content_bytes"),
        F.bool_and(
            F.coalesce(F.col("got_digest") == F.col("want_digest"), F.lit(False))
        ).alias("blocks_equal"),
    )
    # The file side needs no content: its byte count is the sum of its expected blocks.
    joined = files.select("path", "length").join(per_path, "path", "left")
    reassembled = F.coalesce(F.col("reassembled_bytes"), F.lit(0)).cast("long")
    content_bytes = F.coalesce(F.col("content_bytes"), F.lit(0)).cast("long")
    return joined.select(
        "path",
        F.col("length"),
        F.coalesce(F.col("block_count"), F.lit(0)).cast("long").alias("block_count"),
        reassembled.alias("reassembled_bytes"),
        (F.coalesce(F.col("blocks_equal"), F.lit(True)) & (reassembled == content_bytes)).alias(
            "matches"
        ),
    )


def restore_check(files: DataFrame, blocks: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Join restored blocks to whole files again and compare each with the original.

    ``blocks`` holds path, block_index and data, null where a frame was bad. Returns one row per
    file: ``(path, block_count, bad_blocks, restored_bytes, sha256, intact)``. A file with a
    missing or bad block has no restored bytes and is not intact.
    """
    size = F.octet_length("content").cast("long")
    whole = files.select(
        "path", F.ceil(size / F.lit(block_size)).cast("long").alias("block_count"),
        size.alias("length"), F.sha2("content", 256).alias("original"),
    )
    # A restored file is no longer than the table value it came from.
    joined = blocks.where("data IS NOT NULL").groupBy("path").agg(
        F.count(F.lit(1)).alias("good"),
        F.array_sort(F.collect_list(F.struct("block_index", "data"))).alias("parts"),
    ).select("path", "good", F.aggregate(
        "parts", F.lit(b""), lambda whole, part: F.concat(whole, part["data"])).alias("joined")
    ).select("path", "good", F.octet_length("joined").cast("long").alias("restored"),
             F.sha2("joined", 256).alias("digest"))
    both = whole.join(joined, "path", "left").withColumn(
        "bad_blocks", F.col("block_count") - F.coalesce("good", F.lit(0)))
    complete = F.col("bad_blocks") == 0
    restored = F.coalesce("restored", F.lit(0).cast("long"))
    digest = F.coalesce("digest", F.sha2(F.lit(b""), 256))
    return both.select(
        "path", "block_count", "bad_blocks",
        F.when(complete, restored).alias("restored_bytes"),
        F.when(complete, digest).alias("sha256"),
        F.coalesce(complete & (restored == F.col("length")) & (digest == F.col("original")),
                   F.lit(False)).alias("intact"),
    )
