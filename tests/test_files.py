import math
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from tessera.functions.cipher import unseal
from tessera.operators import compression as c
from tessera.plans import files


def _contents(spark, data_dir):
    return {r.path: bytes(r.content) for r in spark.read.parquet(f"{data_dir}/raw_files.parquet").collect()}


@pytest.mark.parametrize("block", [1, 7, 1024, 50 * 1024 * 1024])
def test_blocks_reassemble_exactly(spark, odd, block):
    contents = _contents(spark, odd)
    rows = files.binary_block_scan(spark, odd, block).collect()
    by_path = {}
    for r in rows:
        assert r.offset == r.block_index * block
        assert r.block_bytes == len(r.data)
        by_path.setdefault(r.path, []).append((r.block_index, bytes(r.data)))
    for path, content in contents.items():
        blocks = sorted(by_path.get(path, []))
        assert [i for i, _ in blocks] == list(range(math.ceil(len(content) / block)))
        assert all(len(d) == block for _, d in blocks[:-1])
        assert b"".join(d for _, d in blocks) == content
    assert any(len(v) == 0 for v in contents.values()), "odd data should hold an empty file"


def _files_df(spark, items):
    return spark.createDataFrame(
        [(p, None, len(b), b) for p, b in items],
        "path string, modification_time timestamp, length long, content binary",
    )


def test_made_cases(spark):
    rnd = random.Random(5)
    text = (b"the same line of text again\n" * 100)[:2500]
    noise = bytes(rnd.randrange(256) for _ in range(2048))
    accents = "é".encode() * 700  # 2-byte characters straddle every 1024-byte cut
    df = _files_df(spark, [("text", text), ("noise", noise), ("accents", accents), ("empty", b"")])
    blocks = {(r.path, r.block_index): r.block_bytes for r in c.block_scan(df, 1024).collect()}
    assert [blocks[("text", i)] for i in range(3)] == [1024, 1024, 452]
    assert sorted(k for k in blocks if k[0] == "noise") == [("noise", 0), ("noise", 1)]
    stats = {r.path: r for r in c.compression_by_file(df, c.compress_blocks(c.block_scan(df, 1024))).collect()}
    assert stats["text"].ratio < 1 and stats["noise"].ratio > 1
    assert (stats["empty"].block_count, stats["empty"].raw_bytes, stats["empty"].compressed_bytes) == (0, 0, 0)
    assert stats["empty"].ratio is None
    check = {r.path: r.matches for r in c.roundtrip_check(df, c.compress_blocks(c.block_scan(df, 1024)), 1024).collect()}
    assert check == {"text": True, "noise": True, "accents": True, "empty": True}


def test_frames_decompress_alone(spark, odd):
    frames = files.compress_files(spark, odd, 1024).collect()
    d = zstandard.ZstdDecompressor()
    blocks = {(r.path, r.block_index): bytes(r.data) for r in files.binary_block_scan(spark, odd, 1024).collect()}
    assert len(frames) == len(blocks)
    for r in frames:
        assert bytes(r.frame[:4]).hex() == "28b52ffd"
        assert d.decompress(bytes(r.frame)) == blocks[(r.path, r.block_index)]
        assert (r.raw_bytes, r.compressed_bytes) == (len(blocks[(r.path, r.block_index)]), len(r.frame))


def test_decompress_column_equals_blocks(spark, odd):
    got = files.decompress_column(spark, odd, 4096)
    want = files.binary_block_scan(spark, odd, 4096).select("path", "block_index", "data")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_broken_frames_fail(spark):
    # Frames truncated, doubled or replaced on purpose for the test.
    good = zstandard.ZstdCompressor(level=3).compress(b"abc" * 100)
    for bad in (good[:-2], good + good, b"not a frame"):
        df = spark.createDataFrame([("p", 0, bad)], "path string, block_index long, frame binary")
        with pytest.raises(Exception):
            c.decompress_frames(df).collect()


def test_totals_agree(spark, sf):
    stats = files.compression_stats(spark, sf, 65536).first()
    raw_total = spark.read.parquet(f"{sf}/raw_files.parquet").agg(F.sum("length")).first()[0]
    assert stats.raw_bytes == raw_total
    per_file = files.compression_stats_by_file(spark, sf, 65536).collect()
    assert sum(r.compressed_bytes for r in per_file) == stats.compressed_bytes
    assert sum(r.block_count for r in per_file) == stats.block_count
    assert stats.ratio == round(stats.compressed_bytes / stats.raw_bytes, 3)


def test_no_blocks_gives_null_ratio(spark):
    empty = _files_df(spark, [("empty", b"")])
    row = c.compression_totals(c.compress_blocks(c.block_scan(empty, 10))).first()
    assert (row.block_count, row.raw_bytes, row.compressed_bytes, row.ratio) == (0, 0, 0, None)


def test_roundtrip_check(spark, sf):
    rows = files.file_roundtrip_check(spark, sf, 65536).collect()
    contents = _contents(spark, sf)
    assert {r.path for r in rows} == set(contents)
    for r in rows:
        assert r.matches is True
        assert r.reassembled_bytes == r.length == len(contents[r.path])
        assert r.block_count == math.ceil(r.length / 65536)


def test_roundtrip_check_catches_swapped_frames(spark):
    df = _files_df(spark, [("a", b"0123456789" * 3)])
    frames = c.compress_blocks(c.block_scan(df, 10))
    swapped = frames.withColumn(
        "block_index",
        F.when(F.col("block_index") == 0, 1).when(F.col("block_index") == 1, 0).otherwise(F.col("block_index")),
    )
    assert c.roundtrip_check(df, swapped, 10).first().matches is True  # equal blocks swap harmlessly
    df2 = _files_df(spark, [("a", b"abcdefghij0123456789")])
    frames2 = c.compress_blocks(c.block_scan(df2, 10))
    swapped2 = frames2.withColumn("block_index", 1 - F.col("block_index"))
    assert c.roundtrip_check(df2, swapped2, 10).first().matches is False
    missing = frames2.where("block_index = 0")
    r = c.roundtrip_check(df2, missing, 10).first()
    assert (r.matches, r.block_count, r.reassembled_bytes) == (False, 1, 10)


def test_encrypted_blocks_open_to_blocks(spark, odd):
    key = bytes(range(32))  # made-up key for the test
    enc = files.encrypt_compressed_blocks(spark, odd, key=key, block_size=1024)
    rows = enc.select("*", unseal("nonce", "ciphertext", key).alias("frame")).collect()
    blocks = {(r.path, r.block_index): bytes(r.data) for r in files.binary_block_scan(spark, odd, 1024).collect()}
    d = zstandard.ZstdDecompressor()
    order = sorted(blocks, key=lambda k: (k[0].encode(), k[1]))
    assert [(r.path, r.block_index) for r in sorted(rows, key=lambda r: r["index"])] == order
    assert len({bytes(r.nonce) for r in rows}) == len(rows)
    for r in rows:
        assert d.decompress(bytes(r.frame)) == blocks[(r.path, r.block_index)]
        assert len(r.ciphertext) == len(r.frame) + 16


def test_file_blocks_read_ranges_from_storage(spark, tmp_path):
    from tessera.sources.blocks import file_blocks

    rnd = random.Random(9)
    contents = {
        "big.bin": bytes(rnd.randrange(256) for _ in range(300_001)),
        "text.log": ("línea de registro\n" * 500).encode(),
        "empty.log": b"",
        "one.bin": b"x",
    }
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, data in contents.items():
        (folder / name).write_bytes(data)
    for block in (1000, 65536, 10_000_000):
        rows = file_blocks(spark, str(folder), block_size=block).collect()
        by_name = {}
        for r in rows:
            assert r.offset == r.block_index * block and r.block_bytes == len(r.data)
            by_name.setdefault(r.path.rsplit("/", 1)[-1], []).append((r.block_index, bytes(r.data)))
        assert "empty.log" not in by_name
        for name, data in contents.items():
            parts = sorted(by_name.get(name, []))
            assert [i for i, _ in parts] == list(range(math.ceil(len(data) / block)))
            assert b"".join(d for _, d in parts) == data
    # The same blocks as the table scan over the same bytes.
    table = _files_df(spark, [(f"file:{folder}/{n}", d) for n, d in contents.items()])
    want = c.block_scan(table, 4096).select("path", "block_index", "data")
    got = file_blocks(spark, str(folder), 4096).select("path", "block_index", "data")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_compression_by_file_kind_adds_up(spark, sf):
    kinds = {r.kind: r for r in files.compression_by_file_kind(spark, sf, 65536).collect()}
    per_file = files.compression_stats_by_file(spark, sf, 65536).collect()
    assert sum(r.file_count for r in kinds.values()) == len(per_file)
    assert sum(r.raw_bytes for r in kinds.values()) == sum(r.raw_bytes for r in per_file)
    assert sum(r.compressed_bytes for r in kinds.values()) == sum(r.compressed_bytes for r in per_file)
    assert all(r.ratio is None or r.ratio == round(r.compressed_bytes / r.raw_bytes, 3) for r in kinds.values())
    assert "jsonl" in kinds and kinds["jsonl"].ratio < 1


def test_missing_file_fails(spark, tmp_path):
    from tessera.sources.blocks import file_blocks

    with pytest.raises(Exception):
        file_blocks(spark, str(tmp_path / "absent"), 1024).collect()


@pytest.mark.parametrize("block", [2**31 - 1, 2**31, 2**32])
def test_blocks_larger_than_any_value(spark, block):
    df = _files_df(spark, [("a", b"xyz"), ("empty", b"")])
    rows = [(r.path, r.block_index, r.offset, bytes(r.data)) for r in c.block_scan(df, block).collect()]
    assert rows == [("a", 0, 0, b"xyz")]


def test_encrypted_files_are_restored(spark, odd):
    import hashlib

    key = bytes(range(32))  # made-up key for the test
    raw = {r.path: bytes(r.content) for r in spark.read.parquet(f"{odd}/raw_files.parquet").collect()}
    for r in files.restore_encrypted_files(spark, odd, key, block_size=1000).collect():
        content = raw.pop(r.path)
        assert (r.block_count, r.bad_blocks, r.restored_bytes) == (math.ceil(len(content) / 1000), 0, len(content))
        assert r.sha256 == hashlib.sha256(content).hexdigest() and r.intact is True
    assert not raw


def test_a_damaged_frame_spoils_only_its_own_file(spark, odd, tmp_path):
    key = bytes(range(32))  # made-up key for the test; one frame below is corrupted on purpose
    files.encrypt_compressed_blocks(spark, odd, key, block_size=1000).write.parquet(str(tmp_path / "sent"))
    sent, source = spark.read.parquet(str(tmp_path / "sent")), files._files(spark, odd)
    hit = sent.agg(F.min("path")).first()[0]
    broken = F.when((F.col("path") == hit) & (F.col("block_index") == 0), F.reverse(F.hex("ciphertext")).cast("binary"))
    damaged = sent.withColumn("ciphertext", F.coalesce(broken, "ciphertext"))
    rows = c.restore_check(source, files.restored_blocks(damaged, key), 1000).collect()
    assert {r.path for r in rows if not r.intact} == {hit}
    assert [(r.bad_blocks, r.restored_bytes, r.sha256) for r in rows if r.path == hit] == [(1, None, None)]
    wrong = c.restore_check(source, files.restored_blocks(sent, bytes(32)), 1000)
    assert wrong.where("bad_blocks != block_count OR intact != (block_count = 0)").count() == 0
