import glob
import os

import pytest
import zstandard
from pyspark.sql import functions as F

from tessera.functions import cipher
from tessera.operators.crypto import decrypt_indexed, encrypt_indexed, head_report
from tessera.operators.indexing import consecutive_index
from tessera.plans import payloads
from tessera.sources.storage import shared_dir
from tessera.sources.tables import SCHEMAS
from tests.oracle import assert_same, duck

CASES = [
    (payloads.byte_length, payloads.BYTE_LENGTH_SQL),
    (payloads.payload_row_index, payloads.PAYLOAD_ROW_INDEX_SQL),
    (payloads.index_bytes_hex, payloads.INDEX_BYTES_HEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_consecutive_index_splits_a_hot_copy_group(spark):
    # A third of the rows are one repeated row; the rest are distinct.
    rows = [(7, "same")] * 3000 + [(i, f"r{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "k long, v string").repartition(5)
    out = consecutive_index(df, [F.col("k").asc(), F.col("v").asc()], partitions=6)
    got = sorted((r["index"], r.k, r.v) for r in out.collect())
    assert [g[0] for g in got] == list(range(len(rows)))
    ordered = [(k, v) for _, k, v in got]
    assert ordered == sorted(rows)
    per_part = out.groupBy(F.spark_partition_id()).count().collect()
    assert max(r[1] for r in per_part) < 3000 + 2000


def test_compress_column_frames(spark, odd):
    rows = payloads.compress_column(spark, odd).collect()
    src = {(r.request_id, r.received_at): r.payload for r in spark.read.parquet(f"{odd}/rpc_payloads.parquet").collect()}
    d = zstandard.ZstdDecompressor()
    assert any(src[(r.request_id, r.received_at)] is None for r in rows)
    for r in rows:
        payload = src[(r.request_id, r.received_at)]
        if payload is None:
            assert r.frame is None and r.raw_bytes is None and r.compressed_bytes is None
            continue
        assert bytes(r.frame[:4]).hex() == "28b52ffd"
        assert d.decompress(bytes(r.frame)) == bytes(payload)
        assert (r.raw_bytes, r.compressed_bytes) == (len(payload), len(r.frame))


@pytest.mark.parametrize("bad", [-1, 4294967296])
def test_index_out_of_range_fails(spark, bad):
    df = spark.createDataFrame([(0,), (bad,)], "index long")
    with pytest.raises(Exception, match="index does not fit 4 bytes"):
        df.select(cipher.index_hex("index")).collect()
    with pytest.raises(Exception, match="index does not fit 4 bytes"):
        encrypt_indexed(df.withColumn("payload", F.lit(b"x")), bytes(32)).collect()


def test_index_hex_edges(spark):
    df = spark.createDataFrame([(0,), (1,), (4294967295,)], "index long")
    assert [r[0] for r in df.select(cipher.index_hex("index")).collect()] == [
        "00000000", "00000001", "ffffffff",
    ]


def test_known_answer(spark):
    df = spark.createDataFrame([(bytes(16),)], "p binary")
    sealed = df.select(cipher.seal("p", bytes(32), F.lit(bytes(12)), b"").alias("s")).first().s
    assert bytes(sealed[12:28]).hex() == "cea7403d4d606b6e074ec5d3baf39d18"
    assert bytes(sealed[28:]).hex() == "d0d1c8a799996bf0265b98b5d48ab919"


def test_nonces(spark, sf):
    rows = payloads.nonce_column(spark, sf).collect()
    nonces = [bytes(r.nonce) for r in rows]
    assert all(len(n) == 12 for n in nonces)
    assert len(set(nonces)) == len(nonces)
    assert len({n[:8] for n in nonces}) == len(nonces)
    assert all(n[8:] == r['index'].to_bytes(4, "big") for n, r in zip(nonces, rows))


def test_protect_and_verify(spark, sf, tmp_path):
    # A made-up key for the test; tampered copies below are corrupted on purpose.
    key, aad = bytes(range(32)), b"made-up associated data for the test"
    stored = payloads.encrypt_payloads(spark, sf, key, aad, output_dir=str(tmp_path / "enc"))
    plain = {r['index']: r.payload for r in payloads.payload_row_index(spark, sf).collect()}
    rows = stored.collect()
    assert sorted(r['index'] for r in rows) == list(range(len(plain)))
    assert len({bytes(r.nonce) for r in rows}) == len(rows)
    for r in rows:
        if plain[r['index']] is None:
            assert r.ciphertext is None
        else:
            assert len(r.ciphertext) == len(plain[r['index']]) + 16
    same = [r for r in rows if plain[r['index']] is not None and len(plain[r['index']]) > 0]
    by_payload = {}
    for r in same:
        by_payload.setdefault(bytes(plain[r['index']]), set()).add(bytes(r.ciphertext))
    repeated = [v for k, v in by_payload.items() if len(v) > 1]
    assert repeated, "identical payloads should give different ciphertexts"

    opened = {r['index']: r for r in decrypt_indexed(stored, key, aad).collect()}
    for i, p in plain.items():
        if p is None:
            assert opened[i].payload is None and opened[i].authentic is None
        else:
            assert opened[i].authentic is True and bytes(opened[i].payload) == bytes(p)

    assert decrypt_indexed(stored, bytes(32), aad).where("authentic").count() == 0
    assert decrypt_indexed(stored, key, b"other").where("authentic").count() == 0
    sample = stored.where("octet_length(ciphertext) > 16").limit(20).collect()
    tampered = []
    for r in sample:
        ct = bytearray(r.ciphertext)
        ct[0] ^= 1
        tampered.append((r['index'], bytes(r.nonce), bytes(ct)))
        nonce = bytearray(r.nonce)
        nonce[0] ^= 1
        tampered.append((r['index'], bytes(nonce), bytes(r.ciphertext)))
        tag = bytearray(r.ciphertext)
        tag[-1] ^= 0x80
        tampered.append((r['index'], bytes(r.nonce), bytes(tag)))
    bad = spark.createDataFrame(tampered, "index long, nonce binary, ciphertext binary")
    got = decrypt_indexed(bad, key, aad).collect()
    assert len(got) == 60 and all(r.authentic is False and r.payload is None for r in got)


@pytest.mark.parametrize("key", [None, b"", b"short"])
def test_encryption_needs_a_whole_key(spark, odd, key):
    from tessera.plans import files

    for job in (payloads.encrypt_column, payloads.encrypt_payloads, payloads.decrypt_column, files.encrypt_compressed_blocks):
        with pytest.raises(ValueError, match="key of 32 bytes"):
            job(spark, odd, key=key)


def test_no_plaintext_stays_on_shared_storage(spark, tmp_path):
    marker = b"made-up plaintext that must not be stored"
    rows = [(f"r{i}", None, "/x", marker + b" %d" % i) for i in range(50)]
    spark.createDataFrame(rows, SCHEMAS["rpc_payloads"]).write.parquet(f"{tmp_path}/in/rpc_payloads.parquet")
    before = set(glob.glob(f"{shared_dir(spark)}/**/*", recursive=True))
    stored = payloads.encrypt_payloads(spark, f"{tmp_path}/in", key=bytes(32))
    assert stored.count() == 50
    new = [f for f in glob.glob(f"{shared_dir(spark)}/**/*", recursive=True) if f not in before and os.path.isfile(f)]
    assert new and not any(marker in open(f, "rb").read() for f in new)


def test_head_report(spark, sf, tmp_path):
    key = bytes(32)  # made-up key for the test
    stored = payloads.encrypt_payloads(spark, sf, key, output_dir=str(tmp_path / "enc"))
    n = stored.count()
    rows = head_report(stored, 10).collect()
    assert sorted(r['index'] for r in rows) == list(range(min(10, n)))
    assert {r.remaining for r in rows} == {max(n - 10, 0)}
    assert all(len(r.nonce_hex) == 24 and r.nonce_hex[-8:] == f"{r['index']:08x}" for r in rows)
    few = head_report(stored.where("index < 3"), 10).collect()
    assert {r.remaining for r in few} == {0} and len(few) == 3
    assert head_report(stored.where("index < 0"), 10).count() == 0


def test_hundred_payload_fixture(spark, tmp_path):
    # Sensor messages made up for the test; every fifth one repeats.
    bodies = [b'{"buoy":%d,"wave_cm":[%d,%d]}' % (i % 5, 40 + i % 5, 90) for i in range(100)]
    df = spark.createDataFrame(list(enumerate(bodies)), "index long, payload binary")
    key, aad = bytes(range(32)), b"made-up-header:v0"  # made up for the test
    stored = encrypt_indexed(df, key, aad=aad)
    stored.write.parquet(str(tmp_path / "enc"))
    stored = spark.read.parquet(str(tmp_path / "enc"))
    rows = stored.collect()
    assert len({bytes(r.nonce) for r in rows}) == 100
    assert len({bytes(r.ciphertext) for r in rows}) == 100
    assert all(bytes(r.nonce)[8:] == r["index"].to_bytes(4, "big") for r in rows)
    assert all(len(r.ciphertext) == len(bodies[r["index"]]) + 16 for r in rows)
    opened = decrypt_indexed(stored, key, aad).collect()
    assert all(r.authentic and bytes(r.payload) == bodies[r["index"]] for r in opened)
    report = head_report(stored, 10).collect()
    assert len(report) == 10 and {r.remaining for r in report} == {90}


def test_numbering_survives_other_file_splits(spark, sf, tmp_path):
    """Between its two scans of the files, a job may lose or gain cores, which changes the splits."""
    from tessera.operators import indexing
    from tessera.plans.payloads import arrival_order

    stored = spark.read.parquet(f"{sf}/rpc_payloads.parquet").select("request_id", "received_at")
    stored.repartition(9).write.parquet(str(tmp_path / "many"))
    many = spark.read.parquet(str(tmp_path / "many"))
    numbered = indexing.consecutive_index_of_files(many, arrival_order())
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.minPartitionNum", "3")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        indexes = sorted(r["index"] for r in numbered.select("index").collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.set("spark.sql.files.openCostInBytes", before)
    assert indexes == list(range(many.count()))
