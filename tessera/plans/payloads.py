"""Request-payload jobs over ``rpc_payloads``: sizes, compression, numbering, encryption.

Payloads are numbered 0..n-1 in arrival order (``received_at``, then
``request_id`` by its bytes). Retried requests are identical copies and keep
their own numbers. The protection job encrypts every payload with AES-256-GCM
under one caller key and fixed associated data. It stores the result once, so
each stored nonce belongs to its stored ciphertext.

Jobs that need a key take one of 32 bytes from the caller and fail without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import cipher
from tessera.functions.codec import zstd_compress
from tessera.operators.crypto import decrypt_indexed, encrypt_indexed, head_report
from tessera.operators.indexing import consecutive_index_of_files
from tessera.sources.storage import fresh_dir, write_parquet_replacing
from tessera.sources.tables import read_table


def arrival_order():
    """Arrival order: ``received_at``, then ``request_id`` by its bytes."""
    return [F.col("received_at").asc(), F.col("request_id").asc()]


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rpc_payloads")


def byte_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload's size in bytes (not characters); null stays null."""
    return _payloads(spark, data_dir).select(
        "request_id", "received_at", F.octet_length("payload").cast("long").alias("payload_bytes")
    )


def compress_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload compressed alone into one Zstandard frame, with both sizes."""
    framed = _payloads(spark, data_dir).select(
        "request_id", "received_at", "payload", zstd_compress("payload").alias("frame")
    )
    return framed.select(
        "request_id",
        "received_at",
        "frame",
        F.octet_length("payload").cast("long").alias("raw_bytes"),
        F.octet_length("frame").cast("long").alias("compressed_bytes"),
    )


def indexed_payloads(payloads: DataFrame) -> DataFrame:
    """``(index, request_id, received_at, route, payload)`` numbered in arrival order."""
    numbered = consecutive_index_of_files(payloads, arrival_order())
    return numbered.select("index", "request_id", "received_at", "route", "payload")


def payload_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload rows numbered 0..n-1 in arrival order."""
    return indexed_payloads(_payloads(spark, data_dir))


def index_bytes_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payload index as 8 lower-case hex digits; indexes that do not fit fail."""
    indexed = indexed_payloads(_payloads(spark, data_dir))
    return indexed.select("index", cipher.index_hex("index").alias("index_hex"))


def nonce_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 12-byte nonce per indexed payload: 8 random bytes, then the index."""
    indexed = indexed_payloads(_payloads(spark, data_dir))
    return indexed.select("index", cipher.nonce("index").alias("nonce"))


def encrypt_column(
    spark: SparkSession,
    data_dir: str,
    key: bytes,
    aad: bytes = cipher.DEFAULT_AAD,
) -> DataFrame:
    """``(index, nonce, ciphertext)``: every payload sealed under the key, its nonce and ``aad``."""
    indexed = indexed_payloads(_payloads(spark, data_dir))
    return encrypt_indexed(indexed, key, aad=aad)


def encrypt_payloads(
    spark: SparkSession,
    data_dir: str,
    key: bytes,
    aad: bytes = cipher.DEFAULT_AAD,
    output_dir: str | None = None,
) -> DataFrame:
    """The whole protection job: number, draw nonces, encrypt, and store the result once."""
    out = output_dir or fresh_dir(spark, "encrypt_payloads")
    encrypted = encrypt_column(spark, data_dir, key, aad)
    return write_parquet_replacing(encrypted, out)


def decrypt_column(
    spark: SparkSession,
    data_dir: str,
    key: bytes,
    aad: bytes = cipher.DEFAULT_AAD,
) -> DataFrame:
    """Protect the payloads with the caller's key, then decrypt and verify every stored row."""
    return decrypt_indexed(encrypt_payloads(spark, data_dir, key, aad), key, aad)


def encrypted_head_report(spark: SparkSession, data_dir: str, key: bytes, n: int = 10) -> DataFrame:
    """The first ``n`` protected payloads with their nonces in hex, and how many others."""
    return head_report(encrypt_payloads(spark, data_dir, key), n)


# Reference SQL (DuckDB) over the raw tables registered as views, used by tests.
BYTE_LENGTH_SQL = """
SELECT request_id, received_at, CAST(octet_length(payload) AS BIGINT) AS payload_bytes FROM rpc_payloads
"""

PAYLOAD_ROW_INDEX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY received_at, request_id) - 1 AS BIGINT) AS index,
       request_id, received_at, route, payload
FROM rpc_payloads
"""

INDEX_BYTES_HEX_SQL = """
SELECT CAST(i AS BIGINT) AS index, lower(lpad(to_hex(i), 8, '0')) AS index_hex
FROM (SELECT row_number() OVER () - 1 AS i FROM rpc_payloads)
"""
