"""Encrypting and verifying indexed binary tables with AES-256-GCM.

One caller-supplied 32-byte key and one associated-data value serve a whole
run. Each row gets its own nonce (random prefix plus its index), and nonce and
ciphertext are cut from the same sealed value, so a stored nonce always
belongs to its stored ciphertext. Jobs that keep the result write it once and
read the stored rows back; a later recomputation cannot draw new nonces for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import cipher


def encrypt_indexed(
    indexed: DataFrame,
    key: bytes,
    data_col: str = "payload",
    index_col: str = "index",
    aad: bytes = cipher.DEFAULT_AAD,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``(index, *keep, nonce, ciphertext)``: each value sealed under its own nonce.

    A null value gives a null ciphertext; its row still gets a nonce. An index
    outside 0..2^32-1 fails the job. A key of any other length than 32 bytes is an error.
    """
    if not isinstance(key, (bytes, bytearray)) or len(key) != 32:
        raise ValueError("encryption needs a key of 32 bytes from the caller")
    drawn = cipher.nonce(index_col)
    sealed = indexed.select(
        cipher.checked_index(index_col).alias(index_col),
        *keep,
        cipher.seal(data_col, key, drawn, aad).alias("_sealed"),
    )
    fresh = cipher.nonce(index_col)
    return sealed.select(
        F.col(index_col),
        *keep,
        F.when(F.col("_sealed").isNotNull(), cipher.nonce_of(F.col("_sealed")))
        .otherwise(fresh)
        .alias("nonce"),
        cipher.ciphertext_of(F.col("_sealed")).alias("ciphertext"),
    )


def decrypt_indexed(
    encrypted: DataFrame, key: bytes, aad: bytes = cipher.DEFAULT_AAD, index_col: str = "index"
) -> DataFrame:
    """``(index, payload, authentic)``: plaintext when the tag verifies, else null and false."""
    # Decrypt once per row; the verdict reads the decrypted column.
    opened = encrypted.select(
        F.col(index_col),
        F.col("ciphertext").isNull().alias("_missing"),
        cipher.unseal("nonce", "ciphertext", key, aad).alias("payload"),
    )
    return opened.select(
        F.col(index_col),
        "payload",
        F.when(F.col("_missing"), F.lit(None).cast("boolean"))
        .otherwise(F.col("payload").isNotNull())
        .alias("authentic"),
    )


def head_report(encrypted: DataFrame, n: int = 10, index_col: str = "index") -> DataFrame:
    """Rows with index < n, nonce in hex, and how many other rows there are (never negative)."""
    total: Column = encrypted.select(F.count(F.lit(1))).scalar()
    return encrypted.where(F.col(index_col) < F.lit(n)).select(
        F.col(index_col),
        F.lower(F.hex("nonce")).alias("nonce_hex"),
        F.greatest(total - F.lit(n), F.lit(0)).cast("long").alias("remaining"),
    )
