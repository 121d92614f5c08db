"""AES-256-GCM column expressions on Spark's built-in ``aes_encrypt``.

Encryption runs in the JVM (no Python UDF). A 12-byte nonce is 8 random bytes
followed by the row's index as an unsigned 32-bit big-endian value, so nonces
of one run never repeat even if the random parts collide. The random part
comes from ``java.util.UUID.randomUUID`` (backed by ``SecureRandom``), hashed
with SHA-256 and cut to 8 bytes. It is drawn per row and per evaluation and is
never seeded. Because a recomputed row would draw a new nonce, callers must
cut nonce and ciphertext from the same sealed value and store them together.

Keys appear as literals in query plans. Set ``spark.sql.redaction.string.regex``
so plan text and logs hide them, and pass keys only from a secret store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NONCE_BYTES = 12
TAG_BYTES = 16
MAX_INDEX = 4294967295  # largest unsigned 32-bit value

# Associated data sent with every request: authenticated, not encrypted.
DEFAULT_AAD = b"cloud-rpc-internal-header:v1.3"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked_index(index: Column | str) -> Column:
    """The index itself; an index below 0 or above 4294967295 fails the job."""
    index = _col(index)
    out_of_range = (index < F.lit(0)) | (index > F.lit(MAX_INDEX))
    message = F.concat(F.lit("index does not fit 4 bytes: "), index.cast("string"))
    return F.when(out_of_range, F.raise_error(message)).otherwise(index)


def index_hex(index: Column | str) -> Column:
    """The index as 8 lower-case hex digits (unsigned 32-bit, big-endian).

    An index outside 0..4294967295 fails the job; it is never truncated or
    wrapped.
    """
    return F.lower(F.lpad(F.hex(checked_index(index)), 8, "0"))


def random_bytes8() -> Column:
    """8 unpredictable bytes, drawn anew for every row and evaluation."""
    draw = F.expr("reflect('java.util.UUID', 'randomUUID')")
    return F.unhex(F.substring(F.sha2(draw.cast("binary"), 256), 1, 16))


def nonce(index: Column | str) -> Column:
    """8 random bytes followed by the index as 4 big-endian bytes."""
    return F.concat(random_bytes8(), F.unhex(index_hex(index)))


def seal(data: Column | str, key: bytes, iv: Column, aad: bytes = DEFAULT_AAD) -> Column:
    """AES-256-GCM of ``data``: ``iv || ciphertext || tag`` in one value; null stays null."""
    if len(key) != 32:
        raise ValueError("AES-256 needs a 32-byte key")
    return F.aes_encrypt(
        _col(data), F.lit(key), F.lit("GCM"), F.lit("DEFAULT"), iv, F.lit(aad)
    )


def nonce_of(sealed: Column) -> Column:
    return F.substring(sealed, 1, NONCE_BYTES)


def ciphertext_of(sealed: Column) -> Column:
    """Ciphertext followed by its 16-byte tag."""
    return F.substring(sealed, NONCE_BYTES + 1, 2147483647)


def unseal(nonce_value: Column | str, ciphertext: Column | str, key: bytes,
           aad: bytes = DEFAULT_AAD) -> Column:
    """The plaintext, or null when the tag does not verify (wrong key, data or bytes)."""
    return F.try_aes_decrypt(
        F.concat(_col(nonce_value), _col(ciphertext)),
        F.lit(key),
        F.lit("GCM"),
        F.lit("DEFAULT"),
        F.lit(aad),
    )
