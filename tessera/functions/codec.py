"""Zstandard frames as column expressions.

Spark has no SQL function for a standalone Zstandard frame, so these are Arrow
batched pandas UDFs around the ``zstandard`` C library: one compressor per
batch, one call per value. Every value becomes one complete, independent frame
(magic bytes ``28 b5 2f fd``, content size in the header) that shares no
dictionary or state with any other value.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tessera.shipping import ship_to_workers

LEVEL = 3


class FrameError(ValueError):
    """A value is not exactly one complete, valid Zstandard frame."""


def _compress_values(values: pd.Series, level: int) -> pd.Series:
    import zstandard

    cctx = zstandard.ZstdCompressor(level=level)
    return values.map(lambda v: None if v is None else cctx.compress(bytes(v)))


def _decompress_one(dctx, frame) -> bytes:
    stream = dctx.decompressobj()
    out = stream.decompress(bytes(frame))
    if not stream.eof:
        raise FrameError("truncated Zstandard frame")
    if stream.unused_data:
        raise FrameError("bytes after the end of the Zstandard frame")
    return out


def _decompress_values(frames: pd.Series, strict: bool) -> pd.Series:
    import zstandard

    dctx = zstandard.ZstdDecompressor()

    def one(frame) -> bytes | None:
        try:
            return None if frame is None else _decompress_one(dctx, frame)
        except (FrameError, zstandard.ZstdError):
            if strict:
                raise
            return None

    return frames.map(one)


def zstd_compress(data: Column | str, level: int = LEVEL) -> Column:
    """Each binary value compressed alone into one Zstandard frame; null stays null."""
    ship_to_workers(SparkSession.active())

    @F.pandas_udf("binary")
    def compress(values: pd.Series) -> pd.Series:
        return _compress_values(values, level)

    return compress(F.col(data) if isinstance(data, str) else data)


def zstd_decompress(frame: Column | str, strict: bool = True) -> Column:
    """The bytes of one complete Zstandard frame; anything else fails the task.

    A truncated frame, trailing bytes after the frame, or bytes that are not a
    frame raise :class:`FrameError` (or the codec's error) rather than returning
    a short result. With ``strict`` off they give null instead. Null stays null.
    """
    ship_to_workers(SparkSession.active())

    @F.pandas_udf("binary")
    def decompress(frames: pd.Series) -> pd.Series:
        return _decompress_values(frames, strict)

    return decompress(F.col(frame) if isinstance(frame, str) else frame)
