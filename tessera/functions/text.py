"""Label expressions: literal text around a value, remainders and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrap_label(value: Column | str, prefix: str, suffix: str = "") -> Column:
    """``prefix`` + value in plain decimal + ``suffix``; a null value gives null."""
    return F.concat(F.lit(prefix), _col(value).cast("string"), F.lit(suffix))


def remainder_label(value: Column | str, prefix: str, divisor: int = 3) -> Column:
    """``prefix`` + remainder of value / divisor, with the sign of the dividend.

    Spark's ``%`` truncates (``-4 % 3`` is ``-1``), unlike ``pmod``.
    """
    return F.concat(F.lit(prefix), (_col(value) % F.lit(divisor)).cast("string"))


def id_file_name(value: Column | str, pattern: str) -> Column:
    """A file name from an integer id, e.g. ``pattern='output_shot_%d.mp4'``."""
    return F.format_string(pattern, _col(value))
