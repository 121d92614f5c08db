"""Ranges that cover a point, per key, as an equality join.

Points and ranges lie on a line of numbered cells. A range is cut into the fewest aligned pieces
of 1, 2, 4, ... cells, and a point looks for the piece of every size that would hold it. A
range of n cells gives about 2 * log2(n) rows instead of n, and a key with very many ranges
spreads over as many groups as it has pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The largest pieces have 2 ** LEVELS cells; longer ranges have several of these.
LEVELS = 12


def _pieces(first: Column, end: Column) -> Column:
    def piece(level: int, cell: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), cell.alias("cell"))

    single = []
    for level in range(LEVELS):
        # Cells of this size that lie wholly inside the range: from ``left`` up to ``right``.
        left = F.shiftright(first + ((1 << level) - 1), level)
        right = F.shiftright(end, level)
        odd = [(left, left), (right, right - 1)]
        single += [F.when((left < right) & (bound % 2 != 0), piece(level, cell)) for bound, cell in odd]
    left, right = F.shiftright(first + ((1 << LEVELS) - 1), LEVELS), F.shiftright(end, LEVELS)
    largest = F.when(left < right, F.transform(F.sequence(left, F.greatest(left, right - 1)), lambda c: piece(LEVELS, c)))
    return F.concat(F.array_compact(F.array(*single)), F.coalesce(largest, F.array()))


def covering_ranges(points: DataFrame, ranges: DataFrame, key: str, cell: str, first: str, end: str) -> DataFrame:
    """Every pair of a point and a range of the same ``key`` with ``first <= cell < end``, once.

    All three are whole numbers. The result has the columns of both tables, ``key`` once. Empty
    ranges and null keys match nothing.
    """
    sizes = F.array(*[
        F.struct(F.lit(level).alias("level"), F.shiftright(cell, level).alias("cell")) for level in range(LEVELS + 1)
    ])
    looking = points.withColumn("_piece", F.explode(sizes))
    cut = ranges.where(F.col(first) < F.col(end)).withColumn("_piece", F.explode(_pieces(F.col(first), F.col(end))))
    return looking.join(cut, [key, "_piece"]).drop("_piece")
