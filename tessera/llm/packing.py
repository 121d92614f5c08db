"""Pack tokenized documents into training sequences of a fixed length.

Best-two-fit: a sequence is filled greedily with the longest documents that fit. Then
its smallest document gives way to two others that together fill the gap more
tightly. Only how many pieces there are of each length matters for that, at most
one number per length; one filled sequence is repeated for as long as
its lengths last. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import read_tokenizer, word_encoder_of
from tessera.llm.common import number_within, stored, text_udf

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: The more texts are encoded together, the more of their words are the same.
TEXTS_AT_ONCE = 2_500


@dataclass
class Places:
    """Places of pieces: the piece of ``length`` numbered ``first`` goes to ``sequence`` at
    ``offset``, the next ones of that length to the following sequences."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def fill_one(left: np.ndarray, capacity: int) -> list[int]:
    """Lengths of the next sequence; ``left`` counts the pieces of each length that remain."""
    left = left.copy()
    lengths = np.arange(capacity + 1)

    def longest(up_to: int) -> int:
        fitting = np.flatnonzero(left[: up_to + 1])
        return int(fitting[-1]) if len(fitting) else 0

    filled, gap = [], capacity
    while gap and (take := longest(gap)):
        times = min(gap // take, int(left[take]))
        filled += [take] * times
        left[take] -= times
        gap -= take * times
    if gap and len(filled) > 1:
        smallest = filled[-1]
        room = gap + smallest
        # For each first length, the longest second one that still fits beside it.
        present = left[: room + 1] > 0
        best_up_to = np.maximum.accumulate(np.where(present, lengths[: room + 1], 0))
        first = np.flatnonzero(present)
        first = first[2 * first <= room]
        second = best_up_to[room - first]
        pairs = (second > first) | ((second == first) & (left[first] > 1))
        if len(first := first[pairs]):
            sums = first + second[pairs]
            at = int(sums.argmax())
            if sums[at] > smallest:
                filled[-1:] = [int(sums[at] - first[at]), int(first[at])]
    return filled


def plan_places(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Places:
    """Places for all pieces, given how many there are of each length (1 to ``capacity``)."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros_like(left)
    rows, sequence = [], 0
    while left.any():
        filled = fill_one(left, capacity)
        lengths, needs = np.unique(filled, return_counts=True)
        repeats = int((left[lengths] // needs).min())
        offset = 0
        for length in filled:
            rows.append((length, used[length], sequence, offset))
            used[length] += repeats
            offset += length
        left[lengths] -= needs * repeats
        sequence += repeats
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return Places(*table.T)


def tokenized_pieces(
    docs: DataFrame, text: str, keep: list[str], tokenizer: str | None, capacity: int
) -> DataFrame:
    """Encode every whole text, end it with END_OF_DOCUMENT and cut it into pieces.

    Only texts longer than ``capacity`` are cut; all pieces but the first are full.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def prepare() -> object:
        encoder = word_encoder_of(definition.value)

        def cut(ids: bytes) -> dict:
            ids += end
            first = (len(ids) // 4 - 1) % capacity + 1
            edges = [0, *range(4 * first, len(ids) + 1, 4 * capacity)]
            return {"pieces": [
                {"start": a // 4, "length": (b - a) // 4, "ids_crc32": zlib.crc32(ids[a:b])}
                for a, b in zip(edges, edges[1:], strict=False)
            ]}

        return lambda texts: [cut(ids) for ids in encoder.encode(texts)]

    piece = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    udf = text_udf(docs.sparkSession, prepare, [("pieces", pa.list_(piece))],
                   "pieces array<struct<start: long, length: long, ids_crc32: long>>", at_once=TEXTS_AT_ONCE)
    return (
        docs.select(F.struct(*[F.col(c) for c in keep]).alias("row"), udf(text)["pieces"].alias("pieces"))
        .select("row", F.posexplode("pieces").alias("piece", "cut"))
        .select("row", "piece", "cut.*", F.monotonically_increasing_id().alias("piece_id"))
    )


def pack(
    docs: DataFrame, text: str, keep: list[str], tokenizer: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``row`` (a struct of the columns named in ``keep``), piece,
    start, length, ids_crc32, sequence_id and offset. A null or empty text is one piece
    holding the end mark only. Repeated rows are packed each on their own. An empty
    table gives an empty result. Other columns are ignored.
    """
    pieces = stored(tokenized_pieces(docs, text, keep, tokenizer, capacity), "packing")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = plan_places(counts, capacity)
    # One sorted key per place: pieces of a length are numbered from 0, below 2**48.
    keys = places.length * (1 << 48) + places.first

    def look_up(length: pa.Array, number: pa.Array) -> pa.Array:
        key = np.asarray(length) * (1 << 48) + np.asarray(number)
        at = np.searchsorted(keys, key, side="right") - 1
        sequence = places.sequence[at] + key - keys[at]
        return pa.StructArray.from_arrays(
            [pa.array(sequence), pa.array(places.offset[at])], names=["sequence_id", "offset"]
        )

    look_up.__annotations__ = {"length": pa.Array, "number": pa.Array, "return": pa.Array}
    place = F.arrow_udf(look_up, "sequence_id long, offset long")
    numbered = number_within(
        pieces.withColumn("key", F.xxhash64("piece_id")), "length", "key", "number", sum(counts.values())
    )
    return numbered.withColumn("place", place("length", "number")).select(
        "row", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "place.*"
    )
