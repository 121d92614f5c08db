"""Scores of a large graph in blocks of vertices, for jobs of many rounds.

Vertices are dealt into blocks and numbered inside them. A block's scores are one row that
holds them as packed doubles, and so are its outgoing links. A round is then a join of a few
rows, one message from each block to each other, and a sum by block: Spark moves the packed
messages, and tasks work on whole arrays instead of one row per link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.shipping import ship_to_workers

#: The number of blocks is the square root of the number of vertices divided by this, so that neither
#: the blocks' sizes nor the messages' number grows as fast as the graph.
ROOT_PER_BLOCK = 20

_SCORES = pa.schema([("block", pa.int64()), ("score", pa.binary())])
_LINKS = pa.schema([
    ("block", pa.int64()), ("source", pa.binary()), ("weight", pa.binary()),
    ("start", pa.binary()), ("target_block", pa.binary()), ("target", pa.binary()),
])
_MESSAGES = pa.schema([
    ("block", pa.int64()), ("sender", pa.int64()), ("target", pa.binary()), ("share", pa.binary()),
    ("previous", pa.binary()),
])


def place_vertices(vertices: DataFrame, n: int) -> DataFrame:
    """Each distinct vertex with its block and its place there, from 0 without gaps."""
    blocks = int(n**0.5 / ROOT_PER_BLOCK) + 1
    dealt = vertices.select("node_id").distinct().withColumn("block", F.pmod(F.xxhash64("node_id"), F.lit(blocks)))
    place = F.row_number().over(Window.partitionBy("block").orderBy("node_id")) - 1
    return dealt.withColumn("place", place)


def pack_links(links: DataFrame, places: DataFrame) -> DataFrame:
    """One row per block with the links of its vertices, ordered by target.

    ``links`` has rows of src, dst and weight. ``start`` is the first link of each distinct target.
    """
    ship_to_workers(links.sparkSession)
    sources = places.select(F.col("node_id").alias("src"), "block", F.col("place").alias("source"))
    targets = places.select(
        F.col("node_id").alias("dst"), F.col("block").alias("target_block"), F.col("place").alias("target")
    )
    placed = links.join(sources, "src").join(targets, "dst").select(
        "block", "source", "weight", "target_block", "target"
    )
    # Blocks without links have a row too.
    empty = places.select("block").distinct().select("block", *[
        F.lit(None).cast(placed.schema[name].dataType).alias(name) for name in placed.columns[1:]
    ])

    def pack(rows: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py()
        source, weight, target_block, target = (c.to_numpy() for c in rows.drop(["block"]).drop_null().columns)
        order = np.lexsort((source, target, target_block))
        target_block, target = target_block[order], target[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(target_block) != 0) | (np.diff(target) != 0)
        packed = [
            source[order].astype(np.int32), weight[order].astype(float), np.flatnonzero(new),
            target_block[new].astype(np.int64), target[new].astype(np.int32),
        ]
        return pa.Table.from_pylist(
            [dict(zip(_LINKS.names, [block, *[part.tobytes() for part in packed]], strict=True))], _LINKS
        )

    return placed.unionByName(empty).groupBy("block").applyInArrow(
        pack, "block long, source binary, weight binary, start binary, target_block binary, target binary"
    )


def even_scores(places: DataFrame, score: float) -> DataFrame:
    """The same score for every vertex, in blocks."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [{"block": r["block"], "score": np.full(r["count"], score).tobytes()} for r in batch.to_pylist()], _SCORES
            )

    return places.groupBy("block").count().mapInArrow(fill, "block long, score binary")


def block_round(scores: DataFrame, links: DataFrame, damping: float, base: float, hash_join_scores: bool) -> DataFrame:
    """``base + damping * (sum of incoming shares)`` for every vertex, in blocks.

    The result also holds the scores before the round as ``previous``, and as ``moved`` the most
    that a score of the block has moved.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                block = row["block"]
                messages = [{"block": block, "sender": block, "previous": row["score"]}]
                start, to = np.frombuffer(row["start"], np.int64), np.frombuffer(row["target_block"], np.int64)
                if len(start):
                    shares = np.frombuffer(row["score"])[np.frombuffer(row["source"], np.int32)]
                    # A target's shares are summed before they are sent, so a hub gets one from each block.
                    shares = np.add.reduceat(shares * np.frombuffer(row["weight"]), start)
                    target = np.frombuffer(row["target"], np.int32)
                    cuts = [0, *(np.flatnonzero(np.diff(to)) + 1).tolist(), len(to)]
                    messages += [
                        {"block": int(to[a]), "sender": block, "target": target[a:b].tobytes(), "share": shares[a:b].tobytes()}
                        for a, b in zip(cuts, cuts[1:], strict=False)
                    ]
                yield pa.RecordBatch.from_pylist(messages, _MESSAGES)

    def receive(rows: pa.Table) -> pa.Table:
        # In the senders' order, so that a rerun adds up to the same last digit.
        rows = rows.sort_by("sender")
        held = rows["previous"].drop_null()[0].as_py()
        previous = np.frombuffer(held)
        target = np.frombuffer(b"".join(rows["target"].drop_null().to_pylist()), np.int32)
        share = np.frombuffer(b"".join(rows["share"].drop_null().to_pylist()))
        score = base + damping * np.bincount(target, share, len(previous))
        return pa.table({
            "block": rows["block"][:1], "score": pa.array([score.tobytes()], pa.binary()),
            "previous": pa.array([held], pa.binary()), "moved": [float(np.abs(score - previous).max())],
        })

    senders = scores.select("block", "score")
    if hash_join_scores:
        senders = senders.hint("shuffle_hash")
    messages = links.join(senders, "block").mapInArrow(
        send, "block long, sender long, target binary, share binary, previous binary"
    )
    return messages.groupBy("block").applyInArrow(
        receive, "block long, score binary, previous binary, moved double"
    )


def extrapolate(rounds: list[DataFrame]) -> DataFrame:
    """The mix of the rounds' scores that a further round should move least, in blocks.

    ``rounds`` are results of :func:`block_round`, newest first. A round is an affine map, so mixing
    scores with weights that add up to 1 mixes their moves alike. The weights minimise the squared
    moves; the driver only sees the sums of that small system. A mix whose moves add up to more than
    the newest round's is not used, so the total move shrinks every time.
    """
    newest, *older = rounds
    if not older:
        return newest.select("block", "score")
    size = len(older)
    joined = newest.select("block", F.col("score").alias("s0"), F.col("previous").alias("p0"))
    for i, past in enumerate(older, 1):
        joined = joined.join(
            past.select("block", F.col("score").alias(f"s{i}"), F.col("previous").alias(f"p{i}")), "block"
        )

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each block with its scores and their moves, one line per round."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                scores = np.array([np.frombuffer(row[f"s{k}"]) for k in range(size + 1)])
                yield row["block"], scores, scores - [np.frombuffer(row[f"p{k}"]) for k in range(size + 1)]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, moves in blocks_of(batches):
            change = moves[0] - moves[1:]
            found = (change @ np.vstack([change, moves[:1]]).T).ravel()
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(found)), "product": found})

    sums = joined.mapInArrow(products, "at long, product double").groupBy("at").agg(F.sum("product")).collect()
    system = np.array([total for _, total in sorted(sums)]).reshape(size, size + 1)
    weights = np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=None)[0]

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, scores, moves in blocks_of(batches):
            mixed, move = (x[0] - weights @ (x[0] - x[1:]) for x in (scores, moves))
            yield pa.RecordBatch.from_pydict({
                "block": [block], "score": pa.array([mixed.tobytes()], pa.binary()),
                "before": [float(np.abs(moves[0]).sum())], "after": [float(np.abs(move).sum())],
            })

    mixed = joined.mapInArrow(mix, "block long, score binary, before double, after double")
    before, after = mixed.agg(F.sum("before"), F.sum("after")).first()
    return (mixed if after < before else newest).select("block", "score")


def unpack_scores(scores: DataFrame, places: DataFrame) -> DataFrame:
    """One row of node_id and score per vertex."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(*batch.columns, strict=True):
                score = np.frombuffer(packed.as_py())
                yield pa.RecordBatch.from_pydict({
                    "block": np.full(len(score), block.as_py()), "place": np.arange(len(score), dtype=np.int32), "score": score,
                })

    rows = scores.select("block", "score").mapInArrow(unpack, "block long, place int, score double")
    return places.join(rows, ["block", "place"]).select("node_id", "score")
