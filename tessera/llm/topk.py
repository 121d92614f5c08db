"""Exact nearest vectors by inner product with a three-phase uniform threshold.

A score is a sum of parts, one for each slice of the dimensions. In phase one every
task lists, per query and slice, its rows with the greatest parts; the k-th best full
score among them is a cutoff that the true results reach. In phase two the cutoff is
broadcast, and since a sum of m parts can reach it only if some part reaches an m-th of
it, each task collects just those entries. Phase three resolves their full scores
exactly and keeps the best k.

Queries are taken in blocks of bounded size; each block meets every row once, and no
vector is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.shipping import ship_to_workers
from tessera.sources.storage import fresh_dir

SCALE = 256
SLICES = 4
QUERY_BLOCK = 16_384
#: Entries of one score matrix in a worker's memory.
MATRIX = 2_000_000
#: Below every score of vectors whose products fit into 62 bits.
LOWEST = -(2**62)


def quantized(batch: pa.RecordBatch, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors floor(SCALE * x) of a batch of (id, vector) rows.

    Rows with a null id, a null vector, or a null or non-finite component are left out.
    Shorter vectors are filled with zeros and longer ones cut to ``width``, which
    leaves inner products with vectors of that width unchanged.
    """
    ids, vectors = [], []
    for key, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        if key is None or not vector.is_valid or vector.values.null_count:
            continue
        x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if np.isfinite(x).all():
            ids.append(key)
            vectors.append(x[:width])
    width = width or max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for row, x in zip(out, vectors, strict=True):
        row[: len(x)] = x
    return np.array(ids, dtype=np.int64), np.floor(SCALE * out)


def _parts(rows: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """Scores per slice of the dimensions, as integers.

    Double precision is exact below 2**53; larger products are formed from whole numbers.
    """
    edges = np.linspace(0, rows.shape[1], SLICES + 1).astype(int)
    reach = np.abs(rows).max(initial=0) * np.abs(queries).max(initial=0) * max(rows.shape[1], 1)
    if reach >= 2**53:
        rows, queries = (np.array([[int(v) for v in r] for r in x], dtype=object) for x in (rows, queries))
    return [
        (rows[:, a:b] @ queries[:, a:b].T).astype(np.int64)
        for a, b in zip(edges, edges[1:], strict=False) if b > a
    ] or [np.zeros((len(rows), len(queries)), dtype=np.int64)]


def _best(query: np.ndarray, key: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best entries; of equal scores the smaller key first."""
    order = np.lexsort((key, -score, query))
    sorted_query = query[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
    return order[rank < k]


def _entries(
    batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray,
    cutoffs: np.ndarray | None, k: int,
) -> Iterator[pa.RecordBatch]:
    """A task's best k entries per query, from its local lists or from a cutoff."""
    kept = [np.empty(0, dtype=np.int64)] * 3
    for batch in batches:
        all_ids, all_rows = quantized(batch, queries.shape[1])
        step = max(1, MATRIX // max(1, len(query_ids)))
        for at in range(0, len(all_ids), step):
            ids, rows = all_ids[at : at + step], all_rows[at : at + step]
            parts = _parts(rows, queries)
            if cutoffs is None:
                take = min(k + 1, len(ids))  # one more, for the query's own row
                chosen = np.zeros(parts[0].shape, dtype=bool)
                for part in parts:
                    top = np.argpartition(-part, take - 1, axis=0)[:take]
                    np.put_along_axis(chosen, top, True, axis=0)
            else:
                share = -(-cutoffs // len(parts))
                chosen = np.logical_or.reduce([part >= share for part in parts])
            chosen &= ids[:, None] != query_ids[None, :]
            row, query = np.nonzero(chosen)
            score = sum(part[row, query] for part in parts)
            if cutoffs is not None:
                enough = score >= cutoffs[query]
                row, query, score = row[enough], query[enough], score[enough]
            kept = [np.concatenate(x) for x in zip(kept, (query, ids[row], score), strict=True)]
            best = _best(*kept, k)
            kept = [x[best] for x in kept]
    yield pa.RecordBatch.from_arrays(
        [pa.array(query_ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])],
        names=["query_id", "vec_id", "score"],
    )


def _ranked(entries: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_block(
    vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Best k rows for one block of at most QUERY_BLOCK queries."""
    sc = vectors.sparkSession.sparkContext
    block = sc.broadcast((query_ids, queries))
    ddl = "query_id long, vec_id long, score long"
    local = vectors.mapInArrow(lambda rows: _entries(rows, *block.value, None, k), ddl)
    lowest = {
        r["query_id"]: r["score"]
        for r in _ranked(local, k).where(F.col("rank") == k).select("query_id", "score").collect()
    }
    # A query with fewer than k rows listed keeps everything.
    cutoffs = sc.broadcast(np.array([lowest.get(q, LOWEST) for q in query_ids.tolist()], dtype=np.int64))
    sufficient = vectors.mapInArrow(lambda rows: _entries(rows, *block.value, cutoffs.value, k), ddl)
    return _ranked(sufficient, k)


def nearest(vectors: DataFrame, key: str, vector: str, is_query: str, k: int) -> DataFrame:
    """For each row that the SQL condition ``is_query`` selects, its k best other rows.

    Returns query_id, rank (from 1), vec_id and score, the integer inner product of
    the quantized vectors; ties go to the smaller id. Rows with a null id or an
    unusable vector take no part, rows that share the query's id are its own, and
    otherwise repeated rows count as often as they occur. A query listed twice under one id
    is answered once. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_to_workers(spark)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    queries = vectors.where(is_query).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    out = fresh_dir(spark, "nearest")
    schema = "query_id long, vec_id long, score long, rank int"
    spark.createDataFrame([], schema).write.parquet(out)
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    block: list = []

    def answer() -> None:
        batch = pa.RecordBatch.from_arrays(
            [pa.array([r["id"] for r in block], pa.int64()),
             pa.array([r["vector"] for r in block], pa.list_(pa.float64()))], names=["id", "vector"]
        )
        search_block(rows, *quantized(batch), k).write.mode("append").parquet(out)
        block.clear()

    once = queries.where(usable).groupBy("id").agg(F.min("vector").alias("vector"))
    for row in once.toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            answer()
    if block:
        answer()
    return spark.read.schema(schema).parquet(out).select("query_id", "rank", "vec_id", "score")
