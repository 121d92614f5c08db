"""Join texts whose five-word shingles have a Jaccard similarity of 0.8 or more.

1. Equal texts are grouped first; only one of each goes on.
2. Each text gets a MinHash signature, read in many fixed orders: its paths in a forest of
   prefix tries. Texts that share a long prefix are matched first, each with the first text
   of its prefix only, so a prefix of n texts costs n rows.
3. Prefixes are then shortened to the length at which a pair at the threshold shares one
   somewhere with the target probability. Only prefixes under which texts are still apart are
   looked at again, and there every pair is.
4. A match counts if the two signatures agree in enough places. Texts that merely share a
   passage fail this, however many they are, and are never compared in full.
5. Inside a group of matched texts all pairs are compared exactly, in blocks of bounded size.
   A task returns how many links each text has and which texts hang together, not the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import mark_possible, number_within, stored, text_udf
from tessera.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
HASHES = 128
TREES = 64
DEPTH = 16
#: Texts of one block; two blocks are compared in one task.
BLOCK_TEXTS = 512
#: Signatures that one task compares when their prefixes are rare.
TASK_SIGNATURES = 4096
_ODD = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS = 4096


def shingles(text: str) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of five words; a shorter text is one shingle.

    Words are runs of characters other than space, tab and line breaks.
    """
    words = text.encode().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    out = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + count]) * _ODD
        out ^= out >> np.uint64(32)
    return np.unique(out)


def share_found(similarity: float, depth: int, trees: int = TREES, least: int = 0) -> float:
    """Share of pairs of this similarity that agree in ``least`` places and share a prefix.

    All orders read the same HASHES values, so they are independent only once the number
    of values on which a pair agrees is given. That number is binomial.
    """
    return sum(
        math.comb(HASHES, equal) * similarity**equal * (1 - similarity) ** (HASHES - equal)
        * (1 - (1 - math.comb(equal, depth) / math.comb(HASHES, depth)) ** trees)
        for equal in range(least, HASHES + 1)
    )


def matched_depth(similarity: float, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix that still finds pairs of this similarity often enough."""
    depth = DEPTH
    while depth > 1 and share_found(similarity, depth, trees) < recall:
        depth -= 1
    return depth


def least_agreement(similarity: float, recall: float = RECALL) -> int:
    """The most places in which signatures can be asked to agree without missing the recall."""
    depth = matched_depth(similarity, recall=recall)
    least = HASHES
    while least and share_found(similarity, depth, least=least) < recall:
        least -= 1
    return least


def _tries(similarity: float) -> object:
    """For each text, its signature and a hash of the signature's long and short prefix in every order."""
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
    masks = rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)
    depth = matched_depth(similarity)
    orders = np.stack([rng.permutation(HASHES)[:DEPTH] for _ in range(TREES)])

    def paths(text: str | None) -> dict:
        grams = shingles(text or "")
        if not len(grams):
            return {"signature": None, "long": None, "short": None}
        halves = (grams >> np.uint64(32)).astype(np.uint32)
        signature = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
        for at in range(0, len(halves), 1024):
            some = halves[at : at + 1024]
            hashed = (some[None, :] ^ masks[:, None]) * factors[:, None]
            np.minimum(signature, hashed.min(axis=1), out=signature)
        key = np.arange(1, TREES + 1, dtype=np.uint64) * _ODD
        short = key
        for level, places in enumerate(orders.T, 1):
            key = (key ^ signature[places]) * _ODD
            key ^= key >> np.uint64(29)
            if level == depth:
                short = key.copy()
        # One byte of each value tells signatures apart well enough.
        return {"signature": signature.astype(np.uint8).view(np.int8),
                "long": key.view(np.int64), "short": short.view(np.int64)}

    return lambda texts: [paths(t) for t in texts]


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shingles that each left and each right text share."""
    grams = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    renumbered = np.cumsum(times > 1) - 1
    column, owner = renumbered[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(left), len(right)), dtype=np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        held = np.zeros((len(left) + len(right), _COLUMNS), dtype=np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        out += held[: len(left)] @ held[len(left) :].T
    return out


def linked(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which left and right texts reach the similarity."""
    both = overlaps(left, right)
    sizes = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])[None, :]
    return both >= similarity * (sizes - both) - 1e-9


def _roots(links: np.ndarray) -> np.ndarray:
    """Smallest position in each position's component of a symmetric link matrix."""
    root = np.arange(len(links))
    while True:
        new = np.where(links, root[None, :], len(links)).min(axis=1, initial=len(links))
        new = np.minimum(root, new)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(similarity: float) -> object:
    def run(task: pa.Table) -> pa.Table:
        # ``inner`` tasks compare a block with itself, the others one block with another.
        node = task.column("node").to_numpy()
        block = task.column("block").to_numpy()
        grams = [shingles(t) for t in task.column("text").to_pylist()]
        i, j = task.column("i")[0].as_py(), task.column("j")[0].as_py()
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        links = np.zeros((len(node), len(node)), dtype=bool)
        found = linked([grams[x] for x in left], [grams[x] for x in right], similarity)
        links[np.ix_(left, right)] = found
        links[np.ix_(right, left)] |= found.T
        np.fill_diagonal(links, False)
        return pa.table({
            "a": node, "b": node[_roots(links)], "links": links.sum(axis=1).astype(np.int64)
        })

    return run


def _match(least: int) -> object:
    """Link texts under a common prefix whose signatures agree in ``least`` places."""
    def run(task: pa.Table) -> pa.Table:
        task = task.sort_by("prefix")
        node, prefix, block = (task.column(c).to_numpy() for c in ("node", "prefix", "block"))
        values = task.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, HASHES)
        i, j = task.column("i")[0].as_py(), task.column("j")[0].as_py()
        first = np.arange(len(node))
        ends = [*(np.flatnonzero(np.diff(prefix)) + 1), len(node)]
        for start, end in zip([0, *ends], ends):
            left = start + np.flatnonzero(block[start:end] == i)
            right = start + np.flatnonzero(block[start:end] == j)
            alike = np.zeros((end - start, end - start), dtype=bool)
            for x in left:
                alike[x - start, right - start] = (values[right] == values[x]).sum(axis=1) >= least
            first[start:end] = start + _roots(alike | alike.T)
        linked = first != np.arange(len(node))
        return pa.table({"a": node[first[linked]], "b": node[linked]})

    return run


def candidate_groups(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(node, root) of texts that may reach the similarity with another one of their group.

    ``texts`` has one row per different text: a unique ``node`` (long) and the columns
    ``signature``, ``long`` and ``short``. Texts without a match are left out.
    """
    least = least_agreement(similarity)
    signatures = texts.select("node", "signature")

    members = texts.select("node", F.explode("long").alias("prefix"))
    leads = members.groupBy("prefix").agg(F.min("node").alias("lead"), F.count("*").alias("n"))
    stars = members.join(leads.where("n > 1"), "prefix").where("node != lead").select("lead", "node").distinct()
    agreeing = F.aggregate(
        F.zip_with("signature", "lead_signature", lambda x, y: (x == y).cast("int")),
        F.lit(0), lambda total, same: total + same,
    )
    stars = stored(
        stars.join(signatures, "node").join(signatures.toDF("lead", "lead_signature"), "lead")
        .where(agreeing >= least).select(F.col("lead").alias("a"), F.col("node").alias("b")),
        "near-duplicate-candidates",
    )
    # A text's least lead, or the least lead of that one, names its group well enough here.
    leads = stars.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("lead"))
    near = leads.join(leads.toDF("lead", "further"), "lead", "left").select(
        "node", F.coalesce("further", "lead").alias("root")
    )

    members = (
        texts.select("node", "short").join(near, "node", "left")
        .select("node", F.coalesce("root", "node").alias("root"), F.explode("short").alias("prefix"))
    )
    apart = (
        members.groupBy("prefix").agg(F.min("root").alias("one"), F.max("root").alias("two"), F.count("*").alias("n"))
        .where("one != two").select("prefix", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks"))
    )
    members = stored(members.join(apart, "prefix").select("node", "prefix", "blocks"), "near-duplicate-candidates")
    tasks = members.count() // TASK_SIGNATURES + 1
    rare = F.col("blocks") == 1
    dealt = (
        members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("node", "prefix", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                F.when(~rare, F.col("prefix")).alias("frequent"),
                F.when(rare, F.pmod(F.xxhash64("prefix"), F.lit(tasks))).alias("task"))
        .join(signatures, "node")
    )
    found = dealt.groupBy("frequent", "task", "i", "j").applyInArrow(_match(least), "a long, b long")
    return connected_components(stars.union(found))


def find_near_duplicates(
    docs: DataFrame, text: str, key: str, keep: list[str], similarity: float = SIMILARITY
) -> DataFrame:
    """Group texts that are linked, directly or through others.

    Returns one row per input row: ``row`` (a struct of the columns named in ``keep``),
    ``class_id`` (the smallest ``key`` of its group), ``n_links`` (other different texts of
    sufficient similarity), ``n_copies`` (other rows with the same text) and ``first``, true
    for exactly one row of each group. A text without words, or a null, is a group of its
    own. Repeated rows are copies. Other columns are ignored.
    """
    spark = docs.sparkSession
    fields = [("signature", pa.list_(pa.int8())), ("long", pa.list_(pa.int64())), ("short", pa.list_(pa.int64()))]
    tries = text_udf(spark, lambda: _tries(similarity), fields,
                     "signature array<tinyint>, long array<long>, short array<long>")
    digest = F.unhex(F.md5(text))
    rows = stored(
        docs.select(
            F.struct(*[F.col(c) for c in keep]).alias("row"), F.col(key).alias("key"),
            F.monotonically_increasing_id().alias("row_id"), digest.alias("digest"),
            tries(text).alias("paths"),
        ),
        "near-duplicates",
    )
    worded = F.col("paths.signature").isNotNull()
    texts = stored(
        rows.where(worded).groupBy("digest").agg(
            F.any_value("paths").alias("paths"), F.count("*").alias("copies"),
            F.min(F.struct(F.col("key").isNull(), "key", "row_id")).alias("first"),
        ).withColumn("node", F.monotonically_increasing_id()),
        "near-duplicate-texts",
    )
    groups = candidate_groups(texts.select("node", "paths.*"), similarity)
    groups = stored(groups.join(texts.select("node", "digest"), "node"), "near-duplicate-groups")
    total = groups.count()
    numbered = number_within(
        groups.withColumn("order", F.xxhash64("node")), "root", "order", "number", total
    ).withColumn("block", F.floor(F.col("number") / BLOCK_TEXTS))
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    blocks = numbered.join(sizes, "root").select("digest", "node", "root", "block", "blocks")
    whole = (
        mark_possible(docs.select(digest.alias("digest"), F.col(text).alias("text")), groups, "digest", total)
        .where("possible").drop("possible")
        .join(blocks.hint("shuffle_hash"), "digest")
        .groupBy("node", "root", "block", "blocks").agg(F.any_value("text").alias("text"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("root", "node", "block", "text", F.least("block", "other").alias("i"),
                F.greatest("block", "other").alias("j"))
    )
    compared = stored(
        whole.groupBy("root", "i", "j").applyInArrow(_compare(similarity), "a long, b long, links long"),
        "near-duplicate-links",
    )
    links = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    classes = connected_components(compared.select("a", "b"))
    judged = (
        texts.select("digest", "node", "copies", "first").join(links, "node", "left")
        .join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    firsts = judged.groupBy("root").agg(F.min("first").alias("class_first"))
    judged = stored(
        judged.join(firsts, "root").select(
            "digest", "class_first", F.coalesce("n_links", F.lit(0)).alias("n_links"), "copies"
        ),
        "near-duplicate-classes",
    )
    # Most texts are the only one of their kind; their rows needn't meet any other.
    related = texts.where("copies > 1").select("digest").union(groups.select("digest"))
    rows = mark_possible(rows, related, "digest", related.count())
    related = worded & F.col("possible")
    found = rows.where(related).join(judged, "digest").select(
        "row", F.col("class_first.key").alias("class_id"), "n_links",
        (F.col("copies") - 1).alias("n_copies"),
        (F.col("class_first.row_id") == F.col("row_id")).alias("first"),
    )
    alone = rows.where(~related).select(
        "row", F.col("key").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.lit(0).cast("long").alias("n_copies"), F.lit(True).alias("first"),
    )
    return found.unionByName(alone)
