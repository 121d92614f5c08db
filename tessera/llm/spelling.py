"""Spelling variants: words one edit apart, grouped under the most frequent form.

Near words are found in a trie of all words, kept as a distributed edge table. Each word
meets the edges below every node that it passes and makes its one edit there. The letters
it has left then lead to a single place; if a word ends there, the two are near. No level
waits for another, so one join covers them all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import few_at_once, mark_possible, stored
from tessera.shipping import ship_to_workers

#: Levels of the trie that hold one letter each. Each level below is as long as all above it
#: together, so that a word of thousands of letters passes few nodes.
LETTER_LEVELS = 32
#: Levels whose edges every task gets. All words meet at the root, so these can't be dealt by node.
#: With the 90 letters of the words counted here, two levels hold at most 8,190 edges.
SHARED_LEVELS = 2
#: Distinct words that a task counts before it hands them on.
MEMORY_WORDS = 300_000

# Latin-1 letters. In that encoding a code point is a byte, and bytes.lower() changes A to Z alone.
_RUN = re.compile(rb"[a-z\xc0-\xff]+")


def count_words(docs: DataFrame, text: str, shortest: int = 6, least: int = 5) -> DataFrame:
    """(word, n) for runs of Latin letters of at least ``shortest`` letters that occur ``least`` times.

    A to Z are lower-cased, accented letters stay as they are. A null text holds no words.
    """
    ship_to_workers(docs.sparkSession)

    def batch_of(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())],
            names=["word", "n"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        long_enough = re.compile(rb"[a-z\xc0-\xff]{%d,}" % shortest) if shortest > 1 else _RUN
        for batch in batches:
            for part in few_at_once(batch.column(0)):
                for value in part.to_pylist():
                    counts.update(long_enough.findall(value.encode("latin-1", "replace").lower()))
                    if len(counts) > MEMORY_WORDS:
                        yield batch_of(counts)
                        counts.clear()
        yield batch_of(counts)

    found = docs.where(F.col(text).isNotNull()).select(text).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _cuts(longest: int) -> list[int]:
    """Depths at which the levels of a trie of words up to ``longest`` letters begin and end."""
    cuts = list(range(min(longest, LETTER_LEVELS) + 1))
    while cuts[-1] < longest:
        cuts.append(cuts[-1] * 2)
    return cuts


def _one_edit(left: Column, right: Column) -> Column:
    return F.levenshtein(left, right, 1) == 1


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs of distinct words that one inserted, deleted or replaced letter separates.

    ``words`` has one row per word. The walk replaces a letter by a greater one or drops one, which
    reaches every pair from one side; the result holds both directions.
    """
    tasks = words.sparkSession.sparkContext.defaultParallelism
    words = stored(words.select("word").repartition(tasks), "spelling-words")
    total, longest = words.agg(F.count("*"), F.max(F.length("word"))).first()
    cuts = _cuts(longest or 0)
    levels = list(zip(cuts, cuts[1:], strict=False))
    if not levels:
        return words.select("word", F.col("word").alias("near"))

    def nodes(levels: list[tuple[int, int]]) -> DataFrame:
        """The nodes that each word passes, with its letters from there to the next level."""
        passed = F.array(*[
            F.struct(F.lit(start).alias("depth"), F.substring("word", 1, start).alias("node"),
                     F.substring("word", start + 1, end - start).alias("piece"))
            for start, end in levels
        ])
        return words.select("word", F.explode(passed).alias("at")).select("word", "at.*").where("piece != ''")

    trie = stored(nodes(levels).select("depth", "node", F.col("piece").alias("label")).distinct(), "spelling-trie")
    shared = F.col("depth") < SHARED_LEVELS
    below = nodes(levels[:SHARED_LEVELS]).join(F.broadcast(trie.where(shared)), ["depth", "node"])
    if levels[SHARED_LEVELS:]:
        below = below.unionByName(nodes(levels[SHARED_LEVELS:]).join(trie.where(~shared), ["depth", "node"]))

    label, piece = F.col("label"), F.col("piece")
    longer = F.substring(F.col("word"), F.col("depth") + 1, F.length(label) + 1)
    replaced = (F.length(piece) == F.length(label)) & (label > piece) & _one_edit(piece, label)
    dropped = (F.length(longer) > F.length(label)) & _one_edit(longer, label)
    read = F.col("depth") + F.length(label)
    # After its edit a word has one way to go on: by the letters it has left.
    edited = below.select("word", "node", "label", F.explode(F.filter(
        F.array(F.when(replaced, read), F.when(dropped, read + 1)), lambda at: at.isNotNull()
    )).alias("position")).select(
        "word", F.concat("node", "label", F.substring(F.col("word"), F.col("position") + 1, F.length("word"))).alias("near")
    )
    known = words.select(F.col("word").alias("near"))
    pairs = (
        mark_possible(edited, known, "near", total).where("possible").select("word", "near").distinct()
        .join(known, "near").select("word", "near")
    )
    pairs = stored(pairs, "spelling-pairs")
    return pairs.union(pairs.select("near", "word"))


def group_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every row of word and n.

    A word's form is its most frequent near word, the first in code-point order of equals, if it
    occurs at least ``ratio`` times as often; ``ratio`` must be above 1. The root is reached by going
    from form to form, and is the word itself if it has none.
    """
    counts = stored(counts, "spelling-counts")
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    frequent = -F.col("best.rank") >= F.col("n") * ratio
    judged = stored(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n"),
    ), "spelling-forms")
    # Each form is `ratio` times as frequent as the last, so chains are short.
    forms = judged.where("form IS NOT NULL").select("word", "form")
    onward = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.select("word", F.col("form").alias("root"))
    while not (ahead := roots.join(onward, "root")).isEmpty():
        moved = ahead.select("word", F.col("next").alias("root"))
        roots = stored(roots.join(onward, "root", "left_anti").select("word", "root").unionByName(moved), "spelling-roots")
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
