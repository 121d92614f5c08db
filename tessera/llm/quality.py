"""Quality rules whose cutoffs come with a bound on how many good documents they reject.

Every text gets a few measures. A fixed base test rejects texts that are too
short or mostly repeated. On top of it, each rule rejects texts whose measure lies
above a cutoff learned from labelled texts:

1. Labelled texts are split in two by a hash of the text, so copies stay together
   and count once.
2. The first half proposes cutoffs: upper quantiles of the good texts, per stratum and
   rule. They are ordered by how many bad texts they reject for each good one, and
   those that add too little to the ones before them are left out.
3. The second half, the holdout, tests them in that order, each together with all
   before it. A set stands if, were the true share of rejected good texts above the
   limit, so small a count would be improbable by the exact binomial law. The sets only
   grow, so testing ends at the first that fails, and each test may use the whole
   probability of its stratum. Only the number of strata divides it (Bonferroni).

With probability ``confidence`` the cutoffs together reject at most
``max_false_rejection`` of the good texts of each stratum. At the defaults about 90 good
holdout texts are enough for a stratum to get cutoffs; with fewer it rejects nothing
beyond the base test. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

STRATA = ("en", "de", "fr", "es")
RULES = ("symbol_share", "capital_share", "repeat_share", "duplicate_line_share", "word_length")
LEVELS = (0.9, 0.95, 0.98, 0.99, 0.995, 0.998, 1.0)
WINDOW = 8
GOOD_WEIGHT = 10.0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``, also inside nested lambdas."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than space, tab and line breaks."""
    return F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words lying in an 8-word window that occurs at least twice in the text."""

    def covered(hashes: Column) -> Column:
        def count(ordered: Column) -> Column:
            def same(x: Column, j: Column) -> Column:
                return F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))

            twice = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
            starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
            return F.aggregate(
                starts,
                F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                lambda a, s: F.struct(
                    (a["n"] + s + WINDOW - F.greatest(a["end"], s)).alias("n"),
                    (s + WINDOW).alias("end"),
                ),
                lambda a: a["n"],
            )

        places = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(
            F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)
        ).otherwise(_let(F.sort_array(places), count))

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - (WINDOW - 1))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
        return F.when(F.size(w) <= WINDOW, F.lit(0)).otherwise(_let(hashes, covered))

    return _let(words, windows)


def measures(text: Column) -> Column:
    """One struct of counts over a whole text; a null text has no words."""
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(" \t\n\x0b\f\r")) != "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
            .cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
            _let(lines, F.size).cast("long").alias("n_lines"),
        )

    return _let(words_of(text), counts)


def _shares(m: str) -> Column:
    """The value each rule tests, as an array in the order of RULES."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.col(f"{m}.{part}") / F.nullif(F.col(f"{m}.{whole}"), F.lit(0)), F.lit(0.0))

    return F.array(
        share("n_symbols", "word_chars"), share("n_capitals", "word_chars"),
        share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines"),
        share("word_chars", "n_words"),
    )


def binomial_tail(count: Column, trials: Column, rate: float) -> Column:
    """P(X <= count) for X ~ Binomial(trials, rate), by summing exact terms in log space.

    At or above the mean the tail is no evidence, so 1 is returned without summing.
    """
    step = math.log(rate) - math.log1p(-rate)

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((trials - i + 1) / i) + step
        top = F.greatest(a["sum"], term)
        total = top + F.log(F.exp(a["sum"] - top) + F.exp(term - top))
        return F.struct(term.alias("term"), total.alias("sum"))

    first = trials * math.log1p(-rate)
    tail = F.aggregate(
        F.when(count > 0, F.sequence(F.lit(1).cast("long"), count))
        .otherwise(F.array().cast("array<long>")),
        F.struct(first.alias("term"), first.alias("sum")), add, lambda a: F.exp(a["sum"]),
    )
    return F.when(count >= trials * rate, F.lit(1.0)).otherwise(tail)


def _with_first_step(texts: DataFrame, steps: DataFrame) -> DataFrame:
    """Add to each text its stratum's ``steps`` in order and the ``first`` that rejects it, or null."""
    # At most rules x levels steps for each stratum, so this side is always small.
    ordered = steps.groupBy("stratum").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    rejecting = F.filter("steps", lambda s: F.get(F.col("shares"), s["rule"]) > s["cutoff"])
    return texts.join(F.broadcast(ordered), "stratum").withColumn("first", F.get(rejecting, F.lit(0)))


def learn_cutoffs(
    measured: DataFrame, labels: DataFrame, max_false_rejection: float, confidence: float
) -> DataFrame:
    """Cutoffs per stratum and rule as (stratum, cutoffs map rule number -> cutoff).

    ``measured`` has id, stratum, text_hash, base_failed and shares; ``labels`` has
    id and good. At most one row per stratum comes back.
    """
    labels = labels.where("id IS NOT NULL AND good IS NOT NULL").groupBy("id").agg(
        F.min("good").alias("good")
    )
    texts = stored(
        measured.where("NOT base_failed").join(labels, "id")
        .groupBy("text_hash", "stratum")
        .agg(F.min("good").alias("good"), F.min("shares").alias("shares"))
        .select("stratum", "good", "shares", (F.pmod("text_hash", F.lit(2)) == 1).alias("holdout")),
        "quality-labelled",
    )
    first_half = texts.where("NOT holdout")
    sizes = first_half.groupBy("stratum").agg(
        F.count_if("good").alias("good_texts"), F.count_if(~F.col("good")).alias("bad_texts")
    )
    values = first_half.select("stratum", "good", F.posexplode("shares").alias("rule", "value"))
    proposals = (
        values.where("good").groupBy("stratum", "rule")
        .agg(F.percentile_approx("value", list(LEVELS), 10_000).alias("cutoffs"))
        .select("stratum", "rule", F.explode(F.array_distinct("cutoffs")).alias("cutoff"))
    )
    # A cutoff that k of n good texts exceed is expected to reject (k + 1) / (n + 1) of new ones.
    worth = F.expr("(bad_out / bad_texts) / ((good_out + 1) / (good_texts + 1))")

    def worthwhile(rejected: DataFrame) -> DataFrame:
        return (
            rejected.join(F.broadcast(sizes), "stratum").where("bad_out > 0")
            .withColumn("worth", worth).where(F.col("worth") > GOOD_WEIGHT)
        )

    out = (F.count_if("good").alias("good_out"), F.count_if(~F.col("good")).alias("bad_out"))
    alone = worthwhile(
        values.join(F.broadcast(proposals), ["stratum", "rule"]).where("value > cutoff")
        .groupBy("stratum", "rule", "cutoff").agg(*out)
    ).select("stratum", F.struct((-F.col("worth")).alias("order"), "rule", "cutoff").alias("step"))
    added = worthwhile(
        _with_first_step(first_half, alone).where("first IS NOT NULL")
        .groupBy("stratum", F.col("first").alias("step")).agg(*out)
    )
    tested = (
        _with_first_step(texts.where("good AND holdout"), added)
        .select("stratum", "first", F.explode("steps").alias("step"))
        .groupBy("stratum", "step")
        .agg(F.count("*").alias("n"), F.count_if(F.col("first") <= F.col("step")).alias("k"))
    )
    # k grows from step to step, so the steps that pass are the ones before the first failure.
    chance = binomial_tail(F.col("k"), F.col("n"), max_false_rejection)
    return (
        tested.where(chance <= (1 - confidence) / (len(STRATA) + 1))
        .groupBy("stratum", "step.rule").agg(F.min("step.cutoff").alias("cutoff"))
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep: list[str],
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Measure every text and decide which to keep.

    ``docs`` needs doc_id, text and lang; ``labels`` needs doc_id and quality (1 is
    good). Returns ``row`` (a struct of the columns named in ``keep``), ``measure``,
    ``base_failed`` and ``kept``. Other columns are not read. A null or empty text has
    no words and fails the base test. A language outside the named strata, or null,
    falls into one common stratum. A document labelled more than once is good only if
    every label says so. Empty tables give an empty result; without labels only the
    base test decides.
    """
    measured = stored(
        docs.select(
            F.struct(*[F.col(c) for c in keep]).alias("row"),
            F.col("doc_id").alias("id"),
            F.when(F.col("lang").isin(*STRATA), F.col("lang")).otherwise("other").alias("stratum"),
            F.xxhash64("text").alias("text_hash"),
            measures(F.col("text")).alias("measure"),
        ),
        "quality",
    )
    base_failed = F.expr(
        "measure.n_words < 20 OR 100 * measure.n_repeat_words > 30 * measure.n_words"
    )
    measured = measured.withColumn("base_failed", base_failed).withColumn("shares", _shares("measure"))
    labels = labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    cutoffs = learn_cutoffs(measured, labels, max_false_rejection, confidence)
    above = F.exists(
        F.map_entries("cutoffs"), lambda e: F.get(F.col("shares"), e["key"]) > e["value"]
    )
    return measured.join(F.broadcast(cutoffs), "stratum", "left").select(
        "row", "measure", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(above, F.lit(False))).alias("kept"),
    )
