import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import jobs, quality
from tests.llm.rows import ODD_TEXTS, documents, prose


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(1)
    phrase = prose(rng, words=11)
    texts = ODD_TEXTS + [
        f"{phrase} {phrase}", f"{phrase} x {phrase} y {phrase}", "a a a a a a a a a a", "a b c d e f g h",
        "one\none\n two\none\n\n\n", "#$% a|b <x> *", f"{prose(rng)}\n{phrase}\n{prose(rng)}\n{phrase}\n",
    ]
    rows = documents(spark, texts).select("doc_id", quality.measures(F.col("text")).alias("m")).collect()
    for r in rows:
        m = r["m"]
        got = (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"])
        assert got == expected(texts[r["doc_id"]]), repr(texts[r["doc_id"]])[:80]


@pytest.mark.parametrize("n,k,rate", [(100, 0, 0.01), (1000, 3, 0.01), (500, 20, 0.05), (50, 49, 0.5), (100_000, 900, 0.01)])
def test_binomial_tail_is_exact(spark, n, k, rate):
    row = spark.createDataFrame([(k, n)], "k long, n long").select(
        quality.binomial_tail(F.col("k"), F.col("n"), rate)
    ).first()[0]
    def term(i):
        log = math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
        return math.exp(log + i * math.log(rate) + (n - i) * math.log1p(-rate))

    want = 1.0 if k >= n * rate else sum(term(i) for i in range(k + 1))
    assert row == pytest.approx(want, rel=1e-6)


def labelled(spark, n, bad_share=0.2):
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(n):
        bad = rng.random() < bad_share
        text = prose(rng, words=rng.randint(30, 60))
        texts.append(text.upper() if bad else text)
        labels.append((i, int(not bad)))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int")


def test_learned_rules_reject_bad_texts_and_keep_good_ones(spark):
    docs, labels = labelled(spark, 6000)
    judged = quality.judge_quality(docs, labels, keep=["doc_id"]).select("row.doc_id", "kept")
    bad, good = (judged.join(labels.where(f"quality = {q}"), "doc_id") for q in (0, 1))
    assert bad.where("kept").count() <= 0.05 * bad.count()
    assert good.where("NOT kept").count() <= 0.05 * good.count()


def test_a_few_hundred_labels_are_enough_for_a_rule(spark):
    docs, labels = labelled(spark, 500)
    judged = quality.judge_quality(docs, labels, keep=["doc_id"]).where("NOT base_failed")
    kept = judged.select("row.doc_id", "kept").join(labels, "doc_id")
    assert kept.where("quality = 0").count() > 50
    assert kept.where("quality = 0 AND kept").count() <= 0.05 * kept.where("quality = 0").count()
    assert kept.where("quality = 1 AND NOT kept").count() <= 0.05 * kept.where("quality = 1").count()


def test_without_enough_labels_only_the_base_test_rejects(spark):
    docs, labels = labelled(spark, 200)
    for some in (labels, labels.limit(0)):
        judged = quality.judge_quality(docs, some, keep=["doc_id"])
        assert judged.count() == 200
        assert judged.where("kept = base_failed").count() == 0


def test_main_path_has_no_python(spark, sf):
    plan = jobs.quality_verdicts(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_empty_table(spark):
    docs, labels = labelled(spark, 5)
    assert quality.judge_quality(docs.limit(0), labels, keep=["doc_id"]).count() == 0
