import random

import numpy as np

from tessera.llm import jobs, language
from tests.llm.rows import ODD_TEXTS, SYLLABLES, documents, prose


def corpus(spark, n=300, seed=1):
    rng = random.Random(seed)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(n)]
    return documents(spark, [prose(rng, lang, 40) for lang in langs], langs)


def test_unseen_texts_are_identified(spark):
    model = language.train(corpus(spark).select("text", "lang"))
    judged = language.identify(corpus(spark, seed=2), "text", model, "row").collect()
    assert sum(r["row"]["lang"] == r["lang"] for r in judged) >= 0.98 * len(judged)
    assert all(0 <= r["row"]["score"] <= 1 for r in judged)


def test_known_words_come_before_ngrams_and_long_before_short(spark):
    rows = spark.createDataFrame([("axb axb qqqq", "en"), ("qxb qxb", "de")], "text string, lang string")
    model = language.train(rows)
    en, de = model.languages.index("en"), model.languages.index("de")
    known = model.word_scores[model.words.rows(["axb"])[0]]
    assert known[en] > known[de]
    assert model.known_grams("qqqqq") == model.grams.rows(["<qqq", "qqqq", "qqqq", "qqq>"])
    assert model.known_grams("zb") == model.grams.rows(["b>"])
    assert model.known_grams("漢") == []


def test_held_out_accuracy(spark, sf):
    judged = jobs.document_languages(spark, sf).where("held_out")
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang")
    both = judged.join(docs, "doc_id").where("lang IS NOT NULL AND lang_pred != 'und'")
    assert both.where("lang = lang_pred").count() >= 0.97 * both.count() > 0


def test_a_rare_language_keeps_its_words(spark):
    rng = random.Random(4)
    langs = ["en", "de"] * 1000 + ["fr"] * 6
    texts = [prose(rng, lang, 40) for lang in langs]
    model = language.train(documents(spark, texts, langs).select("text", "lang"), max_words=300, max_grams=300)
    words = [language.clean_word(w) for text in texts[-6:] for w in text.split()]
    assert len(model.words.rows(words)) == len(words)
    unseen = documents(spark, [prose(rng, lang, 20) for lang in ("fr", "en", "de") * 50], ["fr", "en", "de"] * 50)
    judged = language.identify(unseen, "text", model).collect()
    assert sum(r["language"]["lang"] == r["lang"] for r in judged) >= 0.98 * len(judged)


def test_odd_texts_and_empty_training(spark):
    model = language.train(corpus(spark).select("text", "lang"))
    got = {r["doc_id"]: r["language"] for r in language.identify(documents(spark), "text", model).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert (got[i]["lang"] == "und") == (not any(c.isalpha() for c in text or "")), repr(text)
    nothing = language.train(corpus(spark).limit(0).select("text", "lang"))
    assert {r["language"]["lang"] for r in language.identify(documents(spark), "text", nothing).collect()} == {"und"}


def test_number_signs_are_no_letters(spark):
    assert [language.clean_word(t) for t in ("½", "10²", "Ⅷ", "①", "a²", "(x½y).", "_é_")] == ["", "", "", "", "a", "x½y", "é"]
    labelled = spark.createDataFrame([("der a und", "de"), ("the a and", "en")], "text string, lang string")
    model = language.train(labelled, max_words=None, max_grams=None)
    assert len(model.words.rows(["der", "a", "und", "the", "and"])) == len(model.words.hashes) == 5
    assert len(model.grams.rows(["a", "<a", "a>", "an", "<a>"])) == 5 and model.grams.rows(["<", ">"]) == []
    docs = spark.createDataFrame([(t,) for t in ("½", "10²", "Ⅷ ①", "der")], "text string")
    got = {r.text: r.language.lang for r in language.identify(docs, "text", model).collect()}
    assert got == {"½": "und", "10²": "und", "Ⅷ ①": "und", "der": "de"}


def test_a_filter_on_the_result_judges_texts_once(spark):
    docs = spark.createDataFrame([("the house", "en"), ("das haus", "de")], "text string, lang string")
    judged = language.identify(docs, "text", language.train(docs)).where("language.lang = 'en'").select("text", "language.lang")
    assert [r.text for r in judged.collect()] == ["the house"]
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_unseen_words_are_looked_up_together(spark, monkeypatch):
    model = language.train(corpus(spark).select("text", "lang"))
    words = ["schungx", "qqthe", "é", "漢", "eauz"] * 20
    alone = [model.gram_scores[model.known_grams(w)].sum(axis=0, dtype=float) / max(len(model.known_grams(w)), 1) for w in words]
    searches = []
    find = language.Keys.find
    monkeypatch.setattr(language.Keys, "find", lambda keys, wanted: searches.append(len(wanted)) or find(keys, wanted))
    assert np.allclose(model.unseen_scores(words), alone)
    assert len(searches) <= language.LONGEST_GRAM
