import glob
import random

import corpus_pipeline
from tessera.sources.storage import job_dir
from tests.llm.rows import SCHEMA, SYLLABLES, prose


def stored_folders(spark):
    return set(glob.glob(f"{job_dir(spark, '*')}/*"))


def test_stages_in_turn(spark, tmp_path):
    """The credential is made up for the test."""
    rng = random.Random(13)
    texts = [(prose(rng, lang, 50), lang) for lang in SYLLABLES for _ in range(30)]
    key = "AKIA" + "QZ7X2M4KEXAMPLE9"
    texts += [(texts[0][0], "en"), ("12 34 !!", None), (None, None), ("too short", "en"), (f"{prose(rng, 'en', 50)} {key}", None)]
    docs = spark.createDataFrame([(i, t, lang, "s", None, "r", 7, "h") for i, (t, lang) in enumerate(texts)], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert set(rows) == {*range(90), 94}
    assert key not in rows[94]["text"] and rows[94]["text"].endswith("[SECRET]") and rows[94]["lang"] == "en"
    assert rows[94]["n_chars"] == len(rows[94]["text"])
    before = stored_folders(spark)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(rows)
    left = stored_folders(spark) - before
    assert len(left) == 1 and "corpus-packing" in left.pop()


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_stay_when_none_names_its_language(spark):
    texts = [prose(random.Random(14), "de", 50), "12 34 !!", None, "漢字"]
    docs = spark.createDataFrame([(i, t, None, "s", None, "r", 7, "h") for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 3}
