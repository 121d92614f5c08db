"""Each text operator bound to a folder of tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bpe, credentials, language, main_text, near_duplicates, packing, quality, sharding,
    token_counts, topk, url_rules,
)
from tessera.sources.tables import table_path

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _held_out() -> Column:
    """One document in five, by a checksum of its id, is never trained on."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    judged = quality.judge_quality(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), keep=["doc_id"]
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("row.doc_id", *[f"measure.{c}" for c in counts], "base_failed", "kept")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, "text", token_counts.ranked_vocabulary()).drop("text")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.deal_into_shards(rows, SHARDS).select(
        "row.*", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of every document; a source is an owner, a document a repository."""
    found = credentials.scan_credentials(
        _table(spark, data_dir, "documents"), "text", owner="source", repository="doc_id", keep=["doc_id"]
    )
    return found.select(
        "row.doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
        credentials.listed_spans(F.col("spans")).alias("spans"), "n_examples",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.where(~_held_out()).select("text", "lang"))
    judged = language.identify(docs.select("doc_id", "text"), "text", model)
    return judged.select(
        "doc_id", _held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 1024 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), "text", keep=["doc_id"]).select(
        "row.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best other vectors for every vector whose id is a multiple of 50."""
    return topk.nearest(
        _table(spark, data_dir, "embeddings"), "vec_id", "embedding", "vec_id % 50 = 0", k=5
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting site rule and verdict of every page's URL."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, "url").select("page_id", "judged.*")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's BPE ids and of the text they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encoding_digests(docs, "text").select("doc_id", "bpe.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document and its number of links."""
    return near_duplicates.find_near_duplicates(
        _table(spark, data_dir, "documents"), "text", "doc_id", keep=["doc_id"]
    ).select("row.doc_id", "class_id", "n_links", "n_copies")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with weights learned from the pages that mark their article."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = main_text.extract(pages, "html", main_text.train(pages, "html"), "text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
