"""Turn a raw document table into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the
columns of ``documents``; the last returns the place of every piece in its sequence.
``run`` stores each stage's result for the next stage and then deletes what it no longer
needs, so texts whose credentials aren't masked yet don't stay behind.

An empty table passes through all stages. Null and empty texts go in the first stage;
repeated rows go in the third.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import credentials, language, near_duplicates, packing, quality
from tessera.llm.common import remove_stored, working_tables
from tessera.sources.storage import fresh_dir, write_parquet_replacing
from tessera.sources.tables import table_path

#: Least confidence in the most likely language.
LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or of no clear language; fill in a missing language.

    If no document names its language, none can be learned, and only those without letters go.
    """
    model = language.train(docs.select("text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.identify(docs.select(F.struct("*").alias("row"), "text"), "text", model)
    known = judged.where((F.col("language.lang") != "und") & (F.col("language.score") >= LANGUAGE_SCORE))
    lang = F.coalesce("row.lang", "language.lang")
    return known.select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base test or a learned quality rule."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality.judge_quality(docs, labels, keep=docs.columns).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    found = near_duplicates.find_near_duplicates(docs, "text", "doc_id", keep=docs.columns)
    return found.where("first").select("row.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the text and update its length.

    Owners are counted over the whole ``documents`` table, since earlier stages have removed
    the copies that tell a widely used example from a live credential.
    """
    corpus = spark.read.parquet(table_path(data_dir, "documents"))
    found = credentials.scan_credentials(docs, "text", "source", "doc_id", keep=docs.columns, corpus=corpus)
    clean = credentials.masked(F.col("row.text"), F.col("spans"))
    masked = found.select(F.col("row").withField("text", clean).alias("row")).select("row.*")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens."""
    return packing.pack(docs, "text", keep=["doc_id"]).select(
        "row.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("credentials", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    before = None
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        with working_tables(spark):
            docs = write_parquet_replacing(stage(spark, docs, data_dir), path)
        if before:
            remove_stored(spark, before)
        before = path
    return docs
