"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the
documents table and ``folder`` holds the other tables, and is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import packing, personal_data, simhash, site_quality
from jobmart.llm.mixing import mix_sources
from jobmart.llm.storage import stored
from jobmart.llm.tokens import vocabulary_path
from jobmart.llm.words import first_words, words


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rejected = site_quality.classify_quality(docs, labels).filter(~F.col("kept")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    dropped = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and the words that give it away, in the texts."""
    masked = personal_data.sanitise(docs, personal_data.find_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it, the copy
    that a source is at cut where the budget is spent.  Rows with the same id are
    taken alike."""
    size = F.size(words(F.col("text")))
    mixed = mix_sources(docs, size).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    copies = docs.join(mixed, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_words", F.explode("_copies"))
    text = F.when(F.col("_words") < size, first_words(F.col("text"), F.col("_words"))).otherwise(F.col("text"))
    return copies.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    pieces = packing.token_pieces(docs, vocabulary_path())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
