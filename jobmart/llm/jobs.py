"""The operators applied to a folder of tables, with production parameters.

Each job takes (spark, folder) and returns its whole result.  The folder holds
the Parquet tables documents (doc_id, text, lang, source), labels (doc_id,
quality) and pages (page_id, url).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import host_rules, packing, personal_data, simhash, site_quality, url_filter, word_table
from jobmart.llm.mixing import mix_sources
from jobmart.llm.tokens import vocabulary_path
from jobmart.llm.url_labels import labelled_urls
from jobmart.llm.words import words

URL_RULES = (
    url_filter.UrlRule("block", "net"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    model = url_filter.fit_url_model(labelled_urls(spark))
    return url_filter.judge_urls(_table(spark, folder, "pages"), model, URL_RULES)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", simhash.fingerprint_text(F.col("fingerprint")).alias("fingerprint"), "component_id")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of the sources."""
    mixed = mix_sources(_table(spark, folder, "documents"), F.size(words(F.col("text"))))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, n_words: total + n_words)
    return mixed.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", F.size("copies").alias("copies")
    )


def find_personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    counts = [personal_data.count_spans(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    base = personal_data.spans_text(F.col("spans"), personal_data.KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), personal_data.spans_text(F.col("spans")).alias("spans")
    )


def judge_document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules for every document and its host."""
    judged = host_rules.judge_documents(_table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("host").alias("source"), F.col("failure_rate").alias("source_failure_rate"),
    )


def classify_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, given its text and its site."""
    return site_quality.classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), vocabulary_path())
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(summed)


def encode_and_decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text that they are decoded to, as digests."""
    vocabulary = vocabulary_path()
    encoded = word_table.encode_texts(_table(spark, folder, "documents"), vocabulary)
    return word_table.decode_ids(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
