"""The stages of the corpus pipeline on rows that are missing something."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, odd_documents):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = odd_documents.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    labels.write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_and_repeated_rows(spark, folder, odd_documents, name, stage):
    docs = odd_documents.select(COLUMNS)
    docs = docs.unionByName(docs.filter("doc_id < 2"))
    rows = stage(spark, docs, folder)
    if stage is corpus_pipeline.pack_sequences:
        assert rows.filter("offset + length > 2048").isEmpty()
        assert rows.select("doc_id").distinct().count() == odd_documents.count()
    else:
        assert rows.columns == COLUMNS and rows.count() > 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_an_empty_table(spark, folder, no_documents, name, stage):
    assert stage(spark, no_documents.select(COLUMNS), folder).count() == 0


def test_mix_cuts_one_copy_and_leaves_the_others_whole(spark, folder):
    texts = [(i, f"a{i}  b\nc d", "en", source, None) for i, source in enumerate("xxxyz")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string, n_chars long")
    # 30 words by 5, 2 and 1 are 18.75, 7.5 and 3.75
    taken = corpus_pipeline.mix_by_source(spark, docs, folder).collect()
    n_words = {s: sum(len(r.text.split()) for r in taken if r.source == s) for s in "xyz"}
    assert all(docs_text.startswith(r.text) for r in taken for docs_text in [texts[r.doc_id][1]])
    assert n_words["x"] in (18, 19) and sum(n_words.values()) in range(28, 31)
