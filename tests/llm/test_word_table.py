"""Encoding by a word table against the tokenizers library, text by text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobmart.llm import word_table
from jobmart.llm.tokens import vocabulary_path

# Made-up texts whose white space and marks stand where words could be split wrongly.
TEXTS = [
    "a  b", " a b ", "a \n b", "a\n \n b c", "a  b  c", "tab\t x \t y", "x   y", "it's we'll 'll 's", " ", "a  ", "",
    "x<|endoftext|> y <|endoftext|>", "<|endo ftext|>", "​ b ​ c", "a\x1c b\x85 c \x85d", "é ́ \U0001f600 \U0001f600\U0001f600", "word " * 3000 + "x" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def assert_exact(documents, tokenizer, **options):
    encoded = word_table.encode_texts(documents, vocabulary_path(), **options)
    found = {r.doc_id: r for r in word_table.decode_ids(encoded, vocabulary_path()).collect()}
    texts = documents.select("doc_id", "text").collect()
    assert len(found) == len(texts)
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == ids, repr((text or "")[:80])
        assert found[doc_id].text == tokenizer.decode(ids, skip_special_tokens=False) == (text or "")


@pytest.mark.parametrize("table_words", [0, 5, 500_000])
def test_marks_and_white_space(spark, tokenizer, table_words):
    documents = spark.createDataFrame(list(enumerate(TEXTS * 2)), "doc_id int, text string")
    assert_exact(documents, tokenizer, table_words=table_words)


def test_whole_tables(any_documents, tokenizer):
    assert_exact(any_documents, tokenizer)


def test_table_has_each_frequent_word_once(spark):
    words = spark.createDataFrame([(w,) for w in ["the"] * 5 + ["of"] * 3 + ["rare", "x" * 99, "x" * 99]], "word string")
    table = word_table.build_word_table(words, vocabulary_path()).collect()
    assert sorted(r.word for r in table) == ["of", "the"]
    assert [r.word for r in word_table.build_word_table(words, vocabulary_path(), 1).collect()] == ["the"]


def test_bytes_that_are_no_text_and_missing_ids(spark, tokenizer):
    half = tokenizer.encode("\U0001f600", add_special_tokens=False).ids[:-1]
    rows = [(1, np.array(half, "<u4").tobytes()), (2, None), (2, b"")]
    encoded = spark.createDataFrame(rows, "doc_id long, ids binary")
    texts = word_table.decode_ids(encoded, vocabulary_path()).select("text").collect()
    assert [r.text for r in texts] == [tokenizer.decode(half, skip_special_tokens=False), "", ""]


def test_empty_table(no_documents):
    encoded = word_table.encode_texts(no_documents, vocabulary_path())
    assert word_table.decode_ids(encoded.select("doc_id", "ids", F.lit(1).alias("text")), vocabulary_path()).count() == 0
