"""Rows that every operator has to cope with.  All texts are made up."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, host string, size string, id string"


def _rows():
    plain = "The quick brown fox jumps over the lazy dog near the old stone bridge at dawn today"
    texts = [
        plain, plain, plain + " again", None, "", "   \n\t ", "one", "two words",
        "word " * 50_000, "a line\n" * 40 + "end", "\n".join(f"line {i} of a longer text, number {i * i}" for i in range(3000)),
        "nul\x00 and \u00a0no-break \u2003spaces, emoji \U0001f600 and combining e\u0301", "#$% | <> && ** " * 10,
        "ABC Def ghi " * 9, "<|endoftext|> inside <|im_start|> a text",
    ]
    return [
        (i, text, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None, "clash", "clash", "clash")
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(_rows(), DOCUMENTS).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def some_documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


@pytest.fixture(scope="session", params=["odd", "some"])
def any_documents(request, odd_documents, some_documents):
    return odd_documents if request.param == "odd" else some_documents
