"""BPE encoding by a table of distinct words, and decoding by a table of pieces.

Texts are split at spaces, where the vocabulary always starts a new token with
the space in it.  The words are counted over all texts, and each distinct one
in the table is encoded once.  A text's ids are then its words' ids, looked up
in the table and joined in the order of their positions.  Only where there is
more white space than one space, words are encoded with what stands beside them.

Every task gets the table, so it has at most ``table_words`` words of at most
``WORD_CHARS`` characters, the most frequent ones, whatever the size of the
corpus.  Each ``TEXTS_AT_ONCE`` texts encode their other words, rare or very long, once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.storage import stored
from jobmart.llm.tokens import TextEncoder, encoder

TABLE_WORDS = 250_000
WORD_CHARS = 48
ENCODING_TASKS = 32
# Texts whose words are held as Python strings at a time.
TEXTS_AT_ONCE = 500


def split_words(text: Column) -> Column:
    """A text's parts between its spaces, empty ones included."""
    return F.split(F.coalesce(text, F.lit("")), " ")


def _encode_word(word: str, vocabulary: TextEncoder) -> bytes | None:
    """The ids of a word with the space before it; None if white space at its
    ends, or the lack of a word, could join up with what stands beside it."""
    if not word or word[0].isspace() or word[-1].isspace():
        return None
    return vocabulary.text_ids(" " + word)


class _WordIds(dict):
    """The ids of words; one that isn't there is encoded when first asked for."""

    def __init__(self, table: pa.Table, vocabulary: TextEncoder):
        super().__init__(zip(table["word"].to_pylist(), table["ids"].to_pylist()))
        self._vocabulary = vocabulary
        self._added: list[str] = []

    def __missing__(self, word: str) -> bytes | None:
        ids = self[word] = _encode_word(word, self._vocabulary)
        self._added.append(word)
        return ids

    def forget_added(self) -> None:
        for word in self._added:
            del self[word]
        self._added.clear()

    def of_text(self, words: Sequence[str]) -> bytes:
        """The ids of a whole text, given split at its spaces."""
        first, *rest = words
        ids = [self[word] for word in rest]
        if None not in ids and not first[-1:].isspace() and (first or not rest):
            return b"".join([self._vocabulary.text_ids(first), *ids])
        runs = [[first]]
        for word in rest:
            before = runs[-1][-1]
            if before and not before[-1].isspace() and word and not word[0].isspace():
                runs.append(["", word])
            else:
                runs[-1].append(word)
        return b"".join([self._run_ids(run) for run in runs])

    def _run_ids(self, run: list[str]) -> bytes:
        known = self[run[1]] if len(run) == 2 and not run[0] else None
        return known or self._vocabulary.text_ids(" ".join(run))


def build_word_table(words: DataFrame, vocabulary: str, table_words: int = TABLE_WORDS) -> DataFrame:
    """(word, ids) of the most frequent ones among all rows of ``word``."""
    frequent = (
        words.groupBy("word")
        .count()
        .filter((F.col("count") > 1) & (F.length("word") <= WORD_CHARS))
        .orderBy(F.desc("count"), "word")
        .limit(table_words)
        .select("word")
        .repartition(ENCODING_TASKS, "word")
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(ids=[_encode_word(word, encoder(vocabulary)) for word in batch["word"]])

    return stored(stored(frequent, "frequent-words").mapInPandas(encode, "word string, ids binary"), "word-table")


def encode_texts(
    documents: DataFrame,
    vocabulary: str,
    table_words: int = TABLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, ids): every text's token ids as little-endian unsigned 32-bit numbers.

    They are those of the ``tokenizers`` library without special tokens added;
    a special token written out in a text is encoded as such.  A null text
    counts as empty and has no ids.  Each row gives one row, whatever its id.
    """
    texts = documents.select(F.col(id_col).alias("id"), split_words(F.col(text_col)).alias("words"))
    table = build_word_table(texts.select(F.explode("words").alias("word")), vocabulary, table_words)
    shared = documents.sparkSession.sparkContext.broadcast(table.toArrow())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _WordIds(shared.value, encoder(vocabulary))
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = [ids_of.of_text(words) for words in part.column("words").to_pandas()]
                ids_of.forget_added()
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    kind = documents.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """(id, ids, text) from (id, ids): the pieces that the ids stand for, joined
    and read as UTF-8, special tokens included.  Bytes that aren't UTF-8 become
    U+FFFD, null ids an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(vocabulary).pieces()
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = []
                for ids in part.column("ids"):
                    numbers = np.frombuffer(ids.as_py() or b"", "<u4").tolist()
                    texts.append(b"".join([pieces[i] for i in numbers]).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    return rows.mapInArrow(decode, f"id {kind}, ids binary, text string").withColumnRenamed("id", id_col)
