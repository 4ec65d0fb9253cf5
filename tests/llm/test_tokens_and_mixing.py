"""Token ids, packing, token files and source mixing."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobmart.llm import packing, token_counts
from jobmart.llm.mixing import mix_sources
from jobmart.llm.tokens import encoder, vocabulary_path
from jobmart.llm.words import first_words, words


@pytest.fixture(scope="module")
def reference_tokenizer():
    return Tokenizer.from_file(vocabulary_path())


SPACES = ["a  b", " a b ", "a \n b", "a\n \n b c", "a\u00a0 b \u00a0c", "tab\t x \t y", "x \u2003 y", "it's we'll 123 4567 \u0663\u0664 x\u00b2", " ", "a  "]


def test_ids_equal_the_tokenizers_librarys(any_documents, reference_tokenizer):
    texts = SPACES + [r.text or "" for r in any_documents.select("text").limit(300).collect()]
    ours = encoder(vocabulary_path())
    for text in texts:
        text = text[:20_000]
        assert ours.ids(text).tolist() == reference_tokenizer.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_packing_keeps_every_token_in_gapless_sequences(any_documents):
    pieces = packing.token_pieces(any_documents, vocabulary_path())
    rows = packing.pack(pieces).collect()
    ids = defaultdict(dict)
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        ids[r.doc_id][r.start] = (r.piece, np.frombuffer(r.ids, "<u4"))
        sequences[r.sequence_id].append((r.offset, r.length))
    ours = encoder(vocabulary_path())
    texts = any_documents.select("doc_id", "text").collect()
    assert len(ids) == len(texts)
    for r in texts:
        parts = [ids[r.doc_id][start] for start in sorted(ids[r.doc_id])]
        assert [piece for piece, _ in parts] == list(range(len(parts)))
        assert all(len(x) == 2048 for _, x in parts[1:])
        assert np.concatenate([x for _, x in parts]).tolist() == [*ours.ids(r.text or "").tolist(), 0]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(length for places in sequences.values() for _, length in places)
    assert len(sequences) <= math.ceil(total / 2048) * 1.03 + 2


def test_every_capacity_holds():
    lengths = np.random.default_rng(2).integers(1, 400, 3000)
    limits = packing.Capacities(tokens=1000, documents=7, attention=250_000)
    bins, offsets = packing.best_fit(lengths, limits)
    for b in np.unique(bins):
        inside = lengths[bins == b]
        assert inside.sum() <= 1000 and len(inside) <= 7 and (inside**2).sum() <= 250_000
    with pytest.raises(ValueError):
        packing.best_fit(np.array([1001]), limits)


def test_packing_nothing(no_documents):
    assert packing.pack(packing.token_pieces(no_documents, vocabulary_path())).count() == 0


@pytest.mark.parametrize("block_bytes", [2, 6, 1 << 20])
def test_token_counts_across_blocks(spark, tmp_path, block_bytes):
    end = 9
    files = {"a": [1, 2, 9, 9, 3, 3, 3, 3, 3, 3, 3, 9], "b": [9], "c": [4, 4], "d": [], "e": [1, 9, 2, 2, 2, 2, 2], "f": [9, 9, 9]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / f"{name}.tokens")
    (tmp_path / "notes.txt").write_text("not a token file")
    expected = []
    for name, ids in files.items():
        start, n = 0, 0
        for i, x in enumerate([*ids, None]):
            if x == end or (x is None and i > start):
                expected.append((name, n, start, i - start))
                start, n = i + 1, n + 1
    rows = token_counts.document_token_counts(spark, str(tmp_path), end, block_bytes=block_bytes).collect()
    got = [(r.file.rsplit("/", 1)[-1][0], r.document, r.start, r.n_tokens) for r in rows]
    assert sorted(got) == sorted(expected)


def _expected_targets(sizes, weights, share, repeats):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > repeats * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        for s in full:
            target[s] = repeats * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_meets_its_targets(any_documents):
    rows = mix_sources(any_documents, F.size(words(F.col("text")))).collect()
    assert len(rows) == any_documents.count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += sum(r.copies)
        assert len(r.copies) <= 2 and all(0 < n <= r.size for n in r.copies)
    targets = _expected_targets(sizes, (5, 2, 1), 1.5, 2)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
    assert sum(taken.values()) == math.floor(1.5 * sum(sizes.values()))
    again = mix_sources(any_documents.repartition(5), F.size(words(F.col("text")))).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in rows)


def test_mix_takes_what_a_plain_queueing_loop_takes(any_documents):
    rows = (
        mix_sources(any_documents, F.size(words(F.col("text"))), seed=3, piece=10)
        .withColumn("place", F.xxhash64(F.lit(3), "doc_id"))
        .collect()
    )
    queues = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.place, r.doc_id)):
        queues[r.source].append(r)
    order = sorted(queues, key=lambda s: (s is None, (s or "").encode()))
    waiting, done, taken = [], defaultdict(int), defaultdict(int)

    def pieces(source):
        for copy in range(2):
            for r in queues[source]:
                for _ in range(r.size):
                    yield r.doc_id, copy, 1

    def serve(i, queue):
        doc, copy, n = next(queue, (None, None, 0))
        if n:
            done[i] += n
            weight = (5, 2, 1)[i % 3]
            heapq.heappush(waiting, (done[i] / weight, weight, i, doc, copy, n, queue))

    for i, source in enumerate(order):
        serve(i, pieces(source))
    left = math.floor(1.5 * sum(r.size for r in rows))
    while left > 0:
        _, _, i, doc, copy, n, queue = heapq.heappop(waiting)
        taken[doc, copy] += min(n, left)
        left -= n
        serve(i, queue)
    assert {(r.doc_id, copy): n for r in rows for copy, n in enumerate(r.copies)} == taken


def test_first_words_keep_their_white_space(spark):
    rows = spark.createDataFrame([(" a\n\tbc  d \n", n) for n in range(1, 5)], "text string, n long")
    got = [r[0] for r in rows.select(first_words(F.col("text"), F.col("n"))).collect()]
    assert got == [" a", " a\n\tbc", " a\n\tbc  d", " a\n\tbc  d \n"]


def test_mixing_nothing(no_documents):
    assert mix_sources(no_documents, F.size(words(F.col("text")))).count() == 0
