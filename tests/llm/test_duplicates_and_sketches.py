"""SimHash groups and paragraph sketches against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from jobmart.llm import paragraph_sketch, simhash


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """{id: smallest id reachable} by comparing all pairs."""
    values = sorted(set(prints.values()))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    first = {}
    for doc in sorted(prints):
        first.setdefault(find(prints[doc]), doc)
    return {doc: first[find(p)] for doc, p in prints.items()}


def test_near_duplicates_match_all_pairs(any_documents):
    expected = {r.doc_id: _fingerprint(r.text) for r in any_documents.select("doc_id", "text").collect()}
    got = simhash.near_duplicates(any_documents).withColumn("hex", simhash.fingerprint_text("fingerprint")).collect()
    assert {r.doc_id: r.hex for r in got} == {d: f"{p:016x}" for d, p in expected.items()}
    assert {r.doc_id: r.component_id for r in got} == _groups(expected)


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(20)) for _ in range(700)}
    values |= {rng.getrandbits(64) for _ in range(50)}
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    monkeypatch.setattr(simhash, "CROWDED_CELL", 5)
    from jobmart.operators.components import connected_components

    found = {r.node: r.component for r in connected_components(simhash.close_fingerprints(frame)).collect()}
    expected = _groups({v: v for v in values})
    ours = {}
    for s, v in signed.items():
        ours.setdefault(found.get(s, s), set()).add(v)
    theirs = {}
    for v, g in expected.items():
        theirs.setdefault(g, set()).add(v)
    assert sorted(map(sorted, ours.values())) == sorted(map(sorted, theirs.values()))


def test_no_documents_no_groups(no_documents):
    assert simhash.near_duplicates(no_documents).count() == 0


def test_sketches_recover_every_difference(spark):
    rng = random.Random(1)
    pairs = []
    for i, (shared, a, b) in enumerate([(0, 0, 0), (5, 0, 0), (0, 1, 0), (30, 3, 4), (10, 200, 0), (0, 300, 900), (2000, 1, 1)]):
        digest = lambda n: [rng.getrandbits(64) - (1 << 63) for _ in range(n)]
        common, only_a, only_b = digest(shared), digest(a), digest(b)
        pairs.append((i, "x", common + only_a, only_b + common, sorted(only_a), sorted(only_b)))
    frame = spark.createDataFrame([p[:4] for p in pairs], "id long, other string, a array<long>, b array<long>")
    got = {r.id: (sorted(r.only_a), sorted(r.only_b)) for r in paragraph_sketch.recover_differences(frame).collect()}
    assert got == {p[0]: p[4:] for p in pairs}


def test_two_texts_without_anything_in_common_need_few_steps(spark, monkeypatch):
    steps = []
    peel = paragraph_sketch._peel
    monkeypatch.setattr(paragraph_sketch, "_peel", lambda cells, table: steps.append(table) or peel(cells, table))
    rng = random.Random(2)
    digests = lambda: [rng.getrandbits(64) - (1 << 63) for _ in range(60)]
    pairs = spark.createDataFrame([(i, "x", digests(), digests()) for i in range(20)], "id long, other string, a array<long>, b array<long>")
    got = paragraph_sketch.recover_differences(pairs).collect()
    assert all(len(r.only_a) == len(r.only_b) == 60 for r in got) and len(got) == 20
    assert len(steps) <= 12


def test_near_copies_without_line_breaks_stay_alike(spark):
    # made-up words of 2 to 13 letters
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.choice([2, 3, 4, 5, 6, 7, 8, 13]))) for _ in range(2000)]
    rows = [
        (0, " ".join(words), " ".join([*words[:3], "inserted", *words[3:]])),
        (1, " ".join(words), " ".join([*words[:100], "new", *words[100:]])),
        (2, "one two three four five six seven eight", "one two three four five six other end"),
    ]
    versions = spark.createDataFrame([(*row, "") for row in rows], "doc_id long, text string, edited string, next_text string")
    near = {r.doc_id: r.near_edited for r in paragraph_sketch.fingerprint_versions(versions).collect()}
    assert near[0] > 0.95 and near[1] > 0.95 and 0.5 <= near[2] < 1


def test_likeness_follows_from_sets_and_from_the_fingerprints(any_documents):
    texts = any_documents.selectExpr("doc_id", "coalesce(text, '') AS text")
    following = texts.selectExpr("doc_id - 1 AS doc_id", "text AS next_text")
    versions = texts.join(following, "doc_id", "left").selectExpr(
        "*", "concat(left(text, length(text) - length(text) div 4), left(next_text, length(text) div 4)) AS edited"
    )
    digests = lambda name: paragraph_sketch.paragraph_digests(F.col(name)).alias(name)
    sets = {r.doc_id: [set(r[c]) for c in ("text", "edited", "next_text")] for r in versions.select("doc_id", *map(digests, ("text", "edited", "next_text"))).collect()}

    def alike(a, b):
        return 1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1

    found = paragraph_sketch.fingerprint_versions(versions).persist()
    rows = found.collect()
    assert len(rows) == len(sets)
    for r in rows:
        own, edited, following = sets[r.doc_id]
        assert r.near_edited == pytest.approx(alike(own, edited)) and r.near_next == pytest.approx(alike(own, following))
    pairs = found.selectExpr("doc_id AS id", "fingerprint AS a", "edited_fingerprint AS b")
    read = {r.id: r.likeness for r in paragraph_sketch.compare_fingerprints(pairs).collect()}
    assert len(read) == len(rows)
    assert all(read[r.doc_id] in (None, pytest.approx(r.near_edited)) for r in rows)
    few = [r.doc_id for r in rows if len(sets[r.doc_id][0] ^ sets[r.doc_id][1]) <= 10]
    assert sum(read[i] is not None for i in few) >= 0.9 * len(few) > 0


def test_repeated_and_null_ids_keep_their_rows(spark):
    rows = [(1, "one two", "one two", "x"), (1, "one two", "one two", "x"), (None, None, "a", None), (None, "b", "b", "b")]
    versions = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")
    got = [(r.doc_id, r.near_edited, r.near_next) for r in paragraph_sketch.fingerprint_versions(versions).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, 0), (1, 1, 0), (None, 0, 1), (None, 1, 1)], key=str)


@pytest.mark.parametrize("empty", [False, True])
def test_versions_of_odd_texts(odd_documents, no_documents, empty):
    docs = no_documents if empty else odd_documents
    versions = docs.selectExpr("doc_id", "text", "text AS edited", "'something else entirely' AS next_text")
    rows = paragraph_sketch.fingerprint_versions(versions).collect()
    assert len(rows) == docs.count()
    assert all(r.near_edited == 1 and r.fingerprint == r.edited_fingerprint and r.near_next == 0 for r in rows)
    assert {r.doc_id: r.n_chars for r in rows} == {r.doc_id: len(r.text or "") for r in docs.collect()}
    by_id = {r.doc_id: r.fingerprint for r in rows}
    assert empty or by_id[0] == by_id[1] != by_id[2]
