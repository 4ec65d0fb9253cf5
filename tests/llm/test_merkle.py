"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from jobmart.llm import merkle

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(row):
    values = [None if row[c] is None else str(row[c]) for c in COLUMNS]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root of some nodes and each node's siblings."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            siblings[i] += nodes[place ^ 1 : (place ^ 1) + 1]
            places[i] = place // 2
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda row: (row["doc_id"] is not None, row["doc_id"]))
        trees[name] = plain_tree([plain_leaf(row) for row in groups[name]])
    root, above = plain_tree([trees[name][0] for name in names])
    return {
        (name, row["doc_id"]): (plain_leaf(row), trees[name][0], root, digest("".join(siblings + above[i])))
        for i, name in enumerate(names)
        for row, siblings in zip(groups[name], trees[name][1])
    }


def checked(documents, now=None, **options):
    manifest = merkle.build_manifest(documents, COLUMNS, **options)
    return merkle.verify(documents if now is None else now, manifest, COLUMNS)


@pytest.mark.parametrize("levels", [3, 10])
def test_manifest_equals_a_plain_tree(any_documents, levels):
    want = plain_manifest([r.asDict() for r in any_documents.select(COLUMNS).collect()])
    found = checked(any_documents, block_levels=levels).collect()
    assert len(found) == len(want) and all(r.verified and r.folded_root == r.root for r in found)
    assert {(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == {
        (doc_id, *values) for (_, doc_id), values in want.items()
    }


def test_places_of_sparse_negative_and_missing_ids(spark):
    ids = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**40, 2**63 - 1]
    rows = [(i, lang, "s", None, "text") for lang in (None, "", "en") for i in ids]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, text string")
    want = plain_manifest([r.asDict() for r in documents.collect()])
    found = {(r.leaf, r.subroot, r.root, r.proof_sha256) for r in checked(documents).collect()}
    assert found == set(want.values())


def test_changed_unknown_and_conflicting_documents_are_not_verified(spark, some_documents):
    documents = some_documents.filter("doc_id < 100")
    changed = documents.withColumn("n_chars", F.when(F.col("doc_id") == 7, 1).otherwise(F.col("n_chars")))
    assert [r.doc_id for r in checked(documents, changed).filter("not verified").collect()] == [7]
    unknown = checked(documents.filter("doc_id > 0"), documents).filter("not verified").collect()
    assert [(r.doc_id, r.root) for r in unknown] == [(0, None)]
    # rows repeated whole are one leaf; of two rows with the same id one is in the manifest
    both = changed.unionByName(documents)
    found = checked(both).collect()
    assert [r.doc_id for r in found if not r.verified] == [7] and len(found) == 200


def test_empty_table_has_an_empty_manifest(no_documents):
    assert merkle.build_manifest(no_documents, COLUMNS).count() == 0
    assert checked(no_documents).count() == 0
