"""A Merkle manifest of a table: one root digest stands for every row.

Each row is a leaf.  Leaves form a binary tree per group, ordered by id, and the
groups' subroots form the tree above them.  A row's path of sibling digests
leads from its leaf to the root, so a single row can be verified without
reading any other.

Where a leaf stands follows from bitmaps of the ids: each row of the directory
has the 64 ids of one word, as bits, and how many ids come before them.  A
leaf's place is that number plus the bits below its own, so the rows themselves
are never sorted.  The tree is then built in blocks of neighbouring places,
each reduced by several levels at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.storage import stored
from jobmart.operators.joins import checked_broadcast_join
from jobmart.operators.ranking import global_rank, running_total

# A block has 2 to this power places and is reduced by as many levels.
BLOCK_LEVELS = 10
ID_BITS = 6
# The word of rows without an id, below that of the least long.
NO_ID_WORD = -(2**57) - 1


def row_digest(*columns: str) -> Column:
    """SHA-256 over the columns in order: ``-`` for a null, else the value's
    length in bytes, a colon and the value.  No two rows of different values
    have the same encoding."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(name) for name in columns]), 256)


def group_key(column: str) -> Column:
    """A text that sorts like the column, nulls first, and is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _with_places(leaves: DataFrame) -> DataFrame:
    """Add ``place``, the number of smaller ids in the leaf's group, and ``n``,
    the number of the group's leaves, to distinct (grp, id)."""
    placed = leaves.withColumn("word", F.coalesce(F.shiftright("id", ID_BITS), F.lit(NO_ID_WORD))).withColumn(
        "bit", F.coalesce(F.col("id").bitwiseAND(F.lit(2**ID_BITS - 1)), F.lit(0)).cast("int")
    )
    bitmaps = placed.groupBy("grp", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    n_bits = F.bit_count("bits")
    counted = running_total(bitmaps, [F.col("grp"), F.col("word")], n_bits, "upto")
    directory = counted.withColumn("before", F.col("upto") - n_bits)
    groups = directory.groupBy("grp").agg(F.min("before").alias("first"), F.sum(n_bits).alias("n"))
    directory = checked_broadcast_join(directory, groups, "grp")
    below = F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, bit)")))
    return placed.join(directory, ["grp", "word"]).select(
        *leaves.columns, (F.col("before") - F.col("first") + below).alias("place"), "n"
    )


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _reduce_block(block: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Climb from one block's nodes to the node above all of them.

    ``path`` has a step per level: ``<`` and the sibling to the left, ``>`` and
    the one to the right, or nothing where a node is alone."""
    block = block.sort_values("place")
    nodes = block["digest"].tolist()
    single_block = block["n"].iat[0] <= 2**levels
    paths: list[list[str]] = [[] for _ in nodes]
    for level in range(levels):
        if single_block and len(nodes) == 1:
            break
        steps = [">" + right for right in nodes[1::2]] + [""] * (len(nodes) % 2)
        for slot, path in enumerate(paths):
            at = slot >> level
            path.append("<" + nodes[at - 1] if at % 2 else steps[at // 2])
        nodes = [_digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return pd.DataFrame(
        {"grp": block["grp"], "place": block["place"], "n": block["n"], "digest": block["digest"], "path": paths, "top": nodes[0]}
    )


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """(grp, place, digest, path, top) from (grp, place, digest, n): every
    node's path to the top node of its group."""
    block = F.shiftright("place", levels)
    rounds = []
    while True:
        reduced = nodes.groupBy("grp", block.alias("block")).applyInPandas(
            lambda nodes_of_block: _reduce_block(nodes_of_block, levels),
            "grp string, place long, n long, digest string, path array<string>, top string",
        )
        rounds.append(stored(reduced, "merkle-level"))
        nodes = rounds[-1].filter(F.col("place") % 2**levels == 0).select(
            "grp",
            block.alias("place"),
            F.col("top").alias("digest"),
            F.ceil(F.col("n") / 2**levels).alias("n"),
        )
        if nodes.filter("n > 1").isEmpty():
            break
    climbed = rounds.pop()
    while rounds:
        above = climbed.select("grp", F.col("place").alias("block"), F.col("path").alias("further"), F.col("top").alias("_top"))
        climbed = (
            rounds.pop()
            .withColumn("block", block)
            .join(above, ["grp", "block"])
            .select("grp", "place", "digest", F.concat("path", "further").alias("path"), F.col("_top").alias("top"))
        )
    return climbed.select("grp", "place", "digest", "path", "top")


def build_manifest(
    documents: DataFrame,
    columns: Sequence[str],
    group_col: str = "lang",
    id_col: str = "doc_id",
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """(grp, id, leaf, subroot, root, path) of every document.

    ``leaf`` is the digest of ``columns``.  Two neighbours become the digest of
    both digests, a last one without a neighbour the digest of its own, until
    one is left.  Groups come in the order of their names' bytes, documents
    without a group first; within a group those without an id come first.

    An id names one document of its group.  Rows repeated whole are one leaf.
    Of different rows with the same id the one with the smallest digest is in
    the manifest, and ``verify`` rejects the others.  An empty table has an
    empty manifest.
    """
    rows = documents.select(
        group_key(group_col).alias("grp"), F.col(id_col).cast("long").alias("id"), row_digest(*columns).alias("digest")
    )
    leaves = stored(rows.groupBy("grp", "id").agg(F.min("digest").alias("digest")), "merkle-leaves")
    placed = stored(_with_places(leaves), "merkle-places")
    trees = _climb(placed.select("grp", "place", "digest", "n"), block_levels)
    subroots = stored(trees.filter("place = 0").select("grp", "top"), "merkle-subroots")
    ranked = global_rank(subroots, [F.col("grp")])
    above = _climb(
        ranked.select(
            F.lit("").alias("grp"),
            (F.col("rank") - 1).cast("long").alias("place"),
            F.col("top").alias("digest"),
            F.lit(subroots.count()).cast("long").alias("n"),
        ),
        block_levels,
    )
    roots = above.select((F.col("place") + 1).alias("rank"), F.col("path").alias("further"), F.col("top").alias("root"))
    roots = ranked.select("grp", "rank").join(roots, "rank").drop("rank")
    return checked_broadcast_join(
        placed.select("grp", "place", "id").join(trees, ["grp", "place"]), roots, "grp"
    ).select(
        "grp", "id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "further").alias("path")
    )


def proof_digest(path: Column) -> Column:
    """The digest of a path's siblings in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.substring(step, 2, 64)), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    def climb(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        left = F.when(step.startswith("<"), sibling).otherwise("")
        right = F.when(step.startswith(">"), sibling).otherwise("")
        return F.sha2(F.concat(left, node, right), 256)

    return F.aggregate(path, leaf, climb)


def verify(
    documents: DataFrame, manifest: DataFrame, columns: Sequence[str], group_col: str = "lang", id_col: str = "doc_id"
) -> DataFrame:
    """Check documents against a manifest made earlier.

    Returns one row per document: its id, what the manifest has under that group
    and id (leaf, subroot, root, proof_sha256), the root that the document as it
    is now leads to, and whether that is the manifest's.  A document that the
    manifest doesn't have gets nulls and isn't verified.
    """
    now = documents.select(
        F.col(id_col), group_key(group_col).alias("_grp"), F.col(id_col).cast("long").alias("_id"), row_digest(*columns).alias("_now")
    )
    same = (F.col("_grp") == F.col("grp")) & F.col("_id").eqNullSafe(F.col("id"))
    folded = fold(F.col("_now"), F.col("path"))
    return now.join(manifest, same, "left").select(
        id_col,
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        folded.alias("folded_root"),
        F.coalesce(folded == F.col("root"), F.lit(False)).alias("verified"),
    )
