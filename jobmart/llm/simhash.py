"""SimHash near-duplicates: groups of documents whose fingerprints are close.

A fingerprint's 64 bits are cut into 2-bit segments and mapped to the
segments' bit counts.  The Manhattan distance of two such vectors never
exceeds the fingerprints' bit distance, so a range join of the vectors finds
every close pair and an exact bit comparison settles it.

The range join runs on a grid.  The segments are dealt into groups; vectors
within distance d differ in at most d groups, so they share a grid cell made
of all but d groups.  A cell may still be crowded, as when thousands of
copies differ in a word or two.  Fingerprints in crowded cells are linked
through the points between them instead: two fingerprints are at most 2 bits
apart exactly when some 64-bit value is within 1 bit of both.  That takes 65
rows for a fingerprint however many neighbours it has, so no group is
expanded into its pairs and no link is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.storage import stored
from jobmart.operators.components import connected_components

HASH_SEED = 42
CHUNK = 1 << 16
SEGMENT_GROUPS = 6
CROWDED_CELL = 128
LOW_BITS = 0x5555555555555555


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text: a bit is set if more than half of
    the shingles' hashes have it.  A text without words gives 0; one with
    fewer words than a shingle is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED)
                for i in range(start, min(n, start + CHUNK))
            ),
            np.dtype("<u8"),
        )
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(np.dtype("<i8"))[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every whole text."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_fingerprint(text, shingle_words)).astype("int64")

    return documents.select(F.col(id_col), fingerprint(F.col(text_col)).alias("fingerprint"))


def _segment_counts(fingerprint: Column) -> Column:
    """The bit counts (0 to 2) of the 32 segments, packed in 2 bits each."""
    low = fingerprint.bitwiseAND(F.lit(LOW_BITS))
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _manhattan(a: Column, b: Column) -> Column:
    """The Manhattan distance of two packed vectors of segment counts."""
    total = F.lit(0)
    for shift in range(0, 64, 2):
        a_count, b_count = (F.shiftrightunsigned(x, shift).bitwiseAND(F.lit(3)) for x in (a, b))
        total = total + F.abs(a_count - b_count)
    return total


def _cell_masks(max_distance: int) -> list[int]:
    """For each choice of all but ``max_distance`` groups, the bits of their
    segments as a signed 64-bit mask."""
    masks = []
    for left_out in combinations(range(SEGMENT_GROUPS), max_distance):
        mask = sum(3 << (2 * s) for s in range(32) if s % SEGMENT_GROUPS not in left_out)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    return masks


def close_fingerprints(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """(src, dst) links that join up all of the ``fingerprint`` values within
    ``max_distance`` (0 or 2) bits of each other."""
    if max_distance not in (0, 2):
        raise ValueError("max_distance must be 0 or 2")
    if max_distance == 0:
        return distinct.select(F.col("fingerprint").alias("src"), F.col("fingerprint").alias("dst")).filter(F.lit(False))
    counts = _segment_counts(F.col("fingerprint"))
    cells = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*[counts.bitwiseAND(F.lit(mask)) for mask in _cell_masks(max_distance)])).alias("choice", "cell"),
    )
    sizes = cells.groupBy("choice", "cell").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = stored(cells.join(sizes, ["choice", "cell"]), "simhash-cells")

    sparse = shared.filter(F.col("size") <= CROWDED_CELL)
    left = sparse.select("choice", "cell", F.col("fingerprint").alias("src"))
    right = sparse.select("choice", "cell", F.col("fingerprint").alias("dst"))
    src, dst = F.col("src"), F.col("dst")
    near = (_manhattan(_segment_counts(src), _segment_counts(dst)) <= max_distance) & (
        F.bit_count(src.bitwiseXOR(dst)) <= max_distance
    )
    pairs = left.join(right, ["choice", "cell"]).filter((src < dst) & near).select("src", "dst")

    crowded = shared.filter(F.col("size") > CROWDED_CELL).select("fingerprint").distinct()
    flips = [0] + [1 << bit for bit in range(63)] + [-(1 << 63)]
    points = crowded.select(
        F.col("fingerprint").alias("src"),
        F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(flip).cast("long")) for flip in flips])).alias("point"),
    )
    centres = points.groupBy("point").agg(F.min("src").alias("dst"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    through_points = points.join(centres, "point").filter("src != dst").select("src", "dst")
    return pairs.unionByName(through_points).distinct()


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """(id, fingerprint, component_id) for every document.

    Documents belong together when a chain of fingerprints, each within
    ``max_distance`` bits of the next, connects them; ``component_id`` is the
    smallest id of the group.  Equal texts share a fingerprint, so copies
    count once in the search.  Null and wordless texts have fingerprint 0 and
    are linked like any other; repeated ids keep all of their rows.
    """
    prints = stored(fingerprints(documents, id_col, text_col, shingle_words), "simhash-fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    groups = connected_components(close_fingerprints(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(id_col, "fingerprint", "component_id")


def fingerprint_text(fingerprint: Column) -> Column:
    """16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
