"""Document fingerprints that tell how two texts differ.

A text is a set of paragraph digests; long lines count as several paragraphs.
The fingerprint is an invertible Bloom lookup table of that set: each digest
is added to one cell in each of three tables, and a cell holds the number of
its digests, their exclusive or, and that of their check values.  Subtracting
two versions cell by cell cancels what they share.  A cell with one digest
left reveals it; taking the digest out of its other cells reveals more, until
the whole difference is known.  Two written fingerprints can be compared like
that by themselves.  If too much differs for their size, larger tables are made
from the digests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.storage import stored
from jobmart.llm.words import bound

TABLES = 3
PRINT_WIDTH = 8  # cells in each table of the written fingerprint
HEAD_WORDS = 32  # at the beginning of a text, cut into smaller runs
# The most words in a run, and the characters of a word that ends one.
HEAD_RUN = (3, 6)
RUN = (48, 12)
ROOM = 4  # cells for each digest of both texts in each of the larger tables
GROWTH = 3  # of these after another failure
PASSES = 4  # over the three tables before a difference counts as too large
# The same where a failure only means larger tables; with the room that those
# have, nearly all digests stand alone and one pass finds them.
FIRST_PASSES, LARGER_PASSES = 2, 1
CHECK_SEED = 101
CELL_BITS = 21  # of a digest that choose its cell in one table
CELL_HEX = (2, 8, 16, 8)  # digits of a written cell: place, number, digests, checks


def _runs(text: Column, most: int, long_word: int) -> Column:
    """A text cut at line ends, after words of ``long_word`` characters or more,
    and after ``most`` words without one."""
    space = r"[^\S\n]*+"
    short = rf"(?:(?!\S{{{long_word}}})\S++{space}){{1,{most - 1}}}+"
    run = rf"{short}(?:\S++{space})?+|\S++{space}"
    return F.regexp_extract_all(text, F.lit(run), F.lit(0))


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs: its lines, or runs of
    words in longer ones.  Runs end after long words, so those behind an
    inserted or deleted word stay the same.  They are shorter in the first words
    of a text, which are all that a short text has.  White space between
    paragraphs is ignored."""

    def of(whole: Column) -> Column:
        head = F.regexp_extract(whole, r"^\s*+(?:\S++\s*+){0,%d}+" % HEAD_WORDS, 0)
        tail = F.substr(whole, F.length(head) + 1)
        return F.concat(_runs(head, *HEAD_RUN), _runs(tail, *RUN))

    runs = bound(F.coalesce(text, F.lit("")), of)
    return F.array_distinct(F.transform(runs, lambda run: F.xxhash64(F.rtrim(run))))


def _cell(digest: Column, table: int, width: Column) -> Column:
    bits = F.shiftrightunsigned(digest, CELL_BITS * table).bitwiseAND(F.lit((1 << CELL_BITS) - 1))
    # very large tables need more bits than a third of the digest has
    place = F.when(width < 1 << (CELL_BITS - 3), bits).otherwise(F.xxhash64(digest, F.lit(table)))
    return (F.pmod(place, width) + table * width).cast("int")


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(CHECK_SEED)).bitwiseAND(F.lit((1 << 32) - 1))


def _entries(digests: DataFrame) -> DataFrame:
    """Replace each row's ``digest`` by its entries in the three tables."""
    cells = F.explode(F.array(*[_cell(F.col("digest"), t, F.col("width")) for t in range(TABLES)]))
    return digests.withColumn("check", _check(F.col("digest"))).withColumn("cell", cells)


def fingerprints(digests: DataFrame) -> DataFrame:
    """(id, version, fingerprint) from digest sets (id, version, digests).

    A fingerprint is text, equal for equal sets: the cells in use in base 64, 17
    bytes each.  Sets without digests have none and are left out.
    """
    each = digests.repartition("id").select("id", "version", F.lit(PRINT_WIDTH).alias("width"), F.explode("digests").alias("digest"))
    cells = (
        _entries(each)
        .groupBy("id", "version", "cell")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
    )
    numbers = zip(("cell", "n", "digest", "check"), CELL_HEX)
    written = F.concat(*[F.lpad(F.hex(F.col(name).cast("long")), digits, "0") for name, digits in numbers])
    joined = F.array_join(F.sort_array(F.collect_list(written)), "")
    return cells.groupBy("id", "version").agg(F.base64(F.unhex(joined)).alias("fingerprint"))


def _signed_sides() -> Column:
    """One row for ``a`` with sign 1 and one for ``b`` with sign -1."""
    sides = [F.struct(F.lit(sign).alias("sign"), F.col(name).alias("side")) for sign, name in ((1, "a"), (-1, "b"))]
    return F.explode(F.array(*sides))


def _written_cells(fingerprint: Column) -> Column:
    """The cells of a fingerprint as (cell, n, digest, check)."""
    place, number, digest, _ = CELL_HEX

    def cell(text: Column) -> Column:
        part = lambda start, digits: F.conv(F.substring(text, start + 1, digits), 16, -10).cast("long")
        return F.struct(
            part(0, place).cast("int").alias("cell"),
            part(place, number).alias("n"),
            part(place + number, digest).alias("digest"),
            part(place + number + digest, CELL_HEX[3]).alias("check"),
        )

    return F.transform(F.regexp_extract_all(F.hex(F.unbase64(fingerprint)), F.lit(f".{{{sum(CELL_HEX)}}}"), F.lit(0)), cell)


def compare_fingerprints(pairs: DataFrame) -> DataFrame:
    """(id, likeness) of two written fingerprints (id, a, b), nothing else needed.

    The likeness is null where the texts differ in more than the fingerprints
    can tell: in about 18 paragraphs or more.  ``id`` must be unique.
    """
    sides = pairs.repartition("id").select("id", _signed_sides().alias("s"))
    cells = sides.select("id", "s.sign", F.explode(_written_cells(F.col("s.side"))).alias("c"))
    # every digest is in the first table once
    sizes = cells.filter(F.col("c.cell") < PRINT_WIDTH).groupBy("id").agg(F.sum("c.n").alias("total"))
    signed = cells.select(
        "id", F.lit(0).alias("other"), F.lit(PRINT_WIDTH).alias("width"), F.lit(None).cast("long").alias("found"),
        "c.cell", (F.col("sign") * F.col("c.n")).alias("n"), "c.digest", "c.check",
    )
    counts = _peeled(_summed(signed)).groupBy("id").agg(
        F.count("found").alias("different"), F.count_if(F.col("found").isNull()).alias("left")
    )
    different = F.when(F.coalesce("left", F.lit(0)) == 0, F.coalesce("different", F.lit(0)))
    total = F.coalesce("total", F.lit(0))
    return pairs.select("id").join(sizes, "id", "left").join(counts, "id", "left").select(
        "id", F.when(different.isNotNull(), likeness(total, F.lit(0), different)).alias("likeness")
    )


def _subtracted(pairs: DataFrame) -> DataFrame:
    """The cells of each pair's first sketch minus its second."""
    each = pairs.select("id", "other", "width", _signed_sides().alias("s")).select(
        "id", "other", "width", F.lit(None).cast("long").alias("found"), F.col("s.sign").alias("n"), F.explode("s.side").alias("digest")
    )
    return _summed(_entries(each))


def _summed(entries: DataFrame) -> DataFrame:
    """Cells with the same place added up; empty ones are dropped.  Digests
    already found travel along as rows without a cell."""
    return (
        entries.groupBy("id", "other", "width", "cell", "found")
        .agg(F.sum("n").cast("int").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
        .filter("found IS NOT NULL OR n != 0 OR digest != 0 OR check != 0")
    )


def _peel(cells: DataFrame, table: int) -> DataFrame:
    """Take the digests that stand alone in a cell of one table out of all
    tables.  A digest has one cell in each table, so none is taken twice."""
    digest, check, n, width = (F.col(c) for c in ("digest", "check", "n", "width"))
    here = F.col("found").isNull() & (F.floor(F.col("cell") / width) == table)
    alone = here & (F.abs(n) == 1) & (check == _check(digest))

    def entry(cell: Column, found: Column, n: Column) -> Column:
        return F.struct(
            cell.alias("cell"), found.cast("long").alias("found"), n.alias("n"), digest.alias("digest"), check.alias("check")
        )

    others = [entry(_cell(digest, t, width), F.lit(None), -n) for t in range(TABLES) if t != table]
    kept = F.array(entry(F.col("cell"), F.col("found"), n))
    taken = F.array(entry(F.lit(-1), digest, n), *others)
    moved = cells.select("id", "other", "width", F.explode(F.when(alone, taken).otherwise(kept)).alias("e"))
    return _summed(moved.select("id", "other", "width", "e.*"))


def _peeled(cells: DataFrame, passes: int = PASSES) -> DataFrame:
    return reduce(_peel, list(range(TABLES)) * passes, cells)


def recover_differences(pairs: DataFrame) -> DataFrame:
    """(id, other, only_a, only_b) from digest sets (id, other, a, b).

    ``only_a`` and ``only_b`` are the digests that one side alone has, both
    recovered from the difference of the sketches.  The first sketches are the
    written fingerprints.  Pairs that differ in too much for them get tables with
    room for all their digests, and larger ones until all are recovered.  Pairs
    are told apart by ``id`` and ``other``, which must be unique.
    """
    pending = pairs.withColumn("width", F.lit(PRINT_WIDTH))
    recovered = []
    while True:
        # all cells of a pair stay in one partition, so peeling moves no data
        passes = LARGER_PASSES if recovered else FIRST_PASSES
        cells = _peeled(_subtracted(pending.repartition("id")), passes)
        side = lambda sign: F.collect_list(F.when((F.col("n") == sign) & F.col("found").isNotNull(), F.col("found")))
        outcome = stored(
            cells.groupBy("id", "other").agg(
                side(1).alias("only_a"), side(-1).alias("only_b"), F.count_if(F.col("found").isNull()).alias("left")
            ),
            "sketch-differences",
        )
        recovered.append(outcome.filter("left = 0").drop("left"))
        failed = outcome.filter("left > 0").select("id", "other")
        if failed.isEmpty():
            break
        room = F.ceil((F.size("a") + F.size("b")) * F.lit(ROOM)) + PRINT_WIDTH
        larger = room * GROWTH ** (len(recovered) - 1)
        pending = pairs.join(failed, ["id", "other"]).withColumn("width", larger.cast("int"))
    found = reduce(DataFrame.unionByName, recovered)
    none = F.array().cast("array<bigint>")
    return pairs.select("id", "other").join(found, ["id", "other"], "left").select(
        "id", "other", F.coalesce("only_a", none).alias("only_a"), F.coalesce("only_b", none).alias("only_b")
    )


def likeness(n_a: Column, n_b: Column, n_different: Column) -> Column:
    """The share of both texts' paragraphs that the other has too; 1 for two
    texts without any."""
    total = n_a + n_b
    return F.when(total == 0, 1.0).otherwise(1.0 - n_different / total)


def fingerprint_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint texts and compare each with its edited and its next text.

    Takes (doc_id, text, edited, next_text).  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next, a
    row for each row, repeated and null ids included.  Null texts count as empty;
    the fingerprint of a text without words is empty.  An empty table has an
    empty result.
    """
    text, edited = (F.coalesce(c, F.lit("")) for c in ("text", "edited"))
    digests = stored(
        versions.select(
            F.monotonically_increasing_id().alias("id"),
            "doc_id",
            F.length(text).cast("long").alias("n_chars"),
            F.sha2(edited, 256).alias("edited_sha256"),
            paragraph_digests(text).alias("own"),
            paragraph_digests(edited).alias("edited"),
            paragraph_digests(F.col("next_text")).alias("next"),
        ),
        "paragraph-digests",
    )

    def each(*columns: str) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("digests")) for i, c in enumerate(columns)]))

    pairs = digests.select("id", F.col("own").alias("a"), each("edited", "next").alias("p")).select(
        "id", F.col("p.i").alias("other"), "a", F.col("p.digests").alias("b")
    )
    different = recover_differences(pairs).groupBy("id")
    n_different = F.size("only_a") + F.size("only_b")
    counts = different.agg(*[F.max(F.when(F.col("other") == i, n_different)).alias(f"n_{i}") for i in range(2)])
    sets = digests.select("id", each("own", "edited").alias("p")).select("id", F.col("p.i").alias("version"), "p.digests")
    written = fingerprints(sets).groupBy("id").agg(
        *[F.max(F.when(F.col("version") == i, F.col("fingerprint"))).alias(f"print_{i}") for i in range(2)]
    )
    sizes = digests.select(
        "id", "doc_id", "n_chars", "edited_sha256", *[F.size(c).alias(c) for c in ("own", "edited", "next")]
    )
    return sizes.join(counts, "id").join(written, "id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.coalesce("print_0", F.lit("")).alias("fingerprint"),
        F.coalesce("print_1", F.lit("")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited"), F.col("n_0")).alias("near_edited"),
        likeness(F.col("own"), F.col("next"), F.col("n_1")).alias("near_next"),
    )
