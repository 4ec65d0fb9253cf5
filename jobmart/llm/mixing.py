"""Mixing sources to target weights by weighted fair queueing.

Each source's documents wait in a shuffled queue, as often as they may be
repeated, and are served in pieces of a few words.  A piece's virtual finish
time is its source's words up to its end, divided by the source's weight.  The
pieces of all queues are sorted by finish time and taken until the total budget
is spent.  A source whose queue runs out leaves its share to the others by
weight.  Pieces keep a long document from taking its source past its target.
The words around the place where each queue stopped are then served one by one
in the same order, so the size of the pieces doesn't change the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.llm.storage import stored
from jobmart.operators.ranking import running_total

PIECE_WORDS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Add ``place``, ``weight``, ``target`` and ``before`` to (source, source_size),
    one row for each source.

    Sources in code-point order (``place``), null last, take the weights in
    turn.  They share ``share`` times all sizes by weight; a target stops at
    ``max_repeats`` times its source's size and the excess goes to the others
    by weight.  ``before`` is the size of all sources ahead in that order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name)
    turn = F.pmod(place - 1, F.lit(len(weights)))
    everything = Window.partitionBy()
    weighed = sizes.select(
        "source",
        "source_size",
        place.alias("place"),
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.sum("source_size").over(by_name.rowsBetween(Window.unboundedPreceding, 0)) - F.col("source_size")).alias("before"),
        (F.sum("source_size").over(everything) * share).alias("budget"),
        (F.col("source_size") * float(max_repeats)).alias("limit"),
    )
    # Filling the sources that reach their limit first leaves the others the
    # most words for each unit of weight: the largest such level holds for all.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit")
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("level", (F.col("budget") - filled) / open_weight)
    target = F.least(F.col("limit"), F.col("weight") * F.max("level").over(everything))
    return levelled.select("source", "source_size", "place", "weight", target.alias("target"), "before")


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    piece: int = PIECE_WORDS,
) -> DataFrame:
    """(id, source, size, source_size, target, copies) for every document.

    ``copies`` holds the words that the mix takes of each copy of the document:
    its size, or less for the copy that its source is at when the budget is
    spent.  There are at most ``max_repeats`` copies, none for a document left
    out.  A source misses its target by a word or so.
    The shuffle depends on ids and ``seed`` alone: reruns agree.  A null source
    is a source of its own.  Documents of size 0 are not taken.  Repeated rows
    queue like different documents.  An empty table has an empty result.
    """
    rows = stored(
        documents.select(
            F.col(id_col), F.col(source_col).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size")
        ),
        "mix-sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, max_repeats), "mix-targets")

    # One running total over all rows sorted by source gives every source's
    # own running total, and sorts a source of any size in many tasks.
    queue = [F.col("source").asc_nulls_last(), F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col), F.col("size")]
    queued = running_total(rows, queue, F.col("size"), "_total")
    own = targets.withColumnRenamed("source", "_source")
    queued = stored(
        queued.join(own, queued["source"].eqNullSafe(own["_source"])).select(
            id_col, "source", "size", "source_size", "target", "place", "weight",
            (F.col("_total") - F.col("before") - F.col("size")).alias("ahead"),
        ),
        "mix-queues",
    )

    # Stored, the sums have a shuffle of their own or none, so that Spark can split a source with many documents.
    served = stored(_served_words(queued, targets, weights, share, max_repeats, piece), "mix-served")
    words_served = F.coalesce(F.col("served"), F.lit(0))
    taken = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)),
        lambda copy: F.least(F.col("size"), words_served - F.col("ahead") - copy * F.col("source_size")),
    )
    return queued.join(served, "place", "left").select(
        id_col, "source", "size", "source_size", "target",
        F.coalesce(F.filter(taken, lambda n_words: n_words > 0), F.array().cast("array<bigint>")).alias("copies"),
    )


def _served_words(
    queued: DataFrame, targets: DataFrame, weights: Sequence[float], share: float, max_repeats: int, piece: int
) -> DataFrame:
    """(place, served): the words that each source has had of its queue when
    the words of all queues, by finish time, have spent the budget."""
    copy = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    copies = queued.filter("size > 0").select("place", "weight", "size", "source_size", "ahead", copy.alias("copy"))
    pieces = copies.select(
        "place", "weight", "size",
        (F.col("ahead") + F.col("copy") * F.col("source_size")).alias("ahead"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(piece).cast("long"))).alias("start"),
    ).withColumn("words", F.least(F.lit(piece), F.col("size") - F.col("start")))
    timed = pieces.select(
        "place", "words", ((F.col("ahead") + F.col("start") + F.col("words")) / F.col("weight")).alias("time")
    )
    everything = targets.agg(F.sum("source_size")).first()[0] or 0
    budget = math.floor(min(share, max_repeats) * everything)
    totals = running_total(timed, [F.col("time"), F.col("place")], F.col("words"), "total")
    over = F.greatest(F.col("total") - budget, F.lit(0))
    in_budget = totals.filter(F.col("total") - F.col("words") < budget)
    served = in_budget.groupBy("place").agg(F.sum(F.col("words") - over).alias("served"))

    # Whole pieces stop a queue at most this far from where single words do.
    near = piece * (math.ceil(max(weights) / min(weights)) + 1)
    stop = F.coalesce("served", F.lit(0))
    around = stored(
        targets.filter("source_size > 0").join(served, "place", "left").select(
            "place", "weight",
            F.greatest(stop - near, F.lit(0)).alias("sure"),
            F.least(stop + near, F.col("source_size") * max_repeats).alias("end"),
        ),
        "mix-stops",
    )
    left = budget - (around.agg(F.sum("sure")).first()[0] or 0)
    single = around.select("place", "weight", F.explode(F.sequence(F.col("sure") + 1, "end")).alias("word"))
    single = single.select("place", "weight", (F.col("word") / F.col("weight")).alias("time"))
    # of words that finish together, the source with the smaller weight has its own first
    ordered = running_total(single, [F.col("time"), F.col("weight"), F.col("place")], F.lit(1), "total")
    more = ordered.filter(F.col("total") <= left).groupBy("place").agg(F.count(F.lit(1)).alias("more"))
    return around.join(more, "place", "left").select("place", (F.col("sure") + F.coalesce("more", F.lit(0))).alias("served"))
