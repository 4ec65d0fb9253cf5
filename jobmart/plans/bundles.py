"""Groups of three or more skills that postings often ask for together."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.joins import checked_broadcast_join, materialize
from jobmart.plans.common import posting_links, posting_skills

SMALLEST_BUNDLE = 3
# Sets that a task compares with its postings at once.
SETS_AT_ONCE = 2048


def _holders(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The skills of these lists, ascending, and for each one bit per list that holds it."""
    skills, places = np.unique(np.concatenate(lists.to_numpy()), return_inverse=True)
    held = np.zeros((len(skills), -(-len(lists) // 64) * 64), dtype=bool)
    held[places, np.repeat(np.arange(len(lists)), lists.str.len())] = True
    return skills, np.packbits(held, axis=1).view(np.uint64)


def _grown(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets one skill larger whose every part is among ``sets``."""
    known, endings = set(sets), defaultdict(list)
    for items in sorted(sets):
        endings[items[:-1]].append(items[-1])
    larger = ((*start, a, b) for start, ends in endings.items() for a, b in combinations(ends, 2))
    return [items for items in larger if all(part in known for part in combinations(items, len(items) - 1))]


def _often_held(lists: DataFrame, sets: list[tuple[int, ...]], needed: int) -> dict[tuple[int, ...], int]:
    """Those of ``sets`` that at least ``needed`` lists hold, with the number of these lists."""
    members = np.array(sets, dtype=np.int32)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(members), dtype=np.int64)
        for batch in batches:
            if batch.empty:
                continue
            skills, bits = _holders(batch["items"])
            bits = np.vstack([bits, np.zeros_like(bits[:1])])  # the last row is for skills that no list here holds
            places = np.searchsorted(skills, members)
            places[np.append(skills, -1)[places] != members] = len(skills)
            for start in range(0, len(members), SETS_AT_ONCE):
                first, *others = places[start : start + SETS_AT_ONCE].T
                held = bits[first]
                for other in others:
                    held &= bits[other]
                totals[start : start + SETS_AT_ONCE] += np.bitwise_count(held).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(totals)
        yield pd.DataFrame({"number": found, "postings": totals[found]})

    counts = lists.mapInPandas(count, "number long, postings long").groupBy("number").agg(F.sum("postings").alias("postings"))
    return {sets[r.number]: r.postings for r in counts.filter(F.col("postings") >= needed).collect()}


def skill_bundles(postings: DataFrame, skills: DataFrame, min_percent: float = 1) -> DataFrame:
    """Every set of three or more skills held together by at least
    ``min_percent`` percent of all postings, those without skills included.

    Sets grow by one skill at a time, from sets that are frequent themselves, and
    each size is counted in one pass over the postings.  A task notes which of its
    postings hold a skill as bits, so a set costs the same however long the
    lists are.  Skills too rare for any bundle leave before the lists are built.
    Only frequent sets, which are the result, pass through the driver.
    """
    spark = postings.sparkSession
    needed = max(1, math.ceil(Fraction(str(min_percent)) * posting_links(postings).count() / 100))
    # Numbers instead of the long links; a posting's skills are together already.
    named = posting_skills(postings, skills).groupBy("job_link").agg(F.collect_list("skill").alias("skills"))
    named, _ = materialize(named.select(F.monotonically_increasing_id().alias("posting"), "skills"), "posting-skills")
    pairs = named.select("posting", F.explode("skills").alias("skill"))
    frequent = pairs.groupBy("skill").count().filter(F.col("count") >= needed)
    names = sorted(r.skill for r in frequent.select("skill").collect())
    numbered = spark.createDataFrame(list(enumerate(names)), "item int, skill string")
    lists = checked_broadcast_join(pairs, numbered, "skill").groupBy("posting").agg(F.sort_array(F.collect_list("item")).alias("items"))
    lists, _ = materialize(lists.filter(F.size("items") >= SMALLEST_BUNDLE).select("items"), "skill-lists")

    # Pairs are counted as they occur: most pairs of frequent skills may never do.
    ends = lists.select("items", F.posexplode("items").alias("place", "a"))
    later = F.slice("items", F.col("place") + 2, F.size("items"))
    together = ends.select("a", F.explode(later).alias("b")).groupBy("a", "b").count().filter(F.col("count") >= needed)
    level, found = [(r.a, r.b) for r in together.collect()], {}
    while larger := _grown(level):
        counted = _often_held(lists, larger, needed)
        found |= counted
        level = list(counted)
    rows = [(", ".join(names[i] for i in items), len(items), n) for items, n in found.items()]
    return spark.createDataFrame(rows, "skills string, size int, postings bigint")
