"""Postings per country and skill, kept current while deliveries arrive.

The store keeps, for each delivery, the rows that it changed and the counts
after it.  A new delivery is compared with the current rows of its own links
only: what a replaced row had added is taken back and what the new row brings is
added.  The counts are small, one row per country and skill, and are written
whole.  A delivery's tables become current together, so a stopped update run
again starts from the counts before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import non_blank
from jobmart.operators.joins import materialize
from jobmart.operators.latest import greatest_per_key
from jobmart.plans.common import has_link, skill_pairs
from jobmart.plans.deliveries import upsert_postings
from jobmart.schemas import POSTING_COLUMNS
from jobmart.sources.versions import VersionedTables

COUNT_KEY = ("country", "skill")


def _current_rows(store: VersionedTables, links: DataFrame) -> DataFrame:
    """The current row of each of these links that was delivered before."""
    logged = [
        store.read("changed_postings", n).join(links, "job_link", "left_semi").withColumn("_version", F.lit(n))
        for n in store.versions()
    ]
    return greatest_per_key(reduce(DataFrame.unionByName, logged), ["job_link"], [F.col("_version")], POSTING_COLUMNS)


def _changes(before: DataFrame, changed: DataFrame, skills: DataFrame) -> DataFrame:
    """1 for every country and skill that a changed posting now counts in, -1 for
    those it no longer counts in.  One that stays in its country changes neither."""
    country = non_blank("search_country")
    now, was = changed.select("job_link", country.alias("now")), before.select("job_link", country.alias("was"))
    moved = now.join(was, "job_link", "left").filter(~F.col("now").eqNullSafe(F.col("was")))
    ends = [F.struct(F.col(c).alias("country"), F.lit(n).cast("long").alias("postings")) for c, n in (("now", 1), ("was", -1))]
    located = moved.select("job_link", F.inline(F.array(*ends))).filter("country IS NOT NULL")
    return skill_pairs(skills, located).select(*COUNT_KEY, "postings")


def apply_delivery(store: VersionedTables, delivery: DataFrame, skills: DataFrame) -> DataFrame:
    """Take in a postings delivery and return (country, skill, postings) after it.

    A posting counts by its current row, chosen as in ``upsert_postings``, once in
    that row's country for each of its skills.  Countries and skills that no
    posting has any more stay, with 0.  Stale and repeated rows change
    nothing, nor does the same delivery again.  ``skills`` is the same skills
    delivery each time.
    """
    if store.versions() and store.current() != store.versions()[-1]:
        store.make_current(store.versions()[-1])  # a run stopped between its last two steps
    delivery = delivery.filter(has_link()).select(*POSTING_COLUMNS)
    first = store.current() is None
    before = delivery.limit(0) if first else _current_rows(store, delivery.select("job_link").distinct())
    before, _ = materialize(before, "rows-before")
    after = upsert_postings(before, delivery).select(*POSTING_COLUMNS)
    changed, _ = materialize(after.exceptAll(before), "rows-changed")
    changes = _changes(before, changed, skills)
    known = changes if first else changes.unionByName(store.read("counts"))
    counts = known.groupBy(*COUNT_KEY).agg(F.sum("postings").alias("postings"))
    store.publish(max(store.versions(), default=0) + 1, {"changed_postings": changed, "counts": counts})
    return store.read("counts")
