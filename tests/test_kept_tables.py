"""Jobs that keep tables between deliveries or searches, against plain recounts."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobmart import queries
from jobmart.functions.text import non_blank
from jobmart.plans import demand_refresh, deliveries
from jobmart.plans.common import skill_pairs
from jobmart.sources.tables import Deliveries


def recount(postings, skills):
    """Postings per country and skill, all counted anew from their current rows."""
    located = postings.select("job_link", non_blank("search_country").alias("country")).filter("country IS NOT NULL")
    rows = located.join(skill_pairs(skills), "job_link").groupBy("country", "skill").count().collect()
    return {(r.country, r.skill): r["count"] for r in rows}


def as_counts(df):
    return {(r.country, r.skill): r.postings for r in df.collect() if r.postings}


def test_pairs_with_details(spark):
    # Made-up lists: repeated within a list, in a further list, and missing.
    lists = [("a", "SQL, sql ,Python"), ("a", "python,Go"), ("b", "SQL"), ("b", "SQL"), ("c", None), ("d", ",Go"), ("e", "Go")]
    skills = spark.createDataFrame(lists, "job_link string, job_skills string")
    details = spark.createDataFrame(
        [("a", "Chile"), ("a", "Peru"), ("b", "Chile"), ("c", "Chile"), ("d", None), ("x", "Peru"), (None, "Peru")],
        "job_link string, country string",
    )
    found = sorted(map(tuple, skill_pairs(skills, details).collect()), key=str)
    a = [("a", country, skill) for country in ("Chile", "Peru") for skill in ("go", "python", "sql")]
    assert found == [*a, ("b", "Chile", "sql"), ("d", None, "go")]


def test_demand_changes_need_no_join_of_pairs(spark, odd):
    d = Deliveries(spark, odd)
    first = deliveries.latest_postings(d.postings)
    moved = first.withColumn("search_country", F.when(F.xxhash64("job_link") % 2 == 0, "Atlantis").otherwise(F.col("search_country")))
    changes = demand_refresh._changes(first, moved, d.skills)
    plan = changes._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join")
    before, after = Counter(recount(first, d.skills)), Counter(recount(moved, d.skills))
    after.subtract(before)
    total = changes.groupBy(*demand_refresh.COUNT_KEY).agg(F.sum("postings").alias("postings"))
    assert as_counts(total) == {key: n for key, n in after.items() if n}


def plain_search(links, summaries, query, k):
    documents = defaultdict(set)
    for link, text in summaries:
        if link in links and text:
            documents[link].add(text)
    bags = {link: Counter(w.lower() for t in texts for w in re.findall(r"[^\W_]+", t)) for link, texts in documents.items()}
    bags = {link: bag for link, bag in bags.items() if bag}
    mean = sum(bag.total() for bag in bags.values()) / len(bags)
    scores = Counter()
    for word in set(re.findall(r"[^\W_]+", query.lower())):
        holding = [link for link, bag in bags.items() if bag[word]]
        rarity = math.log(1 + (len(bags) - len(holding) + 0.5) / (len(holding) + 0.5))
        for link in holding:
            tf, length = bags[link][word], bags[link].total()
            scores[link] += rarity * 2.2 * tf / (tf + 0.3 + 0.9 * length / mean)
    ranked = sorted((-round(score, 6), link) for link, score in scores.items())
    return [(rank, link, -score) for rank, (score, link) in enumerate(ranked[:k], start=1)]
