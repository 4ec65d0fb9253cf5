"""Skill bundles against plain counting of every set."""

from __future__ import annotations

from collections import defaultdict

import pytest

from jobmart.plans.bundles import _grown, _often_held, skill_bundles
from jobmart.plans.common import posting_links, posting_skills
from jobmart.sources.tables import Deliveries


def grown_sets(lists, needed):
    """All sets held by enough lists, grown by one skill at a time."""
    holders = defaultdict(set)
    for number, items in enumerate(lists):
        for item in items:
            holders[item].add(number)
    singles = {item: found for item, found in holders.items() if len(found) >= needed}
    level, counted = {(item,): found for item, found in singles.items()}, {}
    while level:
        counted |= {items: len(found) for items, found in level.items() if len(items) >= 3}
        grown = {(*items, more): found & singles[more] for items, found in level.items() for more in singles if more > items[-1]}
        level = {items: found for items, found in grown.items() if len(found) >= needed}
    return {(", ".join(items), len(items), n) for items, n in counted.items()}


@pytest.mark.parametrize(("folder", "percent"), [("odd", 2), ("sf0.01", 2.5)])
def test_bundles_equal_plain_counting(spark, data_root, folder, percent):
    d = Deliveries(spark, f"{data_root}/{folder}")
    lists = defaultdict(set)
    for link, skill in posting_skills(d.postings, d.skills).collect():
        lists[link].add(skill)
    want = grown_sets(lists.values(), percent * posting_links(d.postings).count() / 100)
    rows = skill_bundles(d.postings, d.skills, percent).collect()
    assert want and len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_share_is_of_all_postings(spark):
    postings = spark.createDataFrame([(x,) for x in "aabcdefghij"] + [("",), (None,)], "job_link string")
    long_list = ",".join(f"skill {n}" for n in range(20_000))
    skills = [("a", "SQL, r , Go,go"), ("a", "sql"), ("b", "go,SQL,R,SQL," + long_list), ("c", "sql,go"), ("z", "sql,go,r"), ("d", None)]
    skills = spark.createDataFrame(skills, "job_link string, job_skills string")
    assert [tuple(r) for r in skill_bundles(postings, skills, 20).collect()] == [("go, r, sql", 3, 2)]
    assert skill_bundles(postings, skills, 20.1).collect() == []
    assert skill_bundles(postings.limit(0), skills).collect() == []


def test_sets_are_counted_over_all_tasks(spark):
    lists = spark.createDataFrame([([1, 2, 3, 9],)] * 70 + [([2, 3, 4],)] * 3 + [([1, 2, 4],)], "items array<int>").repartition(3)
    assert _grown([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (3, 9)]) == [(1, 2, 3), (2, 3, 4)]
    assert _often_held(lists, [(1, 2, 3), (2, 3, 4), (1, 2, 4), (3, 4, 12)], 3) == {(1, 2, 3): 70, (2, 3, 4): 3}
