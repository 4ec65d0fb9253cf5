"""Skill-graph queries against brute-force versions computed in Python."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from jobmart.plans import graphs
from jobmart.plans.common import posting_skills
from jobmart.sources.tables import Deliveries


def _graph_rows(spark, folder, min_postings):
    d = Deliveries(spark, folder)
    pairs = posting_skills(d.postings, d.skills).collect()
    by_link = defaultdict(set)
    for r in pairs:
        by_link[r.job_link].add(r.skill)
    support = defaultdict(int)
    together = defaultdict(int)
    for skills in by_link.values():
        for s in skills:
            support[s] += 1
        for a, b in combinations(sorted(skills), 2):
            together[(a, b)] += 1
    nodes = sorted(s for s, n in support.items() if n >= min_postings)
    keep = set(nodes)
    edges = {k: w for k, w in together.items() if w >= min_postings and k[0] in keep and k[1] in keep}
    return nodes, edges


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _pagerank(nodes, edges, d=0.85, tol=1e-13):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), x in edges.items():
        w[idx[a], idx[b]] = x
        w[idx[b], idx[a]] = x
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    while True:
        flow = np.zeros(n)
        linked = out > 0
        flow += (s[linked] / out[linked]) @ w[linked]
        new = (1 - d) / n + d * (flow + s[~linked].sum() / n)
        if np.abs(new - s).sum() < tol:
            return {nodes[i]: new[i] for i in range(n)}
        s = new


@pytest.mark.parametrize("min_postings", [20, 5])
def test_components_match_union_find(spark, odd, min_postings):
    nodes, edges = _graph_rows(spark, odd, min_postings)
    d = Deliveries(spark, odd)
    got = {r.skill: (r.component, r.size) for r in graphs.skill_graph_components(d.postings, d.skills, min_postings).collect()}
    assert got == _components(nodes, edges)


def test_components_of_a_made_up_graph_with_isolated_nodes(spark):
    postings = spark.createDataFrame(
        [(f"l{i}", "US") for i in range(6)], "job_link string, search_country string"
    )
    skills = spark.createDataFrame(
        [("l0", "a, b"), ("l1", "a, b"), ("l2", "c, d"), ("l3", "c, d"), ("l4", "e"), ("l5", "e")],
        "job_link string, job_skills string",
    )
    got = {r.skill: (r.component, r.size) for r in graphs.skill_graph_components(postings, skills, 2).collect()}
    assert got == {"a": ("a", 2), "b": ("a", 2), "c": ("c", 2), "d": ("c", 2), "e": ("e", 1)}


def test_pagerank_matches_power_iteration(spark, sf001):
    nodes, edges = _graph_rows(spark, sf001, 20)
    expected = _pagerank(nodes, edges)
    d = Deliveries(spark, sf001)
    rows = graphs.skill_rank(d.postings, d.skills).collect()
    got = {r.skill: r.score for r in rows}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9
    order = sorted(expected, key=lambda k: (-round(expected[k], 12), k))
    assert [r.skill for r in sorted(rows, key=lambda r: r.rank)] == order
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
