"""Connected components against union-find on random and awkward graphs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from jobmart.operators.components import connected_components
from jobmart.operators.ranking import global_rank


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_of_paths_hubs_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(60)]
    edges += [(1000, 1000 + i) for i in range(1, 200)]
    edges += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(150)]
    edges += [(5, 5), (None, 7), (9000, 9001), (9001, 9000), (9000, 9001)]
    rng.shuffle(edges)
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _expected(edges)


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_global_rank_is_gapless_with_extra_columns(spark):
    df = spark.range(300_000).selectExpr("id % 1000 AS a", "id AS b", "cast(id AS string) AS extra")
    ranked = global_rank(df, [F.col("a").asc(), F.col("b").desc()], 6)
    assert ranked.selectExpr("count(distinct rank)", "min(rank)", "max(rank)").first() == (300_000, 1, 300_000)
