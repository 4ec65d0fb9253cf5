"""Employer name variants against the edit distance of every pair of names."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from jobmart import queries
from jobmart.plans.employers import employer_names, name_variants
from jobmart.sources.tables import Deliveries


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(rng, name, edits):
    for _ in range(edits):
        at = rng.randrange(len(name))
        name = rng.choice([name[:at] + name[at + 1 :], name[:at] + rng.choice("aé-\U0001f600") + name[at:], name[:at] + "x" + name[at + 1 :]])
    return name


@pytest.mark.parametrize("max_distance", [1, 2])
def test_every_close_pair_is_found(spark, max_distance):
    rng = random.Random(5)
    # Made-up names of all lengths, each with some misspellings.
    names = set()
    for length in [8, 9, 12, 20, 45, 46, 47, 48, 49, 50, 51, 70, 200]:
        name = "".join(rng.choice("abcdef g") for _ in range(length - 2)).join("qz")
        names |= {name, *(misspelt(rng, name, edits) for edits in (1, 1, 2, 2, 3) for _ in range(2))}
    names = sorted({" ".join(name.split()) for name in names})
    rows = spark.createDataFrame([(f"  {n.upper()} ", str(i)) for i, n in enumerate(names)] + [(None, "x"), (" ", "y")], "company string, job_link string")
    found = {(r.name_a, r.name_b): r.distance for r in name_variants(rows, max_distance=max_distance).collect()}
    lowered = sorted({n.upper().lower() for n in names if len(n) >= 8}, key=lambda n: n.encode())
    want = {(a, b): edit_distance(a, b) for a, b in combinations(lowered, 2) if abs(len(a) - len(b)) <= max_distance}
    assert found == {pair: distance for pair, distance in want.items() if distance <= max_distance}


def test_names_of_both_deliveries(spark, data_root):
    d = Deliveries(spark, f"{data_root}/odd")
    names = {r.name: r.postings for r in employer_names(d.postings, d.updates).collect()}
    shown = spark.createDataFrame([(n,) for n in names if len(n) >= 8], "a string")
    distance = F.levenshtein("a", "b")
    close = shown.crossJoin(shown.withColumnRenamed("a", "b")).filter("a < b").withColumn("distance", distance).filter("distance <= 2")
    want = {(*r, names[r.a], names[r.b]) for r in close.collect()}
    assert {tuple(r) for r in queries.employer_name_variants(spark, f"{data_root}/odd").collect()} == want
    name = want.pop()[0]
    rows = d.postings.unionByName(d.updates).filter(F.lower(F.trim("company")) == name)
    assert names[name] == rows.filter("job_link <> ''").select("job_link").distinct().count()
