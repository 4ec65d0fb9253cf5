"""Estimated employer overlaps against exact sets."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from jobmart.functions.parsing import parse_date10
from jobmart.functions.text import non_blank
from jobmart.plans.common import posting_skills
from jobmart.plans.employer_overlap import SKILLS, add_delivery, employer_overlap
from jobmart.sources.tables import Deliveries


def exact_overlap(d):
    """(either, both) by country, month and pair, from sets of names."""
    rows = (
        d.postings.select(
            "job_link",
            non_blank("search_country").alias("country"),
            F.substring(parse_date10("first_seen").cast("string"), 1, 7).alias("month"),
            non_blank("company").alias("company"),
        )
        .dropna()
        .join(posting_skills(d.postings, d.skills).filter(F.col("skill").isin(*SKILLS)), "job_link")
        .collect()
    )
    found = {}
    for country, month in {(r.country, r.month) for r in rows}:
        asking = defaultdict(set)
        for r in rows:
            if r.country == country and r.month <= month:
                asking[r.skill].add(r.company)
        for a, b in combinations(sorted(SKILLS), 2):
            found[country, month, a, b] = len(asking[a] | asking[b]), len(asking[a] & asking[b])
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_overlap_by_month_of_arrival(spark, data_root, folder, tmp_path):
    d = Deliveries(spark, f"{data_root}/{folder}")
    early = F.coalesce(F.col("first_seen") < "2024-01-15", F.lit(True))
    # The second delivery also has late rows of January; the first arrives twice.
    for name, part in (("1", early), ("2", ~early), ("1", early), ("3", early)):
        add_delivery(d.postings.filter(part), d.skills, str(tmp_path), name)
    want = exact_overlap(d)
    rows = employer_overlap(spark, str(tmp_path)).collect()
    assert len(rows) == len(want) and {tuple(r)[:4] for r in rows} == want.keys()
    for r in rows:
        either, both = want[tuple(r)[:4]]
        assert abs(r.employers_either - either) <= 0.05 * either and abs(r.employers_both - both) <= 0.05 * either


def test_many_employers_stay_within_the_error(spark, tmp_path):
    made_up = spark.range(200_000).select(
        F.concat(F.lit("link "), "id").alias("job_link"),
        F.concat(F.lit("company "), F.col("id") % 150_000).alias("company"),
        F.lit("Chile").alias("search_country"),
        F.lit("2024-01-01").alias("first_seen"),
        F.when(F.col("id") < 150_000, "Excel").otherwise("SQL, excel").alias("job_skills"),
    )
    add_delivery(made_up, made_up, str(tmp_path), "1")
    found = {tuple(r)[2:4]: tuple(r)[4:] for r in employer_overlap(spark, str(tmp_path)).collect()}
    assert found["excel", "sql"] == (pytest.approx(150_000, rel=0.05), pytest.approx(50_000, abs=7_500))
    assert found["customer service", "python"] == (0, 0)
