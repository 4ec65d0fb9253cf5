"""Values at the edges of what deliveries may hold: far dates, long fractions
and fields, rows that arrive in any order, scores that tie."""

from __future__ import annotations

import csv
import io
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from jobmart.functions.parsing import processed_instant
from jobmart.functions.text import strip_ws
from jobmart.plans.common import posting_skills
from jobmart.plans.deliveries import latest_postings
from jobmart.plans.demand import company_skill_gaps
from jobmart.plans.models import predict_job_level
from jobmart.schemas import POSTING_COLUMNS, RAW_POSTINGS_TEXT
from jobmart.sources.zipped import read_zipped_csv
from jobmart.streaming.jobs import daily_new_postings_table, start_daily_new_postings


def _postings(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in POSTING_COLUMNS) for r in rows], RAW_POSTINGS_TEXT)


def test_times_order_at_any_year_and_fraction(spark):
    ordered = [
        "0001-01-01", "1677-01-01 00:00:00+00", "2024-01-21 07:12:29.2564811111+00", "2024-01-21 07:12:29.2564811112+00",
        "2262-12-31 23:59:59", "9999-12-31", "9999-12-31 23:59:59.999999999999999999999999-10",
    ]
    unknown = ["2024-01-21\n", "2024-01-21 07:12:29\n", "pending", "", None, "2024-02-30"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(ordered + unknown)], "i int, t string")
    got = [r.v for r in frame.select("i", processed_instant("t").alias("v")).orderBy("i").collect()]
    assert got[: len(ordered)] == sorted(set(got[: len(ordered)])) and got[len(ordered) :] == [None] * len(unknown)
    rows = _postings(spark, [{"job_link": "a", "last_processed_time": t, "company": t} for t in ordered + unknown])
    assert latest_postings(rows).first()["company"] == ordered[-1]


def test_long_runs_of_inner_blanks_are_stripped_quickly(spark):
    text = "　 a" + " " * 25_000 + "b\t\x85"
    frame = spark.createDataFrame([(text,)] * 20, "t string")
    frame.select(strip_ws("t")).collect()
    began = time.time()
    assert {r[0] for r in frame.select(strip_ws("t")).collect()} == {"a" + " " * 25_000 + "b"}
    assert time.time() - began < 5


@pytest.mark.parametrize("order", [[1970, 2024, 2099], [2099, 2024, 1970]])
def test_daily_counts_keep_days_in_any_order(spark, tmp_path, order):
    source = tmp_path / "deliveries"
    for n, year in enumerate(order):
        rows = [{"job_link": f"l{year}", "first_seen": f"{year}-01-01", "search_country": "Canada"}] * 2
        _postings(spark, rows).coalesce(1).write.mode("append").parquet(str(source))
        start_daily_new_postings(spark, str(source), str(tmp_path / "out"), str(tmp_path / "progress")).awaitTermination()
    got = sorted((str(r.day), r.postings) for r in daily_new_postings_table(spark, str(tmp_path / "out")).collect())
    assert got == [(f"{year}-01-01", 1) for year in sorted(order)]


def test_long_fields_of_zipped_csv(spark, tmp_path):
    long = "x" * 200_000
    text = io.StringIO()
    csv.writer(text).writerows([["a", "b"], ["1", long]])
    with zipfile.ZipFile(tmp_path / "one.zip", "w") as archive:
        archive.writestr("m.csv", text.getvalue())
    schema = spark.createDataFrame([], "a string, b string").schema
    assert read_zipped_csv(spark, str(tmp_path), "m.csv", schema).first()["b"] == long


def test_postings_without_words_or_skills_get_a_level(spark):
    # made-up postings, a third of them without any text
    rows = [
        {"job_link": f"l{i}", "job_level": "Associate" if i % 2 else "Mid senior", "job_title": None if i % 3 == 0 else f"title {i % 2}", "search_position": ""}
        for i in range(120)
    ]
    postings = _postings(spark, rows)
    from jobmart.plans.models import is_held_out

    expected = {r.job_link for r in postings.filter(is_held_out()).collect()}
    skills = spark.createDataFrame([("l1", "sql")], "job_link string, job_skills string")
    got = predict_job_level(postings, skills).collect()
    assert expected and {r.job_link for r in got} == expected


def test_skill_gaps_of_shared_and_repeated_postings(spark):
    # Made-up postings, worked out by hand: e belongs to both employers, nobody else is at ops.
    rows = [
        ("a", "A", "dev"), ("a", "A", "ops"), ("b", " A ", "dev"), ("c", "B", "dev"), ("c", "B", "dev"), ("d", "B", " dev"),
        ("e", "A", "dev"), ("e", "B", "dev"), ("f", None, "dev"), ("g", "B", " "), ("", "A", "dev"), (None, "A", "dev"),
    ]
    postings = spark.createDataFrame(rows, "job_link string, company string, search_position string")
    lists = [("a", "sql"), ("b", None), ("c", "Go, SQL"), ("c", "go"), ("d", "go,,"), ("e", "rust"), ("f", "sql"), ("", "go")]
    skills = spark.createDataFrame(lists, "job_link string, job_skills string")
    found = company_skill_gaps(postings, skills, min_postings=2).collect()
    assert [(r.company, r.skill, r.own_share, pytest.approx(r.peer_share)) for r in found] == [("A", "go", 0.0, 1.0)]
    pairs = posting_skills(postings, skills)
    assert company_skill_gaps(postings, pairs, min_postings=2).collect() == found
