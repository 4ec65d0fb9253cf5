"""A tiny raw delivery with edge cases, from CSV text through staging, the
star and skill demand; every expected value is worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from jobmart.plans import demand, pipeline, staging, star
from jobmart.schemas import RAW_POSTINGS_TEXT, RAW_SKILLS_TEXT
from jobmart.sources.csv import read_text_csv

POSTINGS = """job_link,last_processed_time,got_summary,got_ner,is_being_worked,job_title,company,job_location,first_seen,search_city,search_country,search_position,job_level,job_type
j1,2024-01-21 07:12:29+00,t,t,f,Data Engineer,Acme,"Austin, TX",2024-01-14,Austin,United States,Engineer,Senior,Onsite
j2,2024-01-21,true,true,false,Data Analyst,Acme,"Austin, TX",2024-01-13,Austin,United States,Analyst,Junior,Remote
j2,2024-01-21,true,true,false,Data Analyst,Acme,"Austin, TX",2024-01-13,Austin,United States,Analyst,Junior,Remote
j3,2024-03-01,FALSE,true,false,Data Engineer,Globex,"Austin, TX",2024-02-29,Dallas,United States,Engineer,Senior,Hybrid
j4,2024-01-21,true,true,false,Nurse,,,2024-01-14,Leeds,United Kingdom,Nurse,Junior,Onsite
j5,2024-01-21,true,true,false,Développeur,Initech,"Montréal, QC",2024-02-30,Montréal,Canada,Developer,Senior,Onsite
j6
"""

SKILLS = """job_link,job_skills
j1,"SQL, Python, sql"
j2,"SQL,,Excel,"
j3,Python
j4,Triage
j5,
j9,Welding
"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edges")
    (folder / "postings.csv").write_text(POSTINGS, encoding="utf-8")
    (folder / "skills.csv").write_text(SKILLS, encoding="utf-8")
    postings = read_text_csv(spark, str(folder / "postings.csv"), RAW_POSTINGS_TEXT)
    skills = read_text_csv(spark, str(folder / "skills.csv"), RAW_SKILLS_TEXT)
    return postings, skills


def test_staged_jobs(raw):
    postings, _ = raw
    rows = staging.stage_postings(postings).collect()
    assert len(rows) == 7
    by = {}
    for r in rows:
        by.setdefault(r.job_link, r)
    assert by["j1"].last_processed_date == dt.date(2024, 1, 21) and by["j1"].got_summary is None
    assert by["j2"].got_summary is True and by["j3"].got_summary is False
    assert by["j5"].first_seen is None
    assert all(v is None for k, v in by["j6"].asDict().items() if k != "job_link")


def test_dimensions_and_fact(raw):
    postings, skills = raw
    s = pipeline.build_star_from_raw(postings, skills)
    locations = {(r.default_job_location, r.city, r.country) for r in s.locations.collect()}
    assert locations == {
        ("Austin, TX", "Austin", "United States"),
        ("Austin, TX", "Dallas", "United States"),
        ("Montréal, QC", "Montréal", "Canada"),
        (None, "Leeds", "United Kingdom"),
        (None, None, None),
    }
    dates = {r.first_seen: (r.day_of_week, r.month_name) for r in s.dates.collect()}
    assert dates == {
        dt.date(2024, 1, 13): (7, "January"),
        dt.date(2024, 1, 14): (1, "January"),
        dt.date(2024, 2, 29): (5, "February"),
        None: (None, None),
    }
    fact = s.fact.collect()
    assert len(fact) == 7
    no_location = sorted(r.job_link for r in fact if r.location_id is None)
    no_date = sorted(r.job_link for r in fact if r.date_id is None)
    assert no_location == ["j4", "j6"] and no_date == ["j5", "j6"]


def test_skills_dimension_keeps_raw_tokens(raw):
    _, skills = raw
    dim = {r.job_link: r.skills_list for r in star.skills_dim(staging.stage_skills(skills)).collect()}
    assert dim == {
        "j1": ["SQL", " Python", " sql"],
        "j2": ["SQL", "", "Excel", ""],
        "j3": ["Python"],
        "j4": ["Triage"],
        "j5": None,
        "j9": ["Welding"],
    }
    assert star.explode_skills(star.skills_dim(staging.stage_skills(skills))).count() == 10


def test_top_skills_by_country_counts_postings_once(raw):
    postings, skills = raw
    rows = [tuple(r) for r in demand.top_skills_by_country(postings, skills).orderBy("country", "rank").collect()]
    assert rows == [
        ("United Kingdom", 1, "triage", 1),
        ("United States", 1, "python", 2),
        ("United States", 2, "sql", 2),
        ("United States", 3, "excel", 1),
    ]
