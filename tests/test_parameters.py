"""Optional parameters of the skill-demand plans."""

from __future__ import annotations

from jobmart.plans import demand, reports
from jobmart.sources.tables import Deliveries


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_country_list_is_trimmed_and_filters_exactly(spark, odd):
    d = Deliveries(spark, odd)
    everything = demand.top_skills_by_country(d.postings, d.skills, k=5).filter("country = 'Canada'")
    chosen = demand.top_skills_by_country(d.postings, d.skills, countries=["  Canada "], k=5)
    assert _rows(chosen) == _rows(everything)
    assert demand.top_skills_by_country(d.postings, d.skills, countries=["canada"]).count() == 0


def test_company_list_keeps_employers_without_skills(spark):
    postings = spark.createDataFrame(
        [("l1", " Acme "), ("l2", "Acme"), ("l3", "Globex"), ("l4", None)], "job_link string, company string"
    )
    skills = spark.createDataFrame([("l1", "SQL, Python"), ("l2", "sql")], "job_link string, job_skills string")
    rows = _rows(demand.company_view(postings, skills, companies=["Acme", "Globex", "Initech"]))
    assert rows == sorted(
        [("Acme", 2, 1, "sql", 2), ("Acme", 2, 2, "python", 1), ("Globex", 1, None, None, None)], key=repr
    )


def test_top_companies_within_one_country(spark, odd):
    d = Deliveries(spark, odd)
    overall = {r.company: r.postings for r in reports.top_companies(d.postings, k=100_000).collect()}
    canada = reports.top_companies(d.postings, k=100_000, country="Canada").collect()
    assert canada and all(r.postings <= overall[r.company] for r in canada)
