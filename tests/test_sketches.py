"""Sketch estimates stay within their stated error of exact answers."""

from __future__ import annotations

from jobmart.plans import demand, reports, sketches
from jobmart.sources.tables import Deliveries


def test_distinct_skills_by_country_within_five_percent(spark, sf001):
    d = Deliveries(spark, sf001)
    exact = {}
    for r in demand.skill_share_by_country(d.postings, d.skills).collect():
        exact[r.country] = exact.get(r.country, 0) + 1
    got = {r.country: r.distinct_skills for r in sketches.approx_distinct_skills_by_country(d.postings, d.skills).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


def test_postings_by_company_within_bounds(spark, odd):
    d = Deliveries(spark, odd)
    exact = {r.company: r.postings for r in reports.company_footprint(d.postings).collect()}
    got = {r.company: r.postings for r in sketches.approx_postings_by_company(d.postings).collect()}
    assert set(got) == set(exact)
    for company, n in exact.items():
        bound = 5 if n < 100 else 0.05 * n
        assert abs(got[company] - n) <= bound


def test_lag_quantiles_rank_within_band(spark, odd):
    d = Deliveries(spark, odd)
    lags = reports._lags(d.postings).collect()
    by_country = {}
    for r in lags:
        by_country.setdefault(r.country, []).append(r.lag)
    for r in sketches.approx_lag_quantiles(d.postings).collect():
        values = by_country[r.country]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50_lag), (0.9, r.p90_lag)):
            below = sum(1 for x in values if x < v) / len(values)
            at_most = sum(1 for x in values if x <= v) / len(values)
            assert below - 0.01 <= q <= at_most + 0.01
