"""Openings, histories and profiles of made-up postings, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from jobmart.plans import deliveries, openings, quality
from jobmart.schemas import RAW_POSTINGS_TEXT
from jobmart.sources.tables import Deliveries


def _day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def _postings(spark, rows):
    full = [{"search_country": "Chile", **row} for row in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_POSTINGS_TEXT.fieldNames()) for r in full], RAW_POSTINGS_TEXT)


@pytest.fixture(scope="module")
def tables(spark):
    postings = _postings(spark, [{"job_link": j, "first_seen": "2024-01-01"} for j in "abcde"] + [{"job_link": "f"}])
    checks = [
        ("a", "2024-01-03", "open"), ("a", "2024-01-05", " Closed "), ("a", "2024-01-09", "closed"),
        ("b", "2024-01-02", "closed"), ("b", "2024-01-04", "open"), ("b", "2024-01-04", "closed"),
        ("c", "2024-01-01", "closed"), ("d", "2024-01-03", "closed"), ("d", "2024-02-31", "open"),
        ("e", "2024-01-02", "error"), ("f", "2024-01-02", "open"), ("z", "2024-01-02", "open"), (None, None, None),
    ]
    skills = spark.createDataFrame([("a", "SQL"), ("b", "sql")], "job_link string, job_skills string")
    return postings, skills, spark.createDataFrame(checks, "job_link string, checked_on string, page_state string")


def test_lifetimes(tables):
    postings, _, checks = tables
    got = {r[0]: tuple(r)[1:] for r in openings.posting_lifetimes(postings, checks.union(checks)).collect()}
    assert got == {
        "a": (_day(1), _day(3), _day(5), 4),
        "b": (_day(1), _day(4), None, 3),
        "c": (_day(1), None, _day(1), 0),
        "d": (_day(1), None, _day(3), 2),
        "f": (None, _day(2), None, None),
    }


def test_spells(tables, spark):
    postings, _, checks = tables
    reopened = [("a", "2024-01-11 later", "OPEN"), ("a", "2024-01-12", "error"), ("a", "2024-01-20", "open")]
    checks = checks.union(spark.createDataFrame(reopened, checks.schema))
    rows = openings.open_spells(postings, checks.union(checks)).filter("job_link IN ('a', 'b')").collect()
    assert sorted((r.job_link, r.spell, r.page_state, r.first_day.day, r.last_day.day, r.checked_days) for r in rows) == [
        ("a", 1, "open", 3, 3, 1), ("a", 2, "closed", 5, 9, 2), ("a", 3, "open", 11, 20, 2),
        ("b", 1, "closed", 2, 2, 1), ("b", 2, "open", 4, 4, 1),
    ]


def test_median_days_open(tables):
    rows = {tuple(r) for r in openings.time_to_fill(*tables).collect()}
    # Chile: 3/4 are open after day 0, 3/4 * 2/3 = 1/2 after day 2.
    # sql: one is last seen open on day 3, the other closes on day 4.
    assert rows == {("country", "Chile", 4, 3, 2), ("skill", "sql", 2, 1, 4)}


def test_open_postings(tables):
    postings, _, checks = tables
    rows = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in openings.open_postings_by_day(postings, checks).collect())
    assert rows == [(_day(1), 3, 4, 1), (_day(2), 3, 0, 0), (_day(3), 2, 0, 1), (_day(4), 2, 0, 0), (_day(5), 0, 0, 1)]


def test_history_of_a_posting(spark):
    def row(time, title, flag="t"):
        return {"job_link": "a", "last_processed_time": time, "job_title": title, "got_ner": flag}

    base = _postings(spark, [row("2024-01-02", "x"), row("2024-01-01", "x"), row("soon", None), row("2024-01-03", "y")])
    update = _postings(spark, [row("2024-01-03 00:00:00", "a"), row("2024-01-04", "x"), row("2024-01-05", "x", "f")])
    rows = deliveries.posting_history(base, update.union(update)).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.is_current, r.job_title) for r in rows] == [
        (1, "soon", "2024-01-01", False, None),
        (2, "2024-01-01", "2024-01-03 00:00:00", False, "x"),
        (3, "2024-01-03 00:00:00", "2024-01-04", False, "a"),
        (4, "2024-01-04", None, True, "x"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_version_has_the_merged_content(spark, data_root, folder):
    d = Deliveries(spark, f"{data_root}/{folder}")
    columns = ["job_link", *deliveries.CONTENT_COLUMNS]
    current = deliveries.posting_history(d.postings, d.updates).filter("is_current").select(columns)
    merged = deliveries.upsert_postings(d.postings, d.updates).select(columns)
    assert current.count() == merged.count() and current.exceptAll(merged).isEmpty()


def test_profile_of_an_empty_delivery(spark):
    rows = quality.delivery_profile({"none": _postings(spark, [])}).collect()
    assert len(rows) == 14 and {tuple(r)[2:] for r in rows} == {(0, 0, 0, 0, None, None, 0)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_checks_show_the_version_of_their_day(spark, data_root, folder):
    d = Deliveries(spark, f"{data_root}/{folder}")
    versions = {}
    for r in deliveries.posting_history(d.postings, d.updates).collect():
        text = r.valid_from or ""
        # All known times of these tables are in UTC.
        known = text[:4].isdigit() and text[4:5] == "-"
        versions.setdefault(r.job_link, []).append((r.version, dt.date.fromisoformat(text[:10]) if known else dt.date.min, r))
    want = set()
    for check in openings.valid_checks(d.checks).distinct().collect():
        if check.job_link in versions:
            held = [(n, r) for n, day, r in versions[check.job_link] if day <= check.day]
            n, r = max(held, key=lambda x: x[0], default=(None, None))
            details = (r.job_title, r.company, r.search_country, r.job_type) if r else (None,) * 4
            want.add((check.job_link, check.day, check.state, n, *details))
    found = openings.checks_with_version(d.checks, d.postings, d.updates).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert any(r.version is None for r in found) and any((r.version or 0) > 1 for r in found)
