"""Closings meet their postings whichever arrives first."""

from __future__ import annotations

from jobmart.schemas import RAW_CHECKS, RAW_POSTINGS_TEXT
from jobmart.streaming.employer_closings import employer_closings_table, start_employer_closings
from jobmart.streaming.jobs import run_to_end


def test_any_order_of_arrival_and_restarts(spark, tmp_path):
    # Made-up postings and checks, worked out by hand.
    postings_in, checks_in, out, progress = (str(tmp_path / name) for name in ("postings", "checks", "out", "progress"))

    def closings_after(postings=(), checks=()):
        full = [tuple({"job_link": link, "company": name}.get(c) for c in RAW_POSTINGS_TEXT.fieldNames()) for link, name in postings]
        spark.createDataFrame(full, RAW_POSTINGS_TEXT).write.mode("append").parquet(postings_in)
        spark.createDataFrame(list(checks), RAW_CHECKS).write.mode("append").parquet(checks_in)
        run_to_end(start_employer_closings(spark, postings_in, checks_in, out, progress, files_per_batch=1))
        return sorted((r.company, r.job_link, r.closed_on.day) for r in employer_closings_table(spark, out).collect())

    assert closings_after([("a", " Acme "), ("a", "acme"), ("", "Acme"), (None, "Acme"), ("c", " ")]) == []
    early = [("b", "2024-01-05", "closed"), ("a", "2024-01-04", " Closed "), ("a", "2024-01-09", "open"), ("", "2024-01-05", "closed")]
    first = [("Acme", "a", 4), ("acme", "a", 4)]
    assert closings_after(checks=[*early, ("c", "2024-01-05", "closed"), ("a", "2024-02-31", "closed")]) == first
    assert closings_after() == first
    # The posting of a waiting closing arrives; repeats of both sides add nothing.
    second = [("Acme", "a", 4), ("Bolt", "b", 5), ("acme", "a", 4)]
    assert closings_after([("b", "Bolt"), ("a", "Acme")], early) == second
    late = closings_after([("b", "Cog")], [("b", "2024-01-07", "CLOSED")])
    assert late == sorted([*second, ("Bolt", "b", 7), ("Cog", "b", 5), ("Cog", "b", 7)])
