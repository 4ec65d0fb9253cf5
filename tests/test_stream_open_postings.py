"""Counts of open postings follow page checks that arrive late and in parts."""

from __future__ import annotations

from jobmart.schemas import RAW_CHECKS
from jobmart.streaming.jobs import run_to_end
from jobmart.streaming.open_postings import open_postings_table, start_open_postings


def test_late_checks_and_restarts(spark, tmp_path):
    # Made-up postings and checks, worked out by hand.
    postings = spark.createDataFrame(
        [("a", "Chile"), ("a", " Peru "), ("b", "Chile"), ("b", "Chile"), ("c", " "), (None, "Peru"), ("d", "Peru")],
        "job_link string, search_country string",
    )
    source, out, progress = (str(tmp_path / name) for name in ("source", "out", "progress"))

    def counts_after(*checks):
        if checks:
            spark.createDataFrame(checks, RAW_CHECKS).repartition(2).write.mode("append").parquet(source)
        run_to_end(start_open_postings(spark, source, postings, out, progress, files_per_batch=1))
        return {tuple(r) for r in open_postings_table(spark, out).collect()}

    first = counts_after(("a", "2024-01-05", "open"), ("b", "2024-01-05", " Closed "), ("c", "2024-01-05", "open"), (None, None, None))
    assert first == {("Chile", 1, 1), ("Peru", 1, 0)}
    assert counts_after() == first
    # A late check changes nothing; of two states on the latest day, open counts.
    late = counts_after(("a", "2024-01-04", "closed"), ("b", "2024-01-05", "open"), ("b", "2024-01-05", "closed"), ("z", "2024-01-09", "open"))
    assert late == {("Chile", 2, 0), ("Peru", 1, 0)}
    last = counts_after(("a", "9999-12-31", "closed"), ("d", "0001-01-01", "closed"), ("b", "2024-02-31", "closed"), ("b", "2024-03-01", "error"))
    assert last == {("Chile", 1, 1), ("Peru", 0, 2)}
