"""Laws of delivery merging and incremental refresh."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobmart.plans import deliveries
from jobmart.plans.pipeline import build_star_from_raw
from jobmart.schemas import POSTING_COLUMNS
from jobmart.sources.tables import Deliveries


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merging_same_delivery_again_changes_nothing(spark, odd):
    d = Deliveries(spark, odd)
    once = deliveries.upsert_postings(d.postings, d.updates)
    twice = deliveries.upsert_postings(once.select(*POSTING_COLUMNS), d.updates)
    cols = list(POSTING_COLUMNS)
    assert _rows(once.select(*cols)) == _rows(twice.select(*cols))


def test_merge_does_not_depend_on_row_order(spark, odd):
    d = Deliveries(spark, odd)
    a = deliveries.upsert_postings(d.postings, d.updates)
    b = deliveries.upsert_postings(d.postings.orderBy(F.rand(7)), d.updates.orderBy(F.rand(3)))
    assert _rows(a) == _rows(b)


def test_incremental_refresh_equals_full_build_and_keeps_ids(spark, odd, tmp_path):
    d = Deliveries(spark, odd)
    store = str(tmp_path / "store")
    deliveries.create_star_store(d.postings, store)
    loc_before = _rows(deliveries.read_current(spark, store, "location_dim"))
    fact = deliveries.apply_delivery(spark, store, d.updates)
    merged = deliveries.upsert_postings(d.postings, d.updates).select(*POSTING_COLUMNS)
    full = build_star_from_raw(merged, d.skills.limit(0))
    assert _rows(fact) == _rows(full.fact)
    loc_after = set(_rows(deliveries.read_current(spark, store, "location_dim")))
    assert set(loc_before) <= loc_after
    again = deliveries.apply_delivery(spark, store, d.updates)
    assert _rows(again) == _rows(fact)
    assert set(_rows(deliveries.read_current(spark, store, "location_dim"))) == loc_after


def test_processed_time_ordering(spark):
    rows = [
        ("l", "2024-01-21 07:12:29.256481+00", "a"),
        ("l", "2024-01-21 09:12:29+02:00", "b"),
        ("l", "2024-01-21", "c"),
        ("l", "pending", "d"),
        ("l", None, "e"),
    ]
    df = spark.createDataFrame(rows, "job_link string, last_processed_time string, job_title string")
    for c in POSTING_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    best = deliveries.latest_postings(df.select(*POSTING_COLUMNS)).collect()
    # 07:12:29.256481 UTC is later than 09:12:29+02:00 (07:12:29 UTC).
    assert [r.job_title for r in best] == ["a"]
