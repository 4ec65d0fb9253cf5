"""Laws of the batch pipeline: reruns, partial copies and replacement."""

from __future__ import annotations

from jobmart.plans import pipeline
from jobmart.plans.star import published_counts
from jobmart.sources.sinks import publish_table, write_table
from jobmart.sources.tables import Deliveries


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_full_refresh_twice_gives_same_tables_and_ids(spark, sf001, tmp_path):
    d = Deliveries(spark, sf001)
    staged, target = str(tmp_path / "staged"), str(tmp_path / "star")
    first = _sorted_rows(pipeline.full_refresh(d.postings, d.skills, staged, target))
    fact1 = _sorted_rows(spark.read.parquet(f"{target}/jobs_fact_table"))
    loc1 = _sorted_rows(spark.read.parquet(f"{target}/location_dim"))
    second = _sorted_rows(pipeline.full_refresh(d.postings, d.skills, staged, target))
    assert first == second
    assert fact1 == _sorted_rows(spark.read.parquet(f"{target}/jobs_fact_table"))
    assert loc1 == _sorted_rows(spark.read.parquet(f"{target}/location_dim"))


def test_fact_ids_resolve_to_own_dimension_values(spark, odd, tmp_path):
    d = Deliveries(spark, odd)
    star = pipeline.build_star_from_raw(d.postings, d.skills)
    fact = star.fact.filter("location_id IS NOT NULL").count()
    joined = star.fact.join(star.locations, "location_id").count()
    assert fact == joined


def test_publish_replaces_other_schema(spark, sf001, tmp_path):
    target = str(tmp_path / "pub")
    publish_table(spark.range(5).toDF("other"), target, "skills_dim")
    d = Deliveries(spark, sf001)
    star = pipeline.build_star_from_raw(d.postings, d.skills)
    from jobmart.plans.star import publish_star

    publish_star(star, target)
    back = spark.read.parquet(f"{target}/skills_dim")
    assert back.columns == ["job_link", "skills_list"]
    counts = dict(tuple(r) for r in published_counts(spark, target).collect())
    assert counts["skills_dim"] == d.skills.count()


def test_land_once_second_run_writes_nothing(spark, sf001, tmp_path):
    d = Deliveries(spark, sf001)
    dest = str(tmp_path / "landed")
    first = {r.table_name: (r.rows, r.landed) for r in pipeline.land_once(spark, {"job_skills": d.skills}, dest).collect()}
    assert first == {"job_skills": (d.skills.count(), True)}
    changed = d.skills.limit(3)
    second = {r.table_name: (r.rows, r.landed) for r in pipeline.land_once(spark, {"job_skills": changed}, dest).collect()}
    assert second == {"job_skills": (d.skills.count(), False)}


def test_land_once_replaces_uncommitted_copy(spark, sf001, tmp_path):
    d = Deliveries(spark, sf001)
    dest = tmp_path / "landed"
    # A copy left behind by a stopped run: files but no success marker.
    write_table(d.skills.limit(10), str(dest / "job_skills"))
    (dest / "job_skills" / "_SUCCESS").unlink()
    out = {r.table_name: (r.rows, r.landed) for r in pipeline.land_once(spark, {"job_skills": d.skills}, str(dest)).collect()}
    assert out == {"job_skills": (d.skills.count(), True)}


def test_orc_roundtrip_keeps_empty_tokens_and_null_arrays(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", ["x", "", "y", ""]), ("b", [""]), ("c", None), ("d", [])],
        "job_link string, skills_list array<string>",
    )
    back = pipeline.orc_roundtrip(df, str(tmp_path / "orc"))
    assert _sorted_rows(back) == _sorted_rows(df)


def test_publish_to_catalog_replaces_tables(spark, odd, tmp_path):
    from jobmart.plans.star import publish_star

    location = (tmp_path / "warehouse").as_uri()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS jobmart_publish_test LOCATION '{location}'")
    d = Deliveries(spark, odd)
    star = pipeline.build_star_from_raw(d.postings, d.skills)
    publish_table(spark.range(3).toDF("other"), "jobmart_publish_test", "date_dim", catalog=True)
    publish_star(star, "jobmart_publish_test", catalog=True)
    counts = dict(tuple(r) for r in published_counts(spark, "jobmart_publish_test", catalog=True).collect())
    assert counts == {
        "jobs_fact_table": d.postings.count(),
        "skills_dim": d.skills.count(),
        "location_dim": star.locations.count(),
        "date_dim": star.dates.count(),
    }
    assert spark.table("jobmart_publish_test.date_dim").columns[:2] == ["first_seen", "date_id"]
    back = spark.table("jobmart_publish_test.skills_dim")
    assert back.filter("skills_list IS NULL").count() == d.skills.filter("job_skills IS NULL OR job_skills = ''").count()


def test_dashboard_refresh_equals_single_reports(spark, odd, tmp_path):
    from jobmart import queries
    from jobmart.plans.demand import refresh_dashboard

    d = Deliveries(spark, odd)
    out = str(tmp_path / "dash")
    counts = dict(tuple(r) for r in refresh_dashboard(d.postings, d.skills, out).collect())
    for name in ("top_skills", "top_skills_by_country", "top_skills_by_city", "company_view",
                 "skill_share_by_country", "skill_monthly_trend", "top_skills_by_level"):
        single = getattr(queries, name)(spark, odd)
        written = spark.read.parquet(f"{out}/{name}")
        assert _sorted_rows(written.select(*single.columns)) == _sorted_rows(single)
        assert counts[name] == single.count()
    assert counts["posting_skills"] == queries.posting_skills(spark, odd).count()


def test_full_refresh_stops_before_publishing_on_id_collision(spark, odd, tmp_path, monkeypatch):
    import os

    import pytest
    from pyspark.sql import functions as F

    from jobmart.plans import star as star_module

    # Force every location to the same id, as a hash collision would.
    monkeypatch.setattr(star_module, "location_id", lambda *cols: F.lit(7).cast("long"))
    d = Deliveries(spark, odd)
    staged, target = str(tmp_path / "staged"), str(tmp_path / "star")
    with pytest.raises(ValueError, match="duplicate location_id"):
        pipeline.full_refresh(d.postings, d.skills, staged, target)
    assert os.path.exists(f"{staged}/jobs/_SUCCESS")
    assert not os.path.exists(target)
