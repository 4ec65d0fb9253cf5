"""Named queries over a folder of landed deliveries.

Each function takes a session and the folder holding the Parquet tables
``job_postings``, ``job_skills``, ``job_summaries`` and ``posting_updates``
and returns the query's DataFrame with default parameters.  They are the
entry points a scheduler or notebook calls; the plan modules hold the logic
with all parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.joins import materialize
from jobmart.plans import (
    bundles,
    deliveries,
    demand,
    demand_refresh,
    employer_overlap,
    employers,
    graphs,
    guidance,
    models,
    openings,
    pipeline,
    quality,
    reports,
    sketches,
    staging,
    summaries,
    volume_shifts,
)
from jobmart.plans import star as star_plans
from jobmart.plans.common import posting_skills as _posting_skills
from jobmart.schemas import POSTING_COLUMNS
from jobmart.session import scratch_path
from jobmart.sources.tables import POSTINGS, SKILLS, SUMMARIES, Deliveries


def posting_skills(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalized (posting, skill) pairs."""
    d = Deliveries(spark, root)
    return _posting_skills(d.postings, d.skills)


def top_skills(spark: SparkSession, root: str) -> DataFrame:
    """The 10 skills asked for by most postings."""
    d = Deliveries(spark, root)
    return demand.top_skills(d.postings, d.skills)


def skills_for_title(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 skills of postings whose title mentions 'engineer'."""
    d = Deliveries(spark, root)
    return demand.skills_for_title(d.postings, d.skills)


def top_skills_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 skills per search country."""
    d = Deliveries(spark, root)
    return demand.top_skills_by_country(d.postings, d.skills)


def top_skills_by_search_position(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 skills per searched position."""
    d = Deliveries(spark, root)
    return demand.top_skills_by_column(d.postings, d.skills, "search_position")


def top_skills_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 skills per job level."""
    d = Deliveries(spark, root)
    return demand.top_skills_by_column(d.postings, d.skills, "job_level")


def top_skills_by_work_type(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 skills per work type (on-site, hybrid, remote)."""
    d = Deliveries(spark, root)
    return demand.top_skills_by_column(d.postings, d.skills, "job_type")


def top_skills_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 skills per searched city within its country."""
    d = Deliveries(spark, root)
    return demand.top_skills_by_city(d.postings, d.skills)


def company_view(spark: SparkSession, root: str) -> DataFrame:
    """Totals and top 10 skills of the 10 largest employers."""
    d = Deliveries(spark, root)
    return demand.company_view(d.postings, d.skills)


def skill_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of each country's postings asking for each skill."""
    d = Deliveries(spark, root)
    return demand.skill_share_by_country(d.postings, d.skills)


def distinctive_skills_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 over-represented skills per country (lift, at least 20 postings)."""
    d = Deliveries(spark, root)
    return demand.distinctive_skills_by_country(d.postings, d.skills)


def skill_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Postings per skill per first-seen month."""
    d = Deliveries(spark, root)
    return demand.skill_monthly_trend(d.postings, d.skills)


def emerging_skills(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 skills by share growth from Dec-Jan to Feb-Mar."""
    d = Deliveries(spark, root)
    return demand.emerging_skills(d.postings, d.skills)


def skill_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Skill demand by country and position with subtotals and totals."""
    d = Deliveries(spark, root)
    return demand.skill_rollup(d.postings, d.skills)


def skills_per_posting_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of distinct skills per posting, zero included."""
    d = Deliveries(spark, root)
    return demand.skills_per_posting_histogram(d.postings, d.skills)


def related_skills(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 skills requested together with 'sql'."""
    d = Deliveries(spark, root)
    return demand.related_skills(d.postings, d.skills)


def skill_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Skill pairs held together by at least 10 postings."""
    d = Deliveries(spark, root)
    return demand.skill_cooccurrence(d.postings, d.skills)


def skill_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every normalized skill with its links and raw spellings."""
    d = Deliveries(spark, root)
    return demand.skill_vocabulary(d.skills)



# Staging, star schema and publishing.  Outputs go to fresh folders under
# the session's shared checkpoint folder.


def stage_raw(spark: SparkSession, root: str) -> DataFrame:
    """Stage postings and skills; returns the staged jobs table as written."""
    d = Deliveries(spark, root)
    return staging.stage_raw(d.postings, d.skills, scratch_path(spark, "staged"))


def stage_skills(spark: SparkSession, root: str) -> DataFrame:
    """Stage the skills delivery; returns the staged table as written."""
    d = Deliveries(spark, root)
    path = scratch_path(spark, "staged") + "/skills"
    return staging.stage_to(staging.stage_skills(d.skills), path)


def stage_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Stage the summaries delivery; returns the staged table as written."""
    d = Deliveries(spark, root)
    path = scratch_path(spark, "staged") + "/summaries"
    return staging.stage_to(staging.stage_summaries(d.summaries), path)


def _star(spark: SparkSession, root: str) -> star_plans.Star:
    d = Deliveries(spark, root)
    return pipeline.build_star_from_raw(d.postings, d.skills)


def skills_dim(spark: SparkSession, root: str) -> DataFrame:
    """Skills rows with their text split into raw tokens."""
    d = Deliveries(spark, root)
    return star_plans.skills_dim(staging.stage_skills(d.skills))


def explode_skills(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw skill token."""
    return star_plans.explode_skills(skills_dim(spark, root))


def location_dim(spark: SparkSession, root: str) -> DataFrame:
    """The keyed location dimension."""
    return _star(spark, root).locations


def date_dim(spark: SparkSession, root: str) -> DataFrame:
    """The keyed calendar dimension."""
    return _star(spark, root).dates


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the star; returns the fact as published."""
    d = Deliveries(spark, root)
    return pipeline.build_and_publish(d.postings, d.skills, scratch_path(spark, "star"))


def publish_star_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four star tables; returns their row counts read back."""
    target = scratch_path(spark, "published")
    st = _star(spark, root)
    star_plans.check_unique_ids(st)
    star_plans.publish_star(st, target)
    return star_plans.published_counts(spark, target)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stage, model and publish in one call; returns each table's row count."""
    d = Deliveries(spark, root)
    base = scratch_path(spark, "refresh")
    return pipeline.full_refresh(d.postings, d.skills, base + "/staged", base + "/star")


def postings_view(spark: SparkSession, root: str) -> DataFrame:
    """The fact joined back to its dimensions."""
    return star_plans.postings_view(_star(spark, root))


def star_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Null, dangling, duplicate and unused key counts of the built star."""
    return star_plans.integrity_checks(_star(spark, root))


def orc_array_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The skills dimension written as ORC and read back."""
    return pipeline.orc_roundtrip(skills_dim(spark, root), scratch_path(spark, "orc") + "/skills_dim")


def land_raw_once(spark: SparkSession, root: str) -> DataFrame:
    """Land the three raw deliveries into a new destination folder."""
    d = Deliveries(spark, root)
    tables = {POSTINGS: d.postings, SKILLS: d.skills, SUMMARIES: d.summaries}
    return pipeline.land_once(spark, tables, scratch_path(spark, "landed"))


# Reports over the postings delivery.


def top_companies(spark: SparkSession, root: str) -> DataFrame:
    """The 20 employers with most postings."""
    return reports.top_companies(Deliveries(spark, root).postings)


def top_titles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most common titles per search country."""
    return reports.top_titles_by_country(Deliveries(spark, root).postings)


def company_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Each employer's postings, countries, cities and first/last day."""
    return reports.company_footprint(Deliveries(spark, root).postings)


def postings_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Postings per first-seen day with calendar attributes."""
    return reports.postings_by_date(Deliveries(spark, root).postings)


def postings_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Postings, employers and top employer per searched city."""
    return reports.postings_by_city(Deliveries(spark, root).postings)


def work_type_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Work-type split of postings per country."""
    return reports.work_type_share_by_country(Deliveries(spark, root).postings)


def level_mix_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Job-level split of postings per searched position."""
    return reports.level_mix_by_position(Deliveries(spark, root).postings)


def scrape_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and postings per scraper status flag and state."""
    return reports.scrape_status_report(Deliveries(spark, root).postings)


def processing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from first seen to processed, per country."""
    return reports.processing_lag(Deliveries(spark, root).postings)


def search_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows, postings and employers per scraper search."""
    return reports.search_coverage(Deliveries(spark, root).postings)


def title_search_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose title lacks the searched position."""
    return reports.title_search_mismatch(Deliveries(spark, root).postings)


def duplicate_links_report(spark: SparkSession, root: str) -> DataFrame:
    """Links delivered more than once."""
    return reports.duplicate_links_report(Deliveries(spark, root).postings)


def reposted_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs posted under several links."""
    return reports.reposted_jobs(Deliveries(spark, root).postings)


def orphan_skills(spark: SparkSession, root: str) -> DataFrame:
    """Skills rows whose link is not a posting."""
    d = Deliveries(spark, root)
    return reports.orphan_skills(d.postings, d.skills)


def postings_without_skills(spark: SparkSession, root: str) -> DataFrame:
    """Postings with no usable skill, and why."""
    d = Deliveries(spark, root)
    return reports.postings_without_skills(d.postings, d.skills)


# Deliveries: current versions, merges and incremental refresh.


def latest_postings(spark: SparkSession, root: str) -> DataFrame:
    """One current row per posting link."""
    return deliveries.latest_postings(Deliveries(spark, root).postings)


def new_postings_in_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Links the updates delivery brings for the first time."""
    d = Deliveries(spark, root)
    return deliveries.new_postings_in_delivery(d.postings, d.updates)


def changed_postings(spark: SparkSession, root: str) -> DataFrame:
    """Changed columns of links present in both deliveries."""
    d = Deliveries(spark, root)
    return deliveries.changed_postings(d.postings, d.updates)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Star built from the postings delivery, then brought up to date with
    the updates delivery; returns the fact after the update."""
    d = Deliveries(spark, root)
    store = scratch_path(spark, "star-store")
    deliveries.create_star_store(d.postings, store)
    return deliveries.apply_delivery(spark, store, d.updates)


# Validation with quarantine tables.


def validate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings rows with their rule violations, split into clean and quarantine tables."""
    base = scratch_path(spark, "validated-postings")
    validated = quality.validate_postings(Deliveries(spark, root).postings)
    return quality.split_clean(validated, base + "/clean", base + "/quarantine")


def validate_skills(spark: SparkSession, root: str) -> DataFrame:
    """Skills rows with their rule violations, split into clean and quarantine tables."""
    d = Deliveries(spark, root)
    base = scratch_path(spark, "validated-skills")
    validated = quality.validate_skills(d.skills, d.postings)
    return quality.split_clean(validated, base + "/clean", base + "/quarantine")


# Summary text.


def summary_search(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose summary mentions both 'remote' and 'python'."""
    d = Deliveries(spark, root)
    return summaries.summary_search(d.summaries, d.postings)


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary counts and word statistics per search country."""
    d = Deliveries(spark, root)
    return summaries.summary_stats(d.summaries, d.postings)


def skills_from_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Known skills (held by 5+ links) mentioned in each summary."""
    d = Deliveries(spark, root)
    return summaries.skills_from_summaries(d.summaries, d.skills)


def backfill_skills(spark: SparkSession, root: str) -> DataFrame:
    """Extracted skills completed from summaries; writes the completed table."""
    d = Deliveries(spark, root)
    pairs = summaries.backfill_skills(d.postings, d.skills, d.summaries)
    return summaries.write_completed(pairs, scratch_path(spark, "backfilled") + "/posting_skills")


# Sketch-based estimates.


def approx_distinct_skills_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct skills per search country."""
    d = Deliveries(spark, root)
    return sketches.approx_distinct_skills_by_country(d.postings, d.skills)


def approx_postings_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct postings per employer."""
    return sketches.approx_postings_by_company(Deliveries(spark, root).postings)


def approx_top_skills(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most demanded skills in one pass."""
    d = Deliveries(spark, root)
    return sketches.approx_top_skills(d.postings, d.skills)


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile processing lag per country."""
    return sketches.approx_lag_quantiles(Deliveries(spark, root).postings)


# The skill co-occurrence graph.


def skill_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Skill families: components of the graph of skills held together by 20+ postings."""
    d = Deliveries(spark, root)
    return graphs.skill_graph_components(d.postings, d.skills)


def skill_rank(spark: SparkSession, root: str) -> DataFrame:
    """Skills ranked by weighted PageRank on the co-occurrence graph."""
    d = Deliveries(spark, root)
    return graphs.skill_rank(d.postings, d.skills)


# Similarity joins.


# Learned predictions and title clusters.


def predict_job_level(spark: SparkSession, root: str) -> DataFrame:
    """Predicted job level of held-out postings."""
    d = Deliveries(spark, root)
    return models.predict_job_level(d.postings, d.skills)


def predict_work_type(spark: SparkSession, root: str) -> DataFrame:
    """Predicted work type of held-out postings with summaries."""
    d = Deliveries(spark, root)
    return models.predict_work_type(d.postings, d.summaries)


def skill_extraction_model(spark: SparkSession, root: str) -> DataFrame:
    """Skills extracted from held-out postings' summaries by learned mention precision."""
    d = Deliveries(spark, root)
    return models.skill_extraction_model(d.postings, d.skills, d.summaries)


def title_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Job titles grouped into occupation clusters."""
    return models.title_clusters(Deliveries(spark, root).postings)


def skills_by_title_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 skills per occupation cluster of job titles."""
    d = Deliveries(spark, root)
    return models.skills_by_title_cluster(d.postings, d.skills)


# Single steps of the staging and star jobs, each run over the whole tables.


def rename_skills(spark: SparkSession, root: str) -> DataFrame:
    """Skills rows with the skills text renamed ``skills_list``."""
    return staging.rename_skills(Deliveries(spark, root).skills)


def rename_postings(spark: SparkSession, root: str) -> DataFrame:
    """Typed postings with the five staging renames, all 14 columns."""
    return staging.rename_postings(Deliveries(spark, root).postings)


def drop_posting_columns(spark: SparkSession, root: str) -> DataFrame:
    """Renamed postings without the four columns staging drops."""
    return staging.drop_posting_columns(staging.rename_postings(Deliveries(spark, root).postings))


def parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Staged jobs written twice to one Parquet path; the second write replaces the first."""
    path = scratch_path(spark, "overwrite") + "/jobs"
    jobs = staging.stage_postings(Deliveries(spark, root).postings)
    staging.stage_to(jobs.limit(0), path)
    return staging.stage_to(jobs, path)


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The staged skills table read back from Parquet with its stored schema."""
    path = scratch_path(spark, "staged") + "/skills"
    staging.stage_to(staging.stage_skills(Deliveries(spark, root).skills), path)
    return spark.read.parquet(path)


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """The four star tables published as ORC files; row counts read back."""
    target = scratch_path(spark, "published-orc")
    st = _star(spark, root)
    star_plans.check_unique_ids(st)
    star_plans.publish_star(st, target, fmt="orc")
    return star_plans.published_counts(spark, target, fmt="orc")


def split_skills(spark: SparkSession, root: str) -> DataFrame:
    """Skills rows with the skills text split into raw tokens."""
    return skills_dim(spark, root)


def distinct_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct location triples of the staged jobs."""
    return star_plans.distinct_locations(staging.stage_postings(Deliveries(spark, root).postings))


def distinct_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct first-seen dates of the staged jobs."""
    return star_plans.distinct_dates(staging.stage_postings(Deliveries(spark, root).postings))


def _jobs_and_dims(spark: SparkSession, root: str):
    jobs = staging.stage_postings(Deliveries(spark, root).postings)
    return jobs, star_plans.location_dim(jobs), star_plans.date_dim(jobs)


def lookup_location_key(spark: SparkSession, root: str) -> DataFrame:
    """Staged jobs with ``location_id`` attached by a left join on the three location columns."""
    jobs, locations, _ = _jobs_and_dims(spark, root)
    return star_plans.lookup_location_key(jobs, locations)


def lookup_date_key(spark: SparkSession, root: str) -> DataFrame:
    """Staged jobs with ``date_id`` attached by a left join on ``first_seen``."""
    jobs, _, dates = _jobs_and_dims(spark, root)
    return star_plans.lookup_date_key(jobs, dates)


def project_after_join(spark: SparkSession, root: str) -> DataFrame:
    """Staged jobs after both key lookups: location columns first, then the
    other staged columns, ``location_id`` and ``date_id``."""
    jobs, locations, dates = _jobs_and_dims(spark, root)
    return star_plans.lookup_keys(jobs, locations, dates)


def jobs_fact(spark: SparkSession, root: str) -> DataFrame:
    """The postings fact, computed without publishing."""
    return _star(spark, root).fact


def skill_pair_lift(spark: SparkSession, root: str) -> DataFrame:
    """The 50 skill pairs (10+ shared postings) most over-represented together."""
    d = Deliveries(spark, root)
    return demand.skill_pair_lift(d.postings, d.skills)


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Write all skill-demand dashboard tables from one derivation of the skill pairs."""
    d = Deliveries(spark, root)
    return demand.refresh_dashboard(d.postings, d.skills, scratch_path(spark, "dashboard"))


def skill_demand_drift(spark: SparkSession, root: str) -> DataFrame:
    """How skills moved among each country's top 50 from Dec-Jan to Feb-Mar."""
    d = Deliveries(spark, root)
    return demand.skill_demand_drift(d.postings, d.skills)


def company_skill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Skills an employer asks for far less often than others with the same positions."""
    d = Deliveries(spark, root)
    return demand.company_skill_gaps(d.postings, d.skills)


def posting_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each posting over both deliveries, with its period."""
    d = Deliveries(spark, root)
    return deliveries.posting_history(d.postings, d.updates)


def skill_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Groups of three or more skills that 1% of all postings ask for together."""
    d = Deliveries(spark, root)
    return bundles.skill_bundles(d.postings, d.skills)


def position_skill_bridge(spark: SparkSession, root: str) -> DataFrame:
    """How much of a position's skill demand each other position covers."""
    d = Deliveries(spark, root)
    return guidance.position_skill_bridge(d.postings, d.skills)


def recommend_skills(spark: SparkSession, root: str) -> DataFrame:
    """Ten further skills for each held-out posting."""
    d = Deliveries(spark, root)
    return guidance.recommend_skills(d.postings, d.skills)


# How long postings stay open.


def posting_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """First day, last open day and closing day of every checked posting."""
    d = Deliveries(spark, root)
    return openings.posting_lifetimes(d.postings, d.checks)


def time_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Median days that postings stay open, per country and per skill."""
    d = Deliveries(spark, root)
    return openings.time_to_fill(d.postings, d.skills, d.checks)


def open_postings_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Postings open, first seen and closed per day and country."""
    d = Deliveries(spark, root)
    return openings.open_postings_by_day(d.postings, d.checks)


def posting_open_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of checked days on which each posting was open, or closed."""
    d = Deliveries(spark, root)
    return openings.open_spells(d.postings, d.checks)


def posting_volume_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of steady daily numbers of new postings, per search."""
    return volume_shifts.posting_volume_shifts(Deliveries(spark, root).postings)


def delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks, distinct values and the top value of every postings column."""
    d = Deliveries(spark, root)
    return quality.delivery_profile({"job_postings": d.postings, "posting_updates": d.updates})


def checks_with_posting_version(spark: SparkSession, root: str) -> DataFrame:
    """Every page check with the posting's details as they stood that day."""
    d = Deliveries(spark, root)
    return openings.checks_with_version(d.checks, d.postings, d.updates)


# Jobs that keep tables of their own between runs.


def approx_employer_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Employers asking for either and both of two skills, up to each month."""
    d = Deliveries(spark, root)
    store = scratch_path(spark, "employer-sketches")
    employer_overlap.add_delivery(d.postings, d.skills, store, "first")
    return employer_overlap.employer_overlap(spark, store)


def employer_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of employer names at most two characters apart."""
    d = Deliveries(spark, root)
    return employers.name_variants(d.postings, d.updates)
