"""End-to-end batch jobs: landing, staging, star building and publishing.

Each job is a sequence of Spark writes.  A step that fails raises, so the
job stops there; because every output is deterministic (stable keys, no
random ids), running the job again repairs a partly finished run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.joins import materialize
from jobmart.plans.staging import stage_postings, stage_raw, stage_skills
from jobmart.plans.star import (
    STAR_TABLES,
    Star,
    build_star,
    check_unique_ids,
    postings_view,
    publish_star,
    published_star,
    table_counts,
)
from jobmart.schemas import RAW_POSTINGS_TEXT, RAW_SKILLS_TEXT
from jobmart.sources import fs
from jobmart.sources.csv import read_text_csv
from jobmart.sources.sinks import Destination, read_published, write_table


def build_star_from_raw(raw_postings: DataFrame, raw_skills: DataFrame) -> Star:
    """The star straight from raw deliveries, staging done in the same plan."""
    return build_star(stage_postings(raw_postings), stage_skills(raw_skills))


def build_and_publish(
    raw_postings: DataFrame,
    raw_skills: DataFrame,
    target: str | Destination,
    fmt: str = "parquet",
    catalog: bool = False,
) -> DataFrame:
    """Build the star, check its ids, publish the four tables and return the
    fact as read back from the target."""
    jobs, _ = materialize(stage_postings(raw_postings), "staged-jobs")  # parsed once for all tables
    star = build_star(jobs, stage_skills(raw_skills))
    check_unique_ids(star)
    publish_star(star, target, fmt=fmt, catalog=catalog)
    return read_published(raw_postings.sparkSession, target, "jobs_fact_table", fmt, catalog)


def full_refresh(
    raw_postings: DataFrame,
    raw_skills: DataFrame,
    staged_dir: str,
    target: str | Destination,
    fmt: str = "parquet",
    catalog: bool = False,
) -> DataFrame:
    """Stage both deliveries, build the star from the staged tables and
    publish it, replacing every previous output.

    Returns (table_name, rows) for the two staged and four published tables,
    counted from what was written.
    """
    spark = raw_postings.sparkSession
    jobs = stage_raw(raw_postings, raw_skills, staged_dir)
    skills = spark.read.parquet(f"{staged_dir.rstrip('/')}/skills")
    star = build_star(jobs, skills)
    check_unique_ids(star)
    publish_star(star, target, fmt=fmt, catalog=catalog)
    written = {"jobs": jobs, "skills": skills}
    for name in STAR_TABLES:
        written[name] = read_published(spark, target, name, fmt, catalog)
    return table_counts(spark, written)


def refresh_from_csv(
    spark: SparkSession, postings_path: str, skills_path: str, staged_dir: str, destination: Destination
) -> DataFrame:
    """From raw CSV deliveries to the published star, in place of the tables of
    the previous run; returns the wide view over the published tables."""
    full_refresh(
        read_text_csv(spark, postings_path, RAW_POSTINGS_TEXT),
        read_text_csv(spark, skills_path, RAW_SKILLS_TEXT),
        staged_dir,
        destination,
    )
    return postings_view(published_star(spark, destination))


def land_once(spark: SparkSession, tables: Mapping[str, DataFrame], dest: str) -> DataFrame:
    """Land each table at ``<dest>/<name>`` unless a complete copy is there.

    A copy counts as present only when its write committed (success marker).
    A copy a stopped run left behind has no marker and is written again in
    full.  Returns (table_name, rows, landed) with rows counted from the
    destination.
    """
    landed = {}
    for name, df in tables.items():
        path = f"{dest.rstrip('/')}/{name}"
        if fs.is_committed(spark, path):
            landed[name] = False
        else:
            write_table(df, path)
            landed[name] = True
    counts = table_counts(
        spark, {name: spark.read.parquet(f"{dest.rstrip('/')}/{name}") for name in tables}
    )
    flags = F.create_map(*[x for n, v in landed.items() for x in (F.lit(n), F.lit(v))])
    return counts.select("table_name", "rows", flags[F.col("table_name")].alias("landed"))


def orc_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as ORC and read it back; arrays keep order, empty tokens
    and null arrays."""
    write_table(df, path, fmt="orc")
    return df.sparkSession.read.orc(path)
