"""Staging: raw text deliveries to typed, renamed tables.

Raw deliveries keep every field as text.  Staging binds columns by
position to the fixed layouts, turns empty strings into nulls, parses the
two dates (the real ``yyyy-mm-dd`` in a field's first ten characters) and
the ``got_summary`` flag (only the words true/false, any case), renames
five columns and drops four.  Nothing is filtered or deduplicated, and
staging is a pure projection: no shuffle, one pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobmart.functions.parsing import parse_bool_word, parse_date10
from jobmart.functions.text import empty_to_null
from jobmart.schemas import (
    FLAG_COLUMNS,
    POSTING_COLUMNS,
    POSTING_DROPS,
    POSTING_RENAMES,
    STAGED_JOB_COLUMNS,
)
from jobmart.sources.sinks import write_table

DATE_COLUMNS = ("last_processed_time", "first_seen")


def bind_postings(raw: DataFrame) -> DataFrame:
    """Name a 14-column postings delivery by position, whatever its header."""
    return raw.toDF(*POSTING_COLUMNS)


def bind_skills(raw: DataFrame) -> DataFrame:
    """Name a two-column skills delivery by position."""
    return raw.toDF("job_link", "job_skills")


def bind_summaries(raw: DataFrame) -> DataFrame:
    """Name a two-column summaries delivery by position."""
    return raw.toDF("job_link", "job_summary")


def parse_postings(raw: DataFrame) -> DataFrame:
    """Typed postings with the raw names: empty to null, the two dates and the
    three flags parsed."""
    cols = []
    for name in POSTING_COLUMNS:
        value = empty_to_null(name)
        if name in DATE_COLUMNS:
            value = parse_date10(value)
        elif name in FLAG_COLUMNS:
            value = parse_bool_word(value)
        cols.append(value.alias(name))
    return bind_postings(raw).select(*cols)


def rename_postings(raw: DataFrame) -> DataFrame:
    """Typed postings with the five staging renames applied, all 14 columns kept."""
    return parse_postings(raw).withColumnsRenamed(POSTING_RENAMES)


def drop_posting_columns(renamed: DataFrame) -> DataFrame:
    """Drop the four columns staging does not keep."""
    return renamed.drop(*POSTING_DROPS).select(*STAGED_JOB_COLUMNS)


def rename_skills(raw: DataFrame) -> DataFrame:
    """The skills delivery with ``job_skills`` renamed ``skills_list``, text as is."""
    return bind_skills(raw).withColumnsRenamed({"job_skills": "skills_list"})


def stage_postings(raw: DataFrame) -> DataFrame:
    """The staged ``jobs`` table: typed, five columns renamed, four dropped."""
    typed = parse_postings(raw).drop(*POSTING_DROPS)
    return typed.withColumnsRenamed(POSTING_RENAMES).select(*STAGED_JOB_COLUMNS)


def stage_skills(raw: DataFrame) -> DataFrame:
    """The staged ``skills`` table: the skills text renamed ``skills_list``,
    unsplit and unchanged except that empty strings become null."""
    bound = bind_skills(raw)
    return bound.select(
        empty_to_null("job_link").alias("job_link"),
        empty_to_null("job_skills").alias("skills_list"),
    )


def stage_summaries(raw: DataFrame) -> DataFrame:
    """Summaries copied byte for byte; only empty strings become null."""
    bound = bind_summaries(raw)
    return bound.select(
        empty_to_null("job_link").alias("job_link"),
        empty_to_null("job_summary").alias("job_summary"),
    )


def stage_raw(raw_postings: DataFrame, raw_skills: DataFrame, staged_dir: str) -> DataFrame:
    """Stage both deliveries into ``<staged_dir>/jobs`` and ``<staged_dir>/skills``,
    each replacing its previous version, and return the staged jobs as written.

    Staging is deterministic, so a rerun on the same input writes identical
    tables.
    """
    spark = raw_postings.sparkSession
    jobs_path = f"{staged_dir.rstrip('/')}/jobs"
    skills_path = f"{staged_dir.rstrip('/')}/skills"
    write_table(stage_postings(raw_postings), jobs_path)
    write_table(stage_skills(raw_skills), skills_path)
    return spark.read.parquet(jobs_path)


def stage_to(df: DataFrame, path: str) -> DataFrame:
    """Write one staged table, replacing the previous one, and read it back."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)

