"""Closed postings per employer, while postings and page checks both stream in.

A closing and its posting may arrive in any order, any time apart, so both are
kept in the stream's state until the other comes, and after that for further
matches: state grows with the different closings and employers of postings, not with
their repeats.  For many postings set Spark's RocksDB state store, which keeps
state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobmart.functions.text import non_blank
from jobmart.plans.common import has_link
from jobmart.plans.openings import valid_checks
from jobmart.schemas import RAW_CHECKS
from jobmart.streaming.jobs import FILES_PER_BATCH, postings_stream, start
from jobmart.streaming.keyed_log import batch_writer, read_all


def start_employer_closings(
    spark: SparkSession,
    postings_source: str,
    checks_source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Add a row to the closings table for every employer of a closed posting.

    Each (company, job_link, closed_on) is written once.  A page that opens again
    keeps its closings."""
    companies = (
        postings_stream(spark, postings_source, files_per_batch)
        .filter(has_link())
        .select("job_link", non_blank("company").alias("company"))
        .filter("company IS NOT NULL")
        .dropDuplicates()
    )
    checks = spark.readStream.schema(RAW_CHECKS).option("maxFilesPerTrigger", files_per_batch).parquet(checks_source)
    closings = (
        valid_checks(checks)
        .filter(F.col("state") == "closed")
        .select("job_link", F.col("day").alias("closed_on"))
        .dropDuplicates()
    )
    matched = companies.join(closings, "job_link").select("company", "job_link", "closed_on")
    return start(matched, batch_writer(out), checkpoint, "append", available_now)


def employer_closings_table(spark: SparkSession, out: str) -> DataFrame:
    """All closings found so far."""
    return read_all(spark, out)
