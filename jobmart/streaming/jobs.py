"""Structured Streaming jobs over postings delivery files.

Delivery files land in a folder and are picked up by Spark's file source.
Each job keeps its progress (source offsets and operator state) in a
checkpoint folder and writes every micro-batch through ``foreachBatch`` to
a batch-numbered folder (see ``keyed_log``), so a stopped job restarted on
the same checkpoint resumes where it stopped and counts every row once.

State is exact: de-duplication and aggregation state grows with the
distinct keys (links, countries, skills), never with the number of rows,
and lives in the state store that Spark checkpoints with the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobmart.functions.parsing import parse_date10, processed_instant
from jobmart.functions.text import non_blank
from jobmart.operators.joins import materialize
from jobmart.plans.common import has_link, skill_pairs
from jobmart.plans.quality import validate_postings
from jobmart.plans.staging import stage_postings
from jobmart.schemas import POSTING_COLUMNS, RAW_POSTINGS_TEXT
from jobmart.sources.sinks import write_table
from jobmart.streaming.keyed_log import BATCH_COLUMN, batch_writer, read_all, read_latest

# Files taken up by one micro-batch at most.
FILES_PER_BATCH = 1000


def postings_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw postings rows from the delivery files arriving in ``source``."""
    return (
        spark.readStream.schema(RAW_POSTINGS_TEXT)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def static_skill_pairs(skills: DataFrame) -> DataFrame:
    """The skills table's distinct (job_link, skill) pairs, written once
    under the checkpoint folder: every micro-batch joins against these files
    instead of re-deriving the pairs from the raw skills text."""
    pairs, _ = materialize(skill_pairs(skills), "stream-skill-pairs")
    return pairs


def start(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str,
    available_now: bool,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now run has processed every file present."""
    query.awaitTermination()


def start_stage_postings(
    spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Stage arriving postings: clean rows go to ``<out>/staged`` as staged
    jobs rows, failing rows with their problems to ``<out>/quarantine``."""
    validated = validate_postings(postings_stream(spark, source, files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean = F.size("problems") == 0
        write_table(
            stage_postings(batch.filter(clean).select(*POSTING_COLUMNS)),
            f"{out}/staged/{BATCH_COLUMN}={batch_id}",
        )
        write_table(batch.filter(~clean), f"{out}/quarantine/{BATCH_COLUMN}={batch_id}")
        batch.unpersist()

    return start(validated, sink, checkpoint, "append", available_now)


def staged_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_all(spark, f"{out}/staged")


def quarantined_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_all(spark, f"{out}/quarantine")


def start_latest_postings(
    spark: SparkSession,
    base_source: str,
    update_source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep the current version of every posting link from both deliveries:
    greatest processed time, then update over base, then the greatest row."""
    base = postings_stream(spark, base_source, files_per_batch).select(
        *POSTING_COLUMNS, F.lit(0).alias("_prio"), F.lit("base").alias("source")
    )
    updates = postings_stream(spark, update_source, files_per_batch).select(
        *POSTING_COLUMNS, F.lit(1).alias("_prio"), F.lit("update").alias("source")
    )
    keep = [c for c in POSTING_COLUMNS if c != "job_link"] + ["source"]
    best = (
        base.unionByName(updates)
        .filter(has_link())
        .groupBy("job_link")
        .agg(
            F.max(
                F.struct(
                    processed_instant("last_processed_time").alias("_t"),
                    F.col("_prio"),
                    *[F.col(c) for c in POSTING_COLUMNS],
                    F.col("source"),
                )
            ).alias("_best")
        )
        .select("job_link", *[F.col(f"_best.{c}").alias(c) for c in keep])
    )
    return start(best, batch_writer(out), checkpoint, "update", available_now)


def latest_table(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["job_link"]).select(*POSTING_COLUMNS, "source")


def start_skill_counts_by_country(
    spark: SparkSession,
    source: str,
    skills: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Running distinct-posting counts per (country, skill); a re-scraped or
    repeated row of a known posting never counts it twice."""
    pairs = (
        postings_stream(spark, source, files_per_batch)
        .filter(has_link())
        .select("job_link", non_blank("search_country").alias("country"))
        .filter(F.col("country").isNotNull())
        .dropDuplicates(["job_link", "country"])
    )
    counts = pairs.join(static_skill_pairs(skills), "job_link").groupBy("country", "skill").agg(
        F.count(F.lit(1)).alias("postings")
    )
    return start(counts, batch_writer(out), checkpoint, "update", available_now)


def skill_counts_table(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["country", "skill"]).select("country", "skill", "postings")


def start_daily_new_postings(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Distinct new postings per (first-seen day, country).  There is no
    watermark: a posting counts however late it arrives."""
    rows = (
        postings_stream(spark, source, files_per_batch)
        .filter(has_link())
        .select(
            "job_link",
            parse_date10("first_seen").cast("timestamp").alias("day_start"),
            non_blank("search_country").alias("country"),
        )
        .filter(F.col("day_start").isNotNull() & F.col("country").isNotNull())
        .dropDuplicates(["job_link", "day_start", "country"])
    )
    counts = rows.groupBy("day_start", "country").agg(F.count(F.lit(1)).alias("postings"))
    return start(counts, batch_writer(out), checkpoint, "update", available_now)


def daily_new_postings_table(spark: SparkSession, out: str) -> DataFrame:
    latest = read_latest(spark, out, ["day_start", "country"])
    return latest.select(F.to_date("day_start").alias("day"), "country", "postings")


def start_skill_first_seen(
    spark: SparkSession,
    source: str,
    skills: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Per skill, the earliest first-seen day of a posting holding it and
    the smallest link among that day's postings."""
    days = (
        postings_stream(spark, source, files_per_batch)
        .filter(has_link())
        .select("job_link", parse_date10("first_seen").alias("day"))
        .filter(F.col("day").isNotNull())
    )
    first = days.join(static_skill_pairs(skills), "job_link").groupBy("skill").agg(
        F.min(F.struct(F.col("day"), F.col("job_link"))).alias("_first")
    )
    flat = first.select("skill", F.col("_first.day").alias("first_day"), F.col("_first.job_link").alias("first_link"))
    return start(flat, batch_writer(out), checkpoint, "update", available_now)


def skill_first_seen_table(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["skill"]).select("skill", "first_day", "first_link")


def start_company_postings(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Running distinct postings per employer (trimmed, case kept); repeated
    or re-scraped rows of a known posting never count it twice."""
    pairs = (
        postings_stream(spark, source, files_per_batch)
        .filter(has_link())
        .select("job_link", non_blank("company").alias("company"))
        .filter(F.col("company").isNotNull())
        .dropDuplicates(["job_link", "company"])
    )
    counts = pairs.groupBy("company").agg(F.count(F.lit(1)).alias("postings"))
    return start(counts, batch_writer(out), checkpoint, "update", available_now)


def company_postings_table(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["company"]).select("company", "postings")
