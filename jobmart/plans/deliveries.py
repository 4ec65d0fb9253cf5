"""Postings deliveries over time: current versions, merges and changes.

A link's rows are versions; the current one has the greatest processed
time (unknown times lowest), then the greatest row compared column by
column as text.  Picking it is a ``max`` over a struct (see
``jobmart.operators.latest``), an aggregate Spark combines map-side, so a
link with very many versions is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.functions.parsing import parse_date10, processed_instant
from jobmart.operators.latest import greatest_per_key
from jobmart.plans.common import has_link
from jobmart.plans.staging import stage_postings
from jobmart.plans.star import date_dim, jobs_fact, location_dim
from jobmart.schemas import FACT_COLUMNS, POSTING_COLUMNS
from jobmart.sources import fs
from jobmart.sources.sinks import write_table
from jobmart.sources.versions import VersionedTables

BASE = "base"
UPDATE = "update"


def latest_postings(postings: DataFrame) -> DataFrame:
    """One current row per non-empty link, its 14 raw columns unchanged."""
    return greatest_per_key(
        postings.filter(has_link()),
        ["job_link"],
        [processed_instant("last_processed_time")],
        POSTING_COLUMNS,
    )


def upsert_postings(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a later delivery into the current postings.

    Per link the row with the greatest processed time over both inputs
    wins; on equal times a delivered row beats a current one, then the
    greatest row by its columns.  Stale delivered rows never replace newer
    ones, and merging the same delivery again changes nothing.  The result
    carries ``source``: ``base`` or ``update``.
    """
    both = current.select(*POSTING_COLUMNS, F.lit(0).alias("_prio"), F.lit(BASE).alias("source")).unionByName(
        delivery.select(*POSTING_COLUMNS, F.lit(1).alias("_prio"), F.lit(UPDATE).alias("source"))
    )
    return greatest_per_key(
        both.filter(has_link()),
        ["job_link"],
        [processed_instant("last_processed_time"), F.col("_prio")],
        [*POSTING_COLUMNS, "source"],
    )


def new_postings_in_delivery(postings: DataFrame, delivery: DataFrame) -> DataFrame:
    """Links a delivery brings for the first time, with their row count and
    earliest parsed first-seen day."""
    known = postings.select("job_link").filter(has_link()).distinct()
    return (
        delivery.filter(has_link())
        .join(known, "job_link", "left_anti")
        .groupBy("job_link")
        .agg(F.count(F.lit(1)).alias("rows"), F.min(parse_date10("first_seen")).alias("first_day"))
    )


def changed_postings(postings: DataFrame, delivery: DataFrame) -> DataFrame:
    """For links in both deliveries: whether the delivered version is newer
    and which raw columns differ between the two current versions."""
    def current(df: DataFrame, suffix: str) -> DataFrame:
        latest = latest_postings(df)
        return latest.select(
            "job_link",
            processed_instant("last_processed_time").alias(f"_t{suffix}"),
            *[F.col(c).alias(f"{c}{suffix}") for c in POSTING_COLUMNS if c != "job_link"],
        )

    joined = current(postings, "_b").join(current(delivery, "_u"), "job_link")
    t_b, t_u = F.col("_t_b"), F.col("_t_u")
    newer = F.when(t_u.isNull(), F.lit(False)).when(t_b.isNull(), F.lit(True)).otherwise(t_u > t_b)
    compared = sorted(c for c in POSTING_COLUMNS if c != "job_link")
    diffs = F.array(
        *[F.when(~F.col(f"{c}_b").eqNullSafe(F.col(f"{c}_u")), F.lit(c)) for c in compared]
    )
    return joined.select(
        "job_link",
        newer.alias("newer"),
        F.filter(diffs, lambda x: x.isNotNull()).alias("changed_columns"),
    )


CONTENT_COLUMNS = POSTING_COLUMNS[POSTING_COLUMNS.index("job_title") :]


def posting_history(postings: DataFrame, delivery: DataFrame) -> DataFrame:
    """Every version of each posting's content with the time it held from and to.

    Rows are ordered by processed time, unknown times first.  Of rows at the
    same time one counts, chosen as in ``upsert_postings``, so the current
    version has the content of the merged postings.  A row with the content of
    the row before extends its version.
    """
    both = postings.select(*POSTING_COLUMNS, F.lit(0).alias("_prio")).unionByName(
        delivery.select(*POSTING_COLUMNS, F.lit(1).alias("_prio"))
    )
    timed = both.filter(has_link()).withColumn("_time", processed_instant("last_processed_time"))
    moments = greatest_per_key(timed, ["job_link", "_time"], [F.col("_prio")], POSTING_COLUMNS)
    forward = Window.partitionBy("job_link").orderBy(F.col("_time").asc_nulls_first())
    content = F.struct(*CONTENT_COLUMNS)
    starts = moments.withColumn("_before", F.lag(content).over(forward)).filter(
        F.col("_before").isNull() | ~content.eqNullSafe(F.col("_before"))
    )
    following = F.lead(F.struct("last_processed_time")).over(forward)
    return starts.select(
        "job_link",
        F.row_number().over(forward).alias("version"),
        F.col("last_processed_time").alias("valid_from"),
        following["last_processed_time"].alias("valid_to"),
        following.isNull().alias("is_current"),
        *CONTENT_COLUMNS,
    )


# A star kept up to date by deliveries.  Each applied delivery writes a new
# version folder ``v<n>`` holding the merged postings and the fact; the two
# dimensions only ever grow, by appending rows for new keys, so existing ids
# never change.  A version counts once both of its tables are committed.

def _version_path(store: str, n: int) -> str:
    return f"{store.rstrip('/')}/v{n:06d}"


def current_version(spark: SparkSession, store: str) -> int | None:
    """Number of the newest committed version of a star store, if any."""
    versions = sorted(
        int(name[1:])
        for name in fs.list_names(spark, store)
        if name.startswith("v") and name[1:].isdigit()
    )
    for n in reversed(versions):
        base = _version_path(store, n)
        if fs.is_committed(spark, f"{base}/postings") and fs.is_committed(spark, f"{base}/jobs_fact_table"):
            return n
    return None


def read_current(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table of the store's current version, or a dimension."""
    if table in ("location_dim", "date_dim"):
        return spark.read.parquet(f"{store.rstrip('/')}/{table}")
    n = current_version(spark, store)
    if n is None:
        raise FileNotFoundError(f"no committed version in {store}")
    return spark.read.parquet(f"{_version_path(store, n)}/{table}")


def _append_new_keys(spark: SparkSession, store: str, table: str, rows: DataFrame, keys: list[str]) -> None:
    path = f"{store.rstrip('/')}/{table}"
    if fs.is_committed(spark, path):
        existing = spark.read.parquet(path)
        new = rows.join(existing.select(*keys), [existing[k].eqNullSafe(rows[k]) for k in keys], "left_anti")
        write_table(new, path, mode="append")
    else:
        write_table(rows, path)


def create_star_store(postings: DataFrame, store: str) -> None:
    """Start a store from a postings delivery, one current row per link."""
    current = latest_postings(postings).withColumn("source", F.lit(BASE))
    _write_version(postings.sparkSession, store, 0, current)


def _write_version(spark: SparkSession, store: str, n: int, merged: DataFrame) -> None:
    base = _version_path(store, n)
    write_table(merged, f"{base}/postings")
    merged = spark.read.parquet(f"{base}/postings")
    jobs = stage_postings(merged.select(*POSTING_COLUMNS))
    _append_new_keys(spark, store, "location_dim", location_dim(jobs), ["default_job_location", "city", "country"])
    _append_new_keys(spark, store, "date_dim", date_dim(jobs), ["first_seen"])
    write_table(jobs_fact(jobs), f"{base}/jobs_fact_table")


def apply_delivery(spark: SparkSession, store: str, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into the store and return the fact after the update.

    Only links whose current row changes get new fact rows; the other fact
    rows are carried over unchanged, and only location and date keys not
    yet in the dimensions are appended.  Applying the same delivery again
    leaves every table's content unchanged.
    """
    n = current_version(spark, store)
    if n is None:
        raise FileNotFoundError(f"no committed version in {store}")
    old_base = _version_path(store, n)
    current = spark.read.parquet(f"{old_base}/postings")
    new_base = _version_path(store, n + 1)
    write_table(upsert_postings(current, delivery), f"{new_base}/postings")
    changed = spark.read.parquet(f"{new_base}/postings").filter(F.col("source") == UPDATE)
    changed_jobs = stage_postings(changed.select(*POSTING_COLUMNS))
    _append_new_keys(spark, store, "location_dim", location_dim(changed_jobs), ["default_job_location", "city", "country"])
    _append_new_keys(spark, store, "date_dim", date_dim(changed_jobs), ["first_seen"])
    old_fact = spark.read.parquet(f"{old_base}/jobs_fact_table")
    kept = old_fact.join(changed.select("job_link"), "job_link", "left_anti")
    fact = kept.unionByName(jobs_fact(changed_jobs)).select(*FACT_COLUMNS)
    write_table(fact, f"{new_base}/jobs_fact_table")
    return spark.read.parquet(f"{new_base}/jobs_fact_table")


def merge_delivery(current: DataFrame, delivery: DataFrame, store: VersionedTables) -> DataFrame:
    """Put the merged postings in place of the store's ``postings`` table and
    read them back.

    ``current`` may be that table itself: the merge is written as a new version,
    and readers keep the old one until the new one is complete.  The merge is
    deterministic, so a stopped one rerun gives the same table."""
    store.publish(max(store.versions(), default=0) + 1, {"postings": upsert_postings(current, delivery)})
    return store.read("postings")
