"""The star schema: a postings fact keyed to location and date dimensions,
plus the skills dimension.

Dimension ids are computed from the natural key (see
``jobmart.functions.keys``), so the fact gets its ids from the same
expression instead of joining back to the dimensions: building the star
costs one pass over the staged jobs for the fact and one partial-aggregated
``distinct`` per dimension, with no fact-sized join.  The fact's ids equal
what an equality lookup would give: null when any part of the natural key
is null, because equality never matches null.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.functions.keys import date_id, natural_key_id
from jobmart.functions.skills import split_skills
from jobmart.schemas import FACT_COLUMNS, LOCATION_KEY
from jobmart.sources.sinks import Destination, publish_table, read_published
from jobmart.sources.versions import VersionedTables

STAR_TABLES = ("jobs_fact_table", "skills_dim", "location_dim", "date_dim")


def location_id(*key_cols: str) -> F.Column:
    return natural_key_id(*(key_cols or LOCATION_KEY))


def distinct_locations(jobs: DataFrame) -> DataFrame:
    """Distinct (default_job_location, city, country); nulls group together."""
    return jobs.select(*LOCATION_KEY).distinct()


def distinct_dates(jobs: DataFrame) -> DataFrame:
    """Distinct first-seen dates, null included."""
    return jobs.select("first_seen").distinct()


def location_dim(jobs: DataFrame) -> DataFrame:
    """One keyed row per distinct (default_job_location, city, country);
    null equals null here, so triples holding nulls form their own rows."""
    return distinct_locations(jobs).withColumn("location_id", location_id())


def date_dim(jobs: DataFrame) -> DataFrame:
    """One row per distinct first-seen date (null included) with its parts.

    ``day_of_week`` runs from 1 for Sunday to 7 for Saturday and
    ``month_name`` is the full English name; the null date has null parts.
    """
    d = F.col("first_seen")
    return (
        distinct_dates(jobs)
        .select(
            "first_seen",
            date_id(d).alias("date_id"),
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            F.dayofweek(d).alias("day_of_week"),
            F.date_format(d, "MMMM").alias("month_name"),
        )
    )


def skills_dim(staged_skills: DataFrame) -> DataFrame:
    """Each staged skills row with its text split at every comma, tokens kept
    exactly as written; null text gives a null array."""
    return staged_skills.select("job_link", split_skills("skills_list").alias("skills_list"))


def explode_skills(skills_dim_df: DataFrame) -> DataFrame:
    """One row per raw token of every skills row, token unchanged."""
    return skills_dim_df.select("job_link", F.explode("skills_list").alias("skills_list"))


def fact_ids(jobs: DataFrame) -> DataFrame:
    """Staged jobs with ``location_id`` and ``date_id`` attached."""
    key_known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in LOCATION_KEY])
    return jobs.withColumns(
        {
            "location_id": F.when(key_known, location_id()),
            "date_id": F.when(F.col("first_seen").isNotNull(), date_id("first_seen")),
        }
    )


def jobs_fact(jobs: DataFrame) -> DataFrame:
    """The fact: one row per staged jobs row with its two dimension keys."""
    return fact_ids(jobs).select(*FACT_COLUMNS)


def lookup_location_key(jobs: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach ``location_id`` by a left equi-join on the three location
    columns, for dimensions whose ids do not come from ``location_id``."""
    return jobs.join(locations, list(LOCATION_KEY), "left")


def lookup_date_key(jobs: DataFrame, dates: DataFrame) -> DataFrame:
    """Attach ``date_id`` by a left equi-join on ``first_seen``, keeping the
    left side's columns in their order (null dates never match)."""
    d = dates.select(F.col("first_seen").alias("_d_first_seen"), "date_id")
    joined = jobs.join(d, jobs["first_seen"] == d["_d_first_seen"], "left")
    return joined.select(*jobs.columns, "date_id")


def lookup_keys(jobs: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Staged jobs with both dimension keys attached by lookup joins."""
    return lookup_date_key(lookup_location_key(jobs, locations), dates)


@dataclass(frozen=True)
class Star:
    fact: DataFrame
    skills: DataFrame
    locations: DataFrame
    dates: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(zip(STAR_TABLES, (self.fact, self.skills, self.locations, self.dates)))


def build_star(jobs: DataFrame, staged_skills: DataFrame) -> Star:
    """The four star tables from the staged jobs and skills."""
    return Star(jobs_fact(jobs), skills_dim(staged_skills), location_dim(jobs), date_dim(jobs))


def check_unique_ids(star: Star) -> None:
    """Fail before publishing if two dimension rows share an id (a hash
    collision would silently merge locations)."""
    for name, df, key in (
        ("location_dim", star.locations, "location_id"),
        ("date_dim", star.dates, "date_id"),
    ):
        dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).count()
        if dup:
            raise ValueError(f"{name} has duplicate {key} values")


def publish_star(
    star: Star,
    target: str | Destination,
    fmt: str = "parquet",
    catalog: bool = False,
) -> None:
    """Replace the fact, skills, location and date tables, in that order."""
    for name, df in star.tables().items():
        publish_table(df, target, name, fmt=fmt, catalog=catalog)


def published_star(spark: SparkSession, target: str | Destination) -> Star:
    """The star as read back from where it was published."""
    return Star(*(read_published(spark, target, name) for name in STAR_TABLES))


def publish_star_version(store: VersionedTables, version: int, star: Star) -> None:
    """Publish the four tables together as a version that dashboards switch to
    once it is complete."""
    check_unique_ids(star)
    store.publish(version, star.tables())


def star_version(store: VersionedTables, version: int) -> Star:
    """The four tables of one published version."""
    return Star(*(store.read(name, version) for name in STAR_TABLES))


def published_versions(store: VersionedTables) -> DataFrame:
    """Every complete version's fact rows with their location, day and number of
    skills rows, and whether readers get that version at the moment."""
    current = store.current()

    def rows(version: int) -> DataFrame:
        star = star_version(store, version)
        locations = star.locations.select("location_id", *LOCATION_KEY)
        n_skills = star.skills.groupBy("job_link").agg(F.count(F.lit(1)).alias("skills_rows"))
        return (
            star.fact.join(locations, "location_id", "left")
            .join(star.dates.select("date_id", "first_seen"), "date_id", "left")
            .join(n_skills, "job_link", "left")
            .select(
                F.lit(version).alias("version"),
                F.lit(version == current).alias("is_current"),
                *("job_link", "job_title", "company", "search_title", *LOCATION_KEY, "first_seen"),
                F.coalesce("skills_rows", F.lit(0).cast("long")).alias("skills_rows"),
            )
        )

    return reduce(DataFrame.unionByName, map(rows, store.versions()))


def table_counts(spark: SparkSession, named: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for each named table, one lazy union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows")
        )
        for name, df in named.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def published_counts(
    spark: SparkSession, target: str | Destination, fmt: str = "parquet", catalog: bool = False
) -> DataFrame:
    """Row counts of the four star tables read back from the target."""
    return table_counts(
        spark,
        {name: read_published(spark, target, name, fmt, catalog) for name in STAR_TABLES},
    )


def postings_view(star: Star) -> DataFrame:
    """The fact joined back to its dimensions: one row per (fact row, skills
    row of its link), or one row with a null skills list when it has none."""
    loc = star.locations.select("location_id", *LOCATION_KEY)
    dates = star.dates.select("date_id", "first_seen", "year", "month", "day_of_week", "month_name")
    return (
        star.fact.join(loc, "location_id", "left")
        .join(dates, "date_id", "left")
        .join(star.skills, "job_link", "left")
        .select(
            "job_link",
            "job_title",
            "company",
            "search_title",
            *LOCATION_KEY,
            "first_seen",
            "year",
            "month",
            "day_of_week",
            "month_name",
            "skills_list",
        )
    )


def integrity_checks(star: Star) -> DataFrame:
    """Violation counts of a built star, one row per check."""
    fact, loc, dates = star.fact, star.locations, star.dates
    checks = {
        "null_location_id": fact.filter(F.col("location_id").isNull()),
        "null_date_id": fact.filter(F.col("date_id").isNull()),
        "unused_location": loc.join(
            fact.select("location_id").filter(F.col("location_id").isNotNull()).distinct(),
            "location_id",
            "left_anti",
        ),
        "orphan_skills": star.skills.join(fact.select("job_link").distinct(), "job_link", "left_anti"),
    }
    counted = table_counts(fact.sparkSession, checks).withColumnRenamed("table_name", "check_name")

    # Rows are counted per id before they are matched, so a popular location is one row.
    def per_id(df: DataFrame, key: str) -> DataFrame:
        return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))

    def repeats(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg((F.count(F.lit(1)) - 1).alias("n"))

    summed = {
        "dangling_location_id": per_id(fact, "location_id").join(loc.select("location_id"), "location_id", "left_anti"),
        "dangling_date_id": per_id(fact, "date_id").join(dates.select("date_id"), "date_id", "left_anti"),
        "duplicate_location_id": repeats(loc, "location_id"),
        "duplicate_date_id": repeats(dates, "date_id"),
    }
    sums = [
        df.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows")).select(F.lit(name).alias("check_name"), "rows")
        for name, df in summed.items()
    ]
    return reduce(DataFrame.unionByName, [counted, *sums]).withColumnRenamed("rows", "violations")
