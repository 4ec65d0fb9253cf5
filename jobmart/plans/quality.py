"""Row validation with quarantine.

Every input row gets the sorted list of rule codes it breaks; clean rows
(no code) and failing rows go to separate tables, so a bad delivery never
blocks staging and every rejected row stays inspectable with its reasons.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.parsing import is_valid_flag, parse_date10
from jobmart.functions.text import is_blank
from jobmart.schemas import FLAG_COLUMNS, POSTING_COLUMNS
from jobmart.sources.sinks import write_table

# Identical rows are regenerated from their count in chunks of this many, so
# a single row repeated millions of times is spread over many tasks.
REPEAT_CHUNK = 100_000


def _codes(rules: dict[str, Column]) -> Column:
    flagged = F.array(*[F.when(cond, F.lit(code)) for code, cond in sorted(rules.items())])
    return F.array_sort(F.filter(flagged, lambda c: c.isNotNull()))


def posting_problems() -> Column:
    """Rule codes a raw postings row breaks, sorted."""
    return _codes(
        {
            "missing_link": is_blank("job_link"),
            "bad_first_seen": parse_date10("first_seen").isNull(),
            "bad_processed_time": parse_date10("last_processed_time").isNull(),
            "bad_flag": ~_all_flags_valid(),
            "missing_search_country": is_blank("search_country"),
        }
    )


def _all_flags_valid() -> Column:
    cond = F.lit(True)
    for c in FLAG_COLUMNS:
        cond = cond & is_valid_flag(c)
    return cond


def validate_postings(postings: DataFrame) -> DataFrame:
    """Every raw postings row, unchanged, with its ``problems``."""
    return postings.select(*POSTING_COLUMNS, posting_problems().alias("problems"))


def _regenerate_repeats(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Expand (keys, n) back into n rows, the first with ``repeat`` false.

    Identical rows cannot be told apart, so counting them and generating
    them again is exact.  Large counts are cut into chunks first and
    repartitioned, so one heavily repeated row is generated by many tasks.
    """
    chunks = counted.select(
        *keys,
        "n",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / REPEAT_CHUNK).cast("long"))).alias("chunk"),
    ).repartition(*[F.col(k) for k in keys], F.col("chunk"))
    first = F.col("chunk") * REPEAT_CHUNK + 1
    last = F.least(F.col("n"), (F.col("chunk") + 1) * REPEAT_CHUNK)
    return chunks.select(
        *keys, F.explode(F.sequence(first, last)).alias("idx")
    ).select(*keys, (F.col("idx") > 1).alias("repeat"))


def validate_skills(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Every raw skills row with its ``problems``: missing text, an empty
    token, a link no postings row has, or a repeat of an earlier identical
    row (n-1 of n identical rows carry it)."""
    known = postings.select("job_link").filter(F.col("job_link").isNotNull()).distinct()
    counted = skills.groupBy("job_link", "job_skills").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.join(
        known.withColumn("_known", F.lit(True)), "job_link", "left"
    )
    rows = _regenerate_repeats(
        counted.withColumn("_known", F.coalesce("_known", F.lit(False))),
        ["job_link", "job_skills", "_known"],
    )
    tokens = F.split(F.col("job_skills"), ",", -1)
    problems = _codes(
        {
            "missing_skills": is_blank("job_skills"),
            "empty_token": F.coalesce(F.exists(tokens, lambda t: is_blank(t)), F.lit(False)),
            "unknown_link": ~F.col("_known"),
            "repeated_row": F.col("repeat"),
        }
    )
    return rows.select("job_link", "job_skills", problems.alias("problems"))


def split_clean(validated: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean rows and failing rows (with problems) to their tables,
    replacing previous versions, and return both as written."""
    spark = validated.sparkSession
    clean = F.size("problems") == 0
    write_table(validated.filter(clean).drop("problems"), clean_path)
    write_table(validated.filter(~clean), quarantine_path)
    back_clean = spark.read.parquet(clean_path).withColumn(
        "problems", F.array().cast("array<string>")
    )
    return back_clean.unionByName(spark.read.parquet(quarantine_path))


def delivery_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per delivery and raw postings column: rows, nulls, blanks,
    different values, longest value and most frequent value.

    Values are counted first, combined before the shuffle, so neither a column
    with one value nor one with a different value on every row gathers the
    delivery in one task.
    """
    parts = []
    for name, df in tables.items():
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in POSTING_COLUMNS]))
        counts = df.select(cells.alias("x")).groupBy("x.column_name", "x.value").agg(F.count(F.lit(1)).alias("n"))
        profile = counts.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
            F.sum(F.when(F.col("value").isNotNull() & is_blank("value"), F.col("n"))).alias("blanks"),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
            F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value"))).alias("top"),
        )
        columns = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, POSTING_COLUMNS))).alias("column_name"))
        number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
        parts.append(
            columns.join(profile, "column_name", "left").select(
                F.lit(name).alias("delivery"),
                "column_name",
                *[number(F.col(c)).alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")],
                "max_length",
                F.col("top.value").alias("top_value"),
                number(-F.col("top.n")).alias("top_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
