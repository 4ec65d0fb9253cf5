"""How many employers ask for either or both of two skills, from stored sketches.

Each delivery adds one theta sketch of its employers per country, month and
skill.  Sketches of a fixed size can be united and intersected, so totals up to
any month are read from them, and no earlier posting is read again.  An
employer counted twice changes nothing: late rows of an old month, and a
delivery taken in again, need no care.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobmart.functions.parsing import parse_date10
from jobmart.functions.skills import normalize_skill
from jobmart.functions.text import non_blank
from jobmart.plans.common import has_link, posting_skills
from jobmart.sources.sinks import write_table

# Base-2 logarithm of the entries in a sketch: a relative error of about 1% of
# the employers asking for either skill, in at most 64 KB.
SKETCH_ENTRIES = 13
SKILLS = ("communication", "customer service", "excel", "python", "sql")


def add_delivery(postings: DataFrame, skills: DataFrame, store: str, delivery: str, wanted: Sequence[str] = SKILLS) -> None:
    """Store the sketches of a delivery's employers under its name.

    Taking in a delivery of the same name again replaces its sketches."""
    asked = (
        postings.filter(has_link())
        .select(
            "job_link",
            non_blank("company").alias("company"),
            non_blank("search_country").alias("country"),
            F.date_format(parse_date10("first_seen"), "yyyy-MM").alias("month"),
        )
        .dropna()
        .distinct()
    )
    pairs = posting_skills(postings, skills).filter(F.col("skill").isin([normalize_skill(F.lit(s)) for s in wanted]))
    sketches = (
        asked.join(pairs, "job_link")
        .groupBy("country", "month", "skill")
        .agg(F.theta_sketch_agg("company", SKETCH_ENTRIES).alias("employers"))
    )
    write_table(sketches, f"{store.rstrip('/')}/delivery={delivery}")


def employer_overlap(spark: SparkSession, store: str, wanted: Sequence[str] = SKILLS) -> DataFrame:
    """Employers asking for either and for both of two skills, per country and
    month, counted from the country's first month on.

    A month in which any of the ``wanted`` skills is asked for has a row for each
    pair of them.  Deliveries must have been stored with these skills.
    """
    names = F.array_distinct(F.array(*[normalize_skill(F.lit(s)) for s in wanted]))
    monthly = (
        spark.read.parquet(store)
        .filter(F.array_contains(names, F.col("skill")))
        .groupBy("country", "month", "skill")
        .agg(F.theta_union_agg("employers", SKETCH_ENTRIES).alias("employers"))
    )
    every_skill = monthly.select("country", "month").distinct().withColumn("skill", F.explode(names))
    so_far = Window.partitionBy("country", "skill").orderBy("month")
    totals = every_skill.join(monthly, ["country", "month", "skill"], "left").withColumn(
        "employers", F.theta_union_agg("employers", SKETCH_ENTRIES).over(so_far)
    )
    a = totals.withColumnsRenamed({"skill": "skill_a", "employers": "a"})
    b = totals.withColumnsRenamed({"skill": "skill_b", "employers": "b"})
    return (
        a.join(b, ["country", "month"])
        .filter("skill_a < skill_b")
        .select(
            "country",
            "month",
            "skill_a",
            "skill_b",
            F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_ENTRIES)).cast("double").alias("employers_either"),
            F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("employers_both"),
        )
    )
