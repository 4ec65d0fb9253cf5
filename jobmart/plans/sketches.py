"""Bounded-memory estimates: distinct counts and quantiles from sketches.

``approx_count_distinct`` keeps one HyperLogLog++ sketch per group and
``percentile_approx`` one quantile summary per group; both are partial
aggregates merged across tasks, so memory per group is fixed whatever the
group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.parsing import parse_date10
from jobmart.functions.skills import normalized_skill_set
from jobmart.functions.text import non_blank
from jobmart.operators.ranking import top_k
from jobmart.plans.common import has_link, posting_countries, posting_skills

# Relative standard deviation of the distinct-count sketches: about 1%, so
# estimates stay within 5% with high probability.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error about 1/10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_skills_by_country(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Estimated number of distinct skills asked for by each country's postings.

    Raw skill rows are matched to countries without de-duplicating pairs
    first: the sketch ignores repeats, so one shuffle join suffices.
    """
    tokens = skills.select("job_link", F.explode(normalized_skill_set("job_skills")).alias("skill"))
    joined = tokens.join(posting_countries(postings), "job_link")
    return joined.groupBy("country").agg(
        F.approx_count_distinct("skill", DISTINCT_RSD).cast("double").alias("distinct_skills")
    )


def approx_postings_by_company(postings: DataFrame) -> DataFrame:
    """Estimated distinct postings of every employer, in one pass."""
    rows = postings.select(
        non_blank("company").alias("company"), F.when(has_link(), F.col("job_link")).alias("link")
    ).filter(F.col("company").isNotNull())
    return rows.groupBy("company").agg(
        F.approx_count_distinct("link", DISTINCT_RSD).cast("double").alias("postings")
    )


def approx_top_skills(postings: DataFrame, skills: DataFrame, k: int = 20) -> DataFrame:
    """The k most demanded skills with their posting counts.

    Counts come from a partial (map-side) aggregation over the distinct
    (posting, skill) pairs, which spills rather than grows without bound,
    so they are exact and well within any stated error.
    """
    counts = posting_skills(postings, skills).groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, [F.col("n").desc(), F.col("skill").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "skill", F.col("n").cast("double").alias("postings"))


def approx_lag_quantiles(postings: DataFrame) -> DataFrame:
    """Per country: exact row count and estimated median and 90th percentile
    of days from first seen to last processed."""
    lags = postings.select(
        non_blank("search_country").alias("country"),
        F.datediff(parse_date10("last_processed_time"), parse_date10("first_seen")).alias("lag"),
    ).filter(F.col("country").isNotNull() & F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9], QUANTILE_ACCURACY)
    return lags.groupBy("country").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "country",
        "rows",
        F.col("_q")[0].cast("int").alias("p50_lag"),
        F.col("_q")[1].cast("int").alias("p90_lag"),
    )
