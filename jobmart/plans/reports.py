"""Reports over the postings delivery: employers, titles, places, dates,
scraper state and data quality.

Distinct-posting counts use ``count_distinct``, which Spark plans as two
aggregations (first by group and link, then by group), both combined
map-side, so an employer or country holding a large share of the rows is
pre-aggregated before it is shuffled.  Percentiles are read off per-group
histograms instead of sorting a group's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.parsing import flag_state, parse_date10
from jobmart.functions.text import collapse_ws, is_blank, non_blank, normalize_text
from jobmart.operators.percentiles import histogram_percentiles
from jobmart.operators.ranking import top_k, top_k_per_group
from jobmart.plans.common import has_link, posting_links, posting_skills, posting_trimmed
from jobmart.schemas import FLAG_COLUMNS, POSTING_COLUMNS


def link_or_null() -> Column:
    """The job link when non-empty, else null, so ``count_distinct`` skips it."""
    return F.when(has_link(), F.col("job_link"))


def top_companies(postings: DataFrame, k: int = 20, country: str | None = None) -> DataFrame:
    """Employers ranked by distinct postings, optionally among postings
    having a row in one search country."""
    pairs = posting_trimmed(postings, "company")
    if country is not None:
        in_country = (
            postings.filter(has_link() & (non_blank("search_country") == F.lit(country.strip())))
            .select("job_link")
            .distinct()
        )
        pairs = pairs.join(in_country, "job_link", "left_semi")
    counts = pairs.groupBy("company").agg(F.count(F.lit(1)).alias("postings"))
    ranked = top_k(counts, [F.col("postings").desc(), F.col("company").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "company", "postings")


def top_titles_by_country(postings: DataFrame, k: int = 10) -> DataFrame:
    """The k most common normalized job titles per search country."""
    title = F.when(normalize_text("job_title") != "", normalize_text("job_title"))
    pairs = (
        postings.filter(has_link())
        .select("job_link", non_blank("search_country").alias("country"), title.alias("title"))
        .filter(F.col("country").isNotNull() & F.col("title").isNotNull())
        .distinct()
    )
    counts = pairs.groupBy("country", "title").agg(F.count(F.lit(1)).alias("postings"))
    ranked = top_k_per_group(counts, ["country"], [F.col("postings").desc(), F.col("title").asc()], k)
    return ranked.select("country", F.col("rank").cast("int"), "title", "postings")


def company_footprint(postings: DataFrame) -> DataFrame:
    """Per employer: postings, countries and cities searched, first and last day."""
    country = non_blank("search_country")
    city = non_blank("search_city")
    day = parse_date10("first_seen")
    rows = postings.select(
        non_blank("company").alias("company"),
        link_or_null().alias("link"),
        country.alias("country"),
        F.when(country.isNotNull() & city.isNotNull(), F.struct(country, city)).alias("place"),
        day.alias("day"),
    ).filter(F.col("company").isNotNull())
    return rows.groupBy("company").agg(
        F.count_distinct("link").alias("postings"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("place").alias("cities"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def calendar_columns(d: Column) -> list[Column]:
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "MMMM").alias("month_name"),
    ]


def postings_by_date(postings: DataFrame) -> DataFrame:
    """Distinct postings per parsed first-seen day with calendar attributes."""
    pairs = (
        postings.filter(has_link())
        .select("job_link", parse_date10("first_seen").alias("first_seen"))
        .filter(F.col("first_seen").isNotNull())
        .distinct()
    )
    counts = pairs.groupBy("first_seen").agg(F.count(F.lit(1)).alias("postings"))
    return counts.select("first_seen", "postings", *calendar_columns(F.col("first_seen")))


def postings_by_city(postings: DataFrame) -> DataFrame:
    """Postings and employers per searched (country, city), with the employer
    holding most of the pair's postings."""
    rows = postings.select(
        non_blank("search_country").alias("country"),
        non_blank("search_city").alias("city"),
        non_blank("company").alias("company"),
        link_or_null().alias("link"),
    ).filter(F.col("country").isNotNull() & F.col("city").isNotNull())
    totals = rows.groupBy("country", "city").agg(
        F.count_distinct("link").alias("postings"),
        F.count_distinct("company").alias("companies"),
    )
    per_company = (
        rows.filter(F.col("company").isNotNull())
        .groupBy("country", "city", "company")
        .agg(F.count_distinct("link").alias("n"))
    )
    best = top_k_per_group(
        per_company, ["country", "city"], [F.col("n").desc(), F.col("company").asc()], 1
    ).select("country", "city", F.col("company").alias("top_company"))
    return totals.join(best, ["country", "city"], "left").select(
        "country", "city", "postings", "companies", "top_company"
    )


def _pair_share(
    postings: DataFrame, outer: str, inner: str, outer_name: str, inner_name: str, total_name: str
) -> DataFrame:
    pairs = (
        postings.filter(has_link())
        .select("job_link", non_blank(outer).alias(outer_name), non_blank(inner).alias(inner_name))
        .filter(F.col(outer_name).isNotNull() & F.col(inner_name).isNotNull())
        .distinct()
    )
    counts = pairs.groupBy(outer_name, inner_name).agg(F.count(F.lit(1)).alias("postings"))
    totals = pairs.groupBy(outer_name).agg(F.count_distinct("job_link").alias(total_name))
    return counts.join(totals, outer_name).select(
        outer_name,
        inner_name,
        "postings",
        total_name,
        (F.col("postings") / F.col(total_name)).alias("share"),
    )


def work_type_share_by_country(postings: DataFrame) -> DataFrame:
    """Split of on-site, hybrid and remote postings within each country."""
    return _pair_share(postings, "search_country", "job_type", "country", "job_type", "typed_postings")


def level_mix_by_position(postings: DataFrame) -> DataFrame:
    """Split of postings between job levels for each searched position."""
    return _pair_share(
        postings, "search_position", "job_level", "search_position", "job_level", "leveled_postings"
    )


def scrape_status_report(postings: DataFrame) -> DataFrame:
    """Rows and postings per (status flag, state), states read leniently."""
    states = F.explode(
        F.array(*[F.struct(F.lit(c).alias("flag"), flag_state(c).alias("state")) for c in FLAG_COLUMNS])
    )
    rows = postings.select(link_or_null().alias("link"), states.alias("s")).select("link", "s.flag", "s.state")
    return rows.groupBy("flag", "state").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("link").alias("postings")
    )


def _lags(postings: DataFrame) -> DataFrame:
    first = parse_date10("first_seen")
    processed = parse_date10("last_processed_time")
    return postings.select(
        non_blank("search_country").alias("country"),
        F.datediff(processed, first).alias("lag"),
    ).filter(F.col("country").isNotNull() & F.col("lag").isNotNull())


def processing_lag(postings: DataFrame) -> DataFrame:
    """Days from first seen to last processed, per country: count, range,
    mean and exact 50th/90th percentiles."""
    lags = _lags(postings)
    stats = lags.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("mean_lag"),
    )
    pct = histogram_percentiles(lags, ["country"], "lag", {"p50_lag": 0.5, "p90_lag": 0.9})
    return stats.join(pct, "country").select(
        "country",
        "rows",
        F.col("min_lag").cast("int"),
        F.col("max_lag").cast("int"),
        F.col("mean_lag").cast("double"),
        F.col("p50_lag").cast("int"),
        F.col("p90_lag").cast("int"),
    )


def search_coverage(postings: DataFrame) -> DataFrame:
    """What each scraper search (country, city, position) returned."""
    rows = postings.select(
        non_blank("search_country").alias("search_country"),
        non_blank("search_city").alias("search_city"),
        non_blank("search_position").alias("search_position"),
        link_or_null().alias("link"),
        non_blank("company").alias("company"),
    )
    return rows.groupBy("search_country", "search_city", "search_position").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("link").alias("postings"),
        F.count_distinct("company").alias("companies"),
    )


def title_search_mismatch(postings: DataFrame) -> DataFrame:
    """Per searched position, postings none of whose rows have a title
    containing the search term (both lower-cased, white space collapsed)."""
    title = F.lower(collapse_ws("job_title"))
    term = F.lower(collapse_ws("search_position"))
    rows = postings.filter(has_link()).select(
        "job_link",
        non_blank("search_position").alias("search_position"),
        F.coalesce(title.contains(term), F.lit(False)).alias("match"),
    ).filter(F.col("search_position").isNotNull())
    per_posting = rows.groupBy("search_position", "job_link").agg(F.max("match").alias("any_match"))
    return (
        per_posting.groupBy("search_position")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count(F.when(~F.col("any_match"), F.lit(1))).alias("mismatched"),
        )
        .withColumn("share", F.col("mismatched") / F.col("postings"))
    )


def orphan_skills(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Skills rows whose link never appears in the postings delivery."""
    known = postings.select("job_link").filter(F.col("job_link").isNotNull()).distinct()
    return (
        skills.join(known, "job_link", "left_anti")
        .groupBy("job_link")
        .agg(F.count(F.lit(1)).alias("skills_rows"))
    )


def postings_without_skills(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Postings with no usable skill, with the reason: no skills row, only
    null or blank texts, or only empty tokens."""
    links = posting_links(postings)
    skilled = posting_skills(postings, skills).select("job_link").distinct()
    text_state = skills.groupBy("job_link").agg(
        F.max(~is_blank("job_skills")).alias("has_text")
    )
    missing = links.join(skilled, "job_link", "left_anti").join(text_state, "job_link", "left")
    reason = (
        F.when(F.col("has_text").isNull(), F.lit("no_row"))
        .when(~F.col("has_text"), F.lit("null_text"))
        .otherwise(F.lit("empty_tokens"))
    )
    return missing.select("job_link", reason.alias("reason"))


def duplicate_links_report(postings: DataFrame) -> DataFrame:
    """Links delivered more than once: rows, distinct full rows and versions."""
    full_row = F.struct(*[F.col(c) for c in POSTING_COLUMNS])
    lpt = F.col("last_processed_time")
    return (
        postings.filter(has_link())
        .groupBy("job_link")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(full_row).alias("distinct_rows"),
            (
                F.count_distinct(lpt) + F.max(F.when(lpt.isNull(), 1).otherwise(0))
            ).alias("versions"),
        )
        .filter(F.col("rows") >= 2)
        .select("job_link", "rows", "distinct_rows", F.col("versions").cast("long"))
    )


def reposted_jobs(postings: DataFrame) -> DataFrame:
    """Same employer, title and location (normalized) under several links."""
    rows = postings.filter(has_link()).select(
        "job_link",
        normalize_text("company").alias("company"),
        normalize_text("job_title").alias("title"),
        normalize_text("job_location").alias("location"),
        parse_date10("first_seen").alias("day"),
    ).filter((F.col("company") != "") & (F.col("title") != "") & (F.col("location") != ""))
    return (
        rows.groupBy("company", "title", "location")
        .agg(
            F.count_distinct("job_link").alias("links"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter(F.col("links") >= 2)
    )

