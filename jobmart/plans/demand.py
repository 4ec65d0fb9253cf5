"""Skill-demand analytics: which skills postings ask for, where and when.

Every count is a number of distinct postings.  The plans join distinct
(job_link, attribute) pairs to distinct (job_link, skill) pairs on
``job_link`` and count rows per group; because both sides are already
distinct, a plain ``count`` is a distinct-postings count and aggregates
partially before its shuffle.  A country or employer holding a large share
of the postings only lengthens a map-side hash table, never one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.parsing import parse_date10
from jobmart.functions.skills import normalize_skill
from jobmart.functions.text import non_blank
from jobmart.operators.joins import materialize
from jobmart.sources.sinks import write_table
from jobmart.operators.ranking import top_k, top_k_per_group
from jobmart.plans.common import (
    dealt_by_link,
    has_link,
    posting_countries,
    posting_dates,
    posting_links,
    posting_skills,
    posting_trimmed,
    skill_pairs,
)

# What the dashboard's reports read of a posting.
DASHBOARD_COLUMNS = (
    "job_link", "company", "first_seen", "search_city", "search_country", "search_position", "job_level", "job_type",
)


def by_demand() -> list[Column]:
    """Ranking order of skills: most postings first, then skill by code point."""
    return [F.col("postings").desc(), F.col("skill").asc()]


def _count(df: DataFrame, keys: Sequence[str], name: str = "postings") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def demand_by(pairs: DataFrame, group_cols: Sequence[str], skills: DataFrame) -> DataFrame:
    """Distinct postings per (group, skill) from distinct (job_link, group) pairs."""
    return _count(pairs.join(skills, "job_link"), [*group_cols, "skill"])


def top_skills(postings: DataFrame, skills: DataFrame, k: int = 10) -> DataFrame:
    """The k skills held by most postings, ranked 1..k (ties by skill)."""
    counts = _count(posting_skills(postings, skills), ["skill"])
    return top_k(counts, by_demand(), k).select(
        F.col("rank").cast("int"), "skill", "postings"
    )


def skills_for_title(
    postings: DataFrame, skills: DataFrame, term: str = "engineer", k: int = 10
) -> DataFrame:
    """Top k skills among postings with a title containing ``term``, any case."""
    matching = (
        postings.filter(has_link())
        .filter(F.lower("job_title").contains(F.lower(F.lit(term))))
        .select("job_link")
        .distinct()
    )
    counts = _count(posting_skills(postings, skills).join(matching, "job_link", "left_semi"), ["skill"])
    return top_k(counts, by_demand(), k).select(F.col("rank").cast("int"), "skill", "postings")


def _ranked_by_group(counts: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    ranked = top_k_per_group(counts, group_cols, by_demand(), k)
    return ranked.select(*group_cols, F.col("rank").cast("int"), "skill", "postings")


def top_skills_by_country(
    postings: DataFrame,
    skills: DataFrame,
    countries: Sequence[str] | None = None,
    k: int = 10,
) -> DataFrame:
    """Top k skills per search country, optionally for chosen countries only."""
    pairs = posting_countries(postings)
    if countries is not None:
        pairs = pairs.filter(F.col("country").isin([c.strip() for c in countries]))
    counts = demand_by(pairs, ["country"], posting_skills(postings, skills))
    return _ranked_by_group(counts, ["country"], k)


def top_skills_by_column(
    postings: DataFrame, skills: DataFrame, column: str, k: int = 10
) -> DataFrame:
    """Top k skills per trimmed non-blank value of one postings column."""
    pairs = posting_trimmed(postings, column)
    counts = demand_by(pairs, [column], posting_skills(postings, skills))
    return _ranked_by_group(counts, [column], k)


def top_skills_by_city(postings: DataFrame, skills: DataFrame, k: int = 5) -> DataFrame:
    """Top k skills per searched (country, city)."""
    pairs = (
        postings.filter(has_link())
        .select(
            "job_link",
            non_blank("search_country").alias("country"),
            non_blank("search_city").alias("city"),
        )
        .filter(F.col("country").isNotNull() & F.col("city").isNotNull())
        .distinct()
    )
    counts = demand_by(pairs, ["country", "city"], posting_skills(postings, skills))
    return _ranked_by_group(counts, ["country", "city"], k)


def company_postings(postings: DataFrame) -> DataFrame:
    """Distinct (job_link, company) with company trimmed, case kept."""
    return posting_trimmed(postings, "company")


def company_view(
    postings: DataFrame,
    skills: DataFrame,
    companies: Sequence[str] | None = None,
    k: int = 10,
) -> DataFrame:
    """Total postings and top k skills of chosen employers.

    Without a list, the 10 employers with most postings are chosen.  An
    employer with postings but no skills keeps one row with null skill.
    """
    by_company = company_postings(postings)
    totals = _count(by_company, ["company"], "total_postings")
    if companies is None:
        chosen = top_k(
            totals, [F.col("total_postings").desc(), F.col("company").asc()], 10
        ).select("company", "total_postings")
        chosen = F.broadcast(chosen)
    else:
        chosen = totals.filter(F.col("company").isin([c.strip() for c in companies]))
    chosen_pairs = by_company.join(chosen.select("company"), "company", "left_semi")
    counts = demand_by(chosen_pairs, ["company"], posting_skills(postings, skills))
    ranked = top_k_per_group(counts, ["company"], by_demand(), k)
    return chosen.join(ranked, "company", "left").select(
        "company",
        "total_postings",
        F.col("rank").cast("int"),
        "skill",
        "postings",
    )


def skill_share_by_country(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Share of each country's postings that ask for each skill."""
    countries = posting_countries(postings)
    country_totals = _count(countries, ["country"], "country_postings")
    counts = demand_by(countries, ["country"], posting_skills(postings, skills))
    return counts.join(country_totals, "country").select(
        "country",
        "skill",
        "postings",
        "country_postings",
        (F.col("postings") / F.col("country_postings")).alias("share"),
    )


def distinctive_skills_by_country(
    postings: DataFrame, skills: DataFrame, k: int = 10, min_postings: int = 20
) -> DataFrame:
    """Skills most over-represented in a country: lift of the country's share
    over the share among all postings with a country."""
    countries = posting_countries(postings)
    pairs = posting_skills(postings, skills)
    located = countries.select("job_link").distinct()
    n_all = located.select(F.count(F.lit(1))).scalar()
    n_country = _count(countries, ["country"], "n_c")
    n_skill = _count(pairs.join(located, "job_link", "left_semi"), ["skill"], "n_s")
    scored = (
        demand_by(countries, ["country"], pairs)
        .filter(F.col("postings") >= min_postings)
        .join(n_country, "country")
        .join(n_skill, "skill")
        .withColumn(
            "lift",
            (F.col("postings") * n_all) / (F.col("n_c") * F.col("n_s")),
        )
    )
    ranked = top_k_per_group(scored, ["country"], [F.col("lift").desc(), F.col("skill").asc()], k)
    return ranked.select(
        "country", F.col("rank").cast("int"), "skill", "postings", F.col("lift").cast("double")
    )


def skill_monthly_trend(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Postings per skill per first-seen month (``yyyy-mm``), with the month's total."""
    months = posting_dates(postings).select(
        "job_link", F.date_format("first_seen", "yyyy-MM").alias("month")
    ).distinct()
    totals = _count(months, ["month"], "month_postings")
    counts = demand_by(months, ["month"], posting_skills(postings, skills))
    return counts.join(totals, "month").select("month", "skill", "postings", "month_postings")


def emerging_skills(
    postings: DataFrame,
    skills: DataFrame,
    a: str = "2023-12-01",
    b: str = "2024-02-01",
    c: str = "2024-04-01",
    k: int = 20,
) -> DataFrame:
    """Skills whose share of postings grew most from window [a, b) to [b, c).

    Each posting is marked with the windows it was first seen in, so one pass over
    the skills counts both windows."""
    day = F.col("first_seen")
    start, middle, end = (F.lit(x).cast("date") for x in (a, b, c))
    seen = (
        posting_dates(postings)
        .groupBy("job_link")
        .agg(
            F.max(((day >= start) & (day < middle)).cast("int")).alias("early"),
            F.max(((day >= middle) & (day < end)).cast("int")).alias("late"),
        )
        .filter("early + late > 0")
    )
    held, _ = materialize(seen.join(posting_skills(postings, skills), "job_link"), "window-skills")
    sums = F.sum("early").alias("early"), F.sum("late").alias("late")
    totals = held.select("job_link", "early", "late").distinct().agg(*sums).first()

    def share(window: str) -> Column:
        found = F.try_divide(F.col(window), F.lit(totals[window])).cast("double")
        return F.coalesce(found, F.lit(0.0)).alias(f"{window}_share")

    both = held.groupBy("skill").agg(*sums).select("skill", share("early"), share("late"))
    both = both.withColumn("growth", F.col("late_share") - F.col("early_share"))
    ranked = top_k(both, [F.col("growth").desc(), F.col("skill").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "skill", "early_share", "late_share", "growth")


def skill_demand_drift(
    postings: DataFrame,
    skills: DataFrame,
    a: str = "2023-12-01",
    b: str = "2024-02-01",
    c: str = "2024-04-01",
    k: int = 50,
) -> DataFrame:
    """How skills' ranks among a country's k most requested moved from the
    first-seen window [a, b) to [b, c).  Rising skills have a positive
    ``moved``; a skill outside the k counts as rank k + 1."""
    day = parse_date10("first_seen")
    start, middle, end = (F.lit(x).cast("date") for x in (a, b, c))
    seen = (
        postings.filter(has_link())
        .select(
            "job_link",
            non_blank("search_country").alias("country"),
            F.when((day >= start) & (day < middle), "early").when((day >= middle) & (day < end), "late").alias("window"),
        )
        .dropna()
        .distinct()
    )
    counts = demand_by(seen, ["country", "window"], posting_skills(postings, skills))
    ranked = top_k_per_group(counts, ["country", "window"], by_demand(), k)
    rank_in = lambda window: F.max(F.when(F.col("window") == window, F.col("rank"))).cast("int")
    ranks = ranked.groupBy("country", "skill").agg(rank_in("early").alias("early_rank"), rank_in("late").alias("late_rank"))
    missing = F.lit(k + 1)
    moved = ranks.withColumn("moved", F.coalesce("early_rank", missing) - F.coalesce("late_rank", missing))
    by_change = Window.partitionBy("country").orderBy(F.abs("moved").desc(), F.col("skill"))
    return moved.withColumn("drift_rank", F.row_number().over(by_change))


def company_skill_gaps(
    postings: DataFrame, skills: DataFrame, min_postings: int = 50, min_share: float = 0.05
) -> DataFrame:
    """Skills that an employer asks for at most half as often as others do who
    are searched for the same positions.

    The peers' share of a skill at each position is weighted by the employer's
    own postings there, so that employers are compared on their own mix of
    positions.  The weighted postings of everyone and those of the employer itself
    are added up apart, so only sums per employer and skill are shuffled.  Skills
    below ``min_share`` at every position can't reach it on average and are left
    out before employers meet them.
    """
    held = (
        postings.filter(has_link())
        .select("job_link", non_blank("company").alias("company"), non_blank("search_position").alias("position"))
        .dropna()
        .distinct()
    )
    by_position = Window.partitionBy("job_link").orderBy("position")
    first = ~F.lag("position").over(by_position).eqNullSafe(F.col("position"))
    held, _ = materialize(held.withColumn("first", first), "postings-at-positions")
    at_position = held.filter("first")
    large = _count(company_postings(postings), ["company"]).filter(F.col("postings") >= min_postings).select("company")

    places = (
        _count(held.join(large, "company", "left_semi"), ["company", "position"], "n")
        .join(_count(at_position, ["position"], "n_all"), "position")
        .filter("n_all > n")
        .withColumn("weight", F.col("n") / (F.col("n_all") - F.col("n")))
        .withColumn("total", F.sum("n").over(Window.partitionBy("company")))
    )
    places, _ = materialize(places, "employer-positions")

    # Everyone's postings have no company here, so one pass over the skills counts both.
    own = held.join(places, ["company", "position"]).select("job_link", "company", "position", "weight")
    everyone = at_position.select("job_link", F.lit(None).cast("string").alias("company"), "position", F.lit(1.0).alias("weight"))
    counts = (
        posting_skills(postings, skills, own.unionByName(everyone))
        .groupBy("company", F.when(F.col("company").isNull(), F.col("position")).alias("position"), "skill")
        .agg(F.count(F.lit(1)).alias("postings"), F.sum("weight").alias("weighted"))
    )
    counts, _ = materialize(counts, "skill-counts")

    fewest_peers = places.groupBy("position").agg(F.min(F.col("n_all") - F.col("n")).alias("peers"))
    reaches = F.col("postings") >= min_share * F.col("peers") * (1 - 1e-9)
    common = (
        counts.filter("company IS NULL")
        .drop("company")
        .join(fewest_peers, "position")
        .withColumn("common", F.max(reaches).over(Window.partitionBy("skill")))
        .filter("common")
    )
    all_weighted = places.join(common, "position").select(
        "company", "skill", "total", F.lit(0).cast("long").alias("own"), (F.col("weight") * F.col("postings")).alias("peers")
    )
    own_weighted = counts.filter("company IS NOT NULL").select(
        "company", "skill", F.lit(None).cast("long").alias("total"), F.col("postings").alias("own"), (-F.col("weighted")).alias("peers")
    )
    shares = (
        all_weighted.unionByName(own_weighted)
        .groupBy("company", "skill")
        .agg(F.max("total").alias("total"), F.sum("own").alias("own"), F.sum("peers").alias("peers"))
        .select(
            "company",
            "skill",
            (F.col("own") / F.col("total")).alias("own_share"),
            (F.col("peers") / F.col("total")).alias("peer_share"),
        )
    )
    return shares.filter((F.col("peer_share") >= min_share) & (F.col("own_share") <= F.col("peer_share") / 2))


def skill_rollup(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Demand per (country, position, skill) with country subtotals (level 1)
    and per-skill grand totals (level 2), all distinct-posting counts.

    A posting found at several positions is marked once per country and once
    overall.  Subtotals add up these marks, so links are never compared once the
    skills are joined, and only counts are shuffled.
    """
    places = (
        postings.filter(has_link())
        .select(
            "job_link",
            non_blank("search_country").alias("country"),
            non_blank("search_position").alias("search_position"),
        )
        .filter(F.col("country").isNotNull() & F.col("search_position").isNotNull())
        .distinct()
    )
    within = Window.partitionBy("job_link").orderBy("country", "search_position")
    marked = places.withColumn("_before", F.lag("country").over(within)).select(
        "job_link",
        "country",
        "search_position",
        F.col("_before").isNull().cast("int").alias("_first"),
        (~F.col("country").eqNullSafe(F.col("_before"))).cast("int").alias("_first_in_country"),
    )
    counts = (
        marked.join(posting_skills(postings, skills), "job_link")
        .groupBy("country", "search_position", "skill")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_first_in_country").alias("_in_country"), F.sum("_first").alias("_in_all"))
    )
    grouped = counts.groupingSets(
        [
            [F.col("country"), F.col("search_position"), F.col("skill")],
            [F.col("country"), F.col("skill")],
            [F.col("skill")],
        ],
        "country",
        "search_position",
        "skill",
    ).agg(
        F.sum("_n").alias("_n"),
        F.sum("_in_country").alias("_in_country"),
        F.sum("_in_all").alias("_in_all"),
        (F.grouping("country") + F.grouping("search_position")).alias("_level"),
    )
    level = F.col("_level")
    found = F.when(level == 0, F.col("_n")).when(level == 1, F.col("_in_country")).otherwise(F.col("_in_all"))
    return grouped.select(
        level.cast("int").alias("level"), "country", "search_position", "skill", found.alias("postings")
    )


def skills_per_posting_histogram(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """How many postings list n distinct skills, n = 0 included."""
    per_posting = _count(posting_skills(postings, skills), ["job_link"], "n")
    sized = posting_links(postings).join(per_posting, "job_link", "left").select(
        F.coalesce("n", F.lit(0)).cast("int").alias("n_skills")
    )
    return _count(sized, ["n_skills"])


def related_skills(
    postings: DataFrame, skills: DataFrame, skill: str = "sql", k: int = 10
) -> DataFrame:
    """Skills most often requested together with ``skill``."""
    target = normalize_skill(F.lit(skill))
    pairs = posting_skills(postings, skills)
    holders = pairs.filter(F.col("skill") == target).select("job_link")
    n = holders.select(F.count(F.lit(1))).scalar()
    counts = _count(
        pairs.filter(F.col("skill") != target).join(holders, "job_link", "left_semi"), ["skill"]
    )
    ranked = top_k(counts, by_demand(), k)
    return ranked.select(
        F.col("rank").cast("int"),
        "skill",
        "postings",
        (F.col("postings") / n).cast("double").alias("confidence"),
    )


def frequent_skill_pairs(pairs: DataFrame, min_postings: int) -> tuple[DataFrame, DataFrame]:
    """Skills held together by at least ``min_postings`` postings.

    A pair can only be that frequent if each skill is, so rare skills are
    removed before the self-join on ``job_link`` (the a-priori property); the
    join then emits pairs of frequent skills within a posting only.  Returns
    the pair counts and the per-skill support.
    """
    support = _count(pairs, ["skill"])
    frequent = pairs.join(
        support.filter(F.col("postings") >= min_postings).select("skill"), "skill", "left_semi"
    )
    a = frequent.select("job_link", F.col("skill").alias("skill_a"))
    b = frequent.select("job_link", F.col("skill").alias("skill_b"))
    together = (
        a.join(b, "job_link")
        .filter(F.col("skill_a") < F.col("skill_b"))
        .groupBy("skill_a", "skill_b")
        .agg(F.count(F.lit(1)).alias("postings"))
        .filter(F.col("postings") >= min_postings)
    )
    return together, support


def skill_cooccurrence(postings: DataFrame, skills: DataFrame, min_postings: int = 10) -> DataFrame:
    """Pairs of skills held together by at least ``min_postings`` postings.

    The (posting, skill) pairs feed the support counts, the pruning and both
    sides of the self-join, so they are written once under the checkpoint
    folder and read back rather than recomputed for each branch.
    """
    pairs, _ = materialize(posting_skills(postings, skills), "posting-skills")
    together, support = frequent_skill_pairs(pairs, min_postings)
    sa = support.select(F.col("skill").alias("skill_a"), F.col("postings").alias("postings_a"))
    sb = support.select(F.col("skill").alias("skill_b"), F.col("postings").alias("postings_b"))
    return together.join(sa, "skill_a").join(sb, "skill_b").select(
        "skill_a", "skill_b", "postings", "postings_a", "postings_b"
    )


def skill_pair_lift(
    postings: DataFrame, skills: DataFrame, min_postings: int = 10, k: int = 50
) -> DataFrame:
    """Skill pairs held together by at least ``min_postings`` postings, ranked
    by lift: how much more often they co-occur than if independent,
    (n_ab * N) / (n_a * n_b) with N the postings having any skill.  Lift
    separates real affinity from two skills that are simply common."""
    pairs, _ = materialize(posting_skills(postings, skills), "posting-skills")
    together, support = frequent_skill_pairs(pairs, min_postings)
    n = pairs.select(F.count_distinct("job_link")).scalar()
    sa = support.select(F.col("skill").alias("skill_a"), F.col("postings").alias("postings_a"))
    sb = support.select(F.col("skill").alias("skill_b"), F.col("postings").alias("postings_b"))
    scored = together.join(sa, "skill_a").join(sb, "skill_b").withColumn(
        "lift", (F.col("postings") * n) / (F.col("postings_a") * F.col("postings_b"))
    )
    ranked = top_k(scored, [F.col("lift").desc(), F.col("skill_a").asc(), F.col("skill_b").asc()], k)
    return ranked.select(
        F.col("rank").cast("int"), "skill_a", "skill_b", "postings", F.col("lift").cast("double")
    )


def skill_vocabulary(skills: DataFrame) -> DataFrame:
    """Every normalized skill with its links, raw spellings and commonest spelling."""
    tokens = skills.select(F.explode(F.split(F.col("job_skills"), ",", -1)).alias("token"))
    tokens = tokens.withColumn("skill", normalize_skill("token")).filter(F.col("skill") != "")
    # Pairs are made link by link, so a task holds those of its own links only.
    links = _count(skill_pairs(skills.filter(has_link())), ["skill"], "links")
    spelled = _count(tokens, ["skill", "token"], "n")
    best = spelled.groupBy("skill").agg(F.count(F.lit(1)).alias("spellings"))
    # Commonest spelling, ties to the smallest: order by count desc, token asc.
    top = top_k_per_group(spelled, ["skill"], [F.col("n").desc(), F.col("token").asc()], 1)
    return (
        best.join(top.select("skill", F.col("token").alias("top_spelling")), "skill")
        .join(links, "skill", "left")
        .select(
            "skill",
            F.coalesce("links", F.lit(0)).cast("long").alias("links"),
            F.col("spellings").cast("long"),
            "top_spelling",
        )
    )


def refresh_dashboard(postings: DataFrame, skills: DataFrame, out: str) -> DataFrame:
    """Write the skill-demand dashboard tables under ``out``, each replacing
    its previous version, and return (table_name, rows) as written.

    The (posting, skill) pairs, the most expensive input of every report,
    are derived once and written to ``<out>/posting_skills``.  They and the
    postings stay on the executors' disks, dealt by link, until all reports are
    written: a report joins them where they are and shuffles only its counts.
    """
    spark = postings.sparkSession
    base = out.rstrip("/")
    pairs = posting_skills(postings, skills).persist(StorageLevel.DISK_ONLY)
    postings = dealt_by_link(postings.select(*DASHBOARD_COLUMNS).distinct()).persist(StorageLevel.DISK_ONLY)
    write_table(pairs, f"{base}/posting_skills")
    reports = {
        "top_skills": top_skills(postings, pairs),
        "top_skills_by_country": top_skills_by_country(postings, pairs),
        "top_skills_by_city": top_skills_by_city(postings, pairs),
        "top_skills_by_search_position": top_skills_by_column(postings, pairs, "search_position"),
        "top_skills_by_level": top_skills_by_column(postings, pairs, "job_level"),
        "top_skills_by_work_type": top_skills_by_column(postings, pairs, "job_type"),
        "company_view": company_view(postings, pairs),
        "skill_share_by_country": skill_share_by_country(postings, pairs),
        "skill_monthly_trend": skill_monthly_trend(postings, pairs),
    }
    for name, df in reports.items():
        write_table(df, f"{base}/{name}")
    pairs.unpersist()
    postings.unpersist()
    written = ["posting_skills", *reports]
    parts = [
        spark.read.parquet(f"{base}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in written
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
