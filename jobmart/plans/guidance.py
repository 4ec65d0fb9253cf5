"""Guidance on what to learn next: the skills that another position asks for,
and the skills that go with those somebody already has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.operators.joins import checked_broadcast_join, materialize
from jobmart.operators.ranking import global_rank, top_k_per_group
from jobmart.plans.common import posting_skills, posting_trimmed
from jobmart.plans.demand import by_demand, frequent_skill_pairs
from jobmart.plans.models import is_held_out

# A posting has hundreds of candidate skills, which a task adds up in memory.
POSTINGS_PER_TASK = 5000


def position_skill_bridge(postings: DataFrame, skills: DataFrame, min_share: float = 0.1) -> DataFrame:
    """How much of a position's skill demand another position covers already.

    A position's core skills are those in at least ``min_share`` of its
    postings, so there are at most 1 / ``min_share`` times as many as skills in
    an average posting, however many postings it has.  Positions are reduced to
    one row each before they meet; every pair of them is part of the result.
    """
    pairs, _ = materialize(posting_skills(postings, skills), "posting-skills")
    positions = posting_trimmed(postings, "search_position", "position")
    sizes = (
        positions.join(pairs.select("job_link").distinct(), "job_link")
        .groupBy("position")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    core = (
        positions.join(pairs, "job_link")
        .groupBy("position", "skill")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(sizes, "position")
        .filter(F.col("n") / F.col("size") >= min_share)
        .groupBy("position")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("minus_n"), "skill"))).alias("core"))
    )
    core, _ = materialize(core, "core-skills")
    start = core.select(F.col("position").alias("from_position"), F.col("core.skill").alias("held"))
    goal = core.select(F.col("position").alias("to_position"), "core")
    missing = F.filter("core", lambda s: ~F.array_contains("held", s["skill"]))

    def demand(of: Column) -> Column:
        return F.aggregate(of, F.lit(0).cast("long"), lambda total, s: total - s["minus_n"])

    return (
        start.crossJoin(goal)
        .filter("from_position <> to_position")
        .withColumn("missing", missing)
        .select(
            "from_position",
            "to_position",
            (1 - demand(F.col("missing")) / demand(F.col("core"))).alias("coverage"),
            F.col("missing.skill").alias("missing_skills"),
        )
    )


def held_out_skills(pairs: DataFrame, min_skills: int = 5) -> DataFrame:
    """Held-out postings with their skills, one of them hidden.

    Returns (job_link, visible, hidden).  The last digits of the link choose
    the hidden skill, so that the split is the same in every run.
    """
    digits = F.regexp_extract("job_link", "([0-9]+)[^0-9]*$", 1)
    place = F.floor(F.right(digits, F.lit(4)).cast("int") / 5) % F.size("skills")
    return (
        pairs.filter(is_held_out())
        .groupBy("job_link")
        .agg(F.sort_array(F.collect_set("skill")).alias("skills"))
        .filter(F.size("skills") >= min_skills)
        .withColumn("place", place)
        .select(
            "job_link",
            F.filter("skills", lambda s, i: i != F.col("place")).alias("visible"),
            F.get("skills", F.col("place").cast("int")).alias("hidden"),
        )
    )


def _by_skill(skill: str | Column) -> Column:
    return F.concat(F.lit("skill "), skill)


def _by_place(place: str | Column) -> Column:
    return F.concat(F.lit("place "), (F.col(place) if isinstance(place, str) else place).cast("string"))


def suggest_skills(known: DataFrame, training: DataFrame, k: int = 10, min_together: int = 2) -> DataFrame:
    """The ``k`` best further skills for each row of ``known`` (job_link, visible).

    ``training`` holds distinct (job_link, skill) pairs.  Two skills are alike
    by the cosine of the postings that hold them, and a skill scores the sum of
    its likeness to the visible ones.  The commonest skills are candidates for
    everybody with a score of nothing, so that nobody gets fewer than ``k``
    while there are skills left.
    """
    together, support = frequent_skill_pairs(training, min_together)
    together, _ = materialize(together, "skill-pairs")
    common = global_rank(support, by_demand(), rank_col="place")
    common, _ = materialize(common, "common-skills")
    a, b = (common.select(F.col("skill").alias(f"skill_{x}"), F.col("postings").alias(f"n_{x}")) for x in "ab")
    likeness = F.col("postings") / F.sqrt(F.col("n_a") * F.col("n_b"))
    alike = together.join(a, "skill_a").join(b, "skill_b").select("skill_a", "skill_b", likeness.alias("score"))

    def suggesting(key: Column, skill: str, score: str = "0D", place: str = "CAST(NULL AS INT)", own: bool = False) -> list[Column]:
        columns = {"skill": skill, "score": score, "place": place}
        return [key.alias("key"), *[F.expr(c).alias(name) for name, c in columns.items()], F.lit(own).alias("own")]

    # What a visible skill or a place among the commonest skills suggests.  A
    # visible skill also names itself, to be taken out again.
    suggestions = (
        alike.select(*suggesting(_by_skill("skill_a"), "skill_b", "score"))
        .unionByName(alike.select(*suggesting(_by_skill("skill_b"), "skill_a", "score")))
        .unionByName(common.select(*suggesting(_by_place("place"), "skill", place="place")))
        .unionByName(common.select(*suggesting(_by_skill("skill"), "skill", own=True)))
    )
    # Postings are dealt out before they meet their many candidates, which are then
    # added up and ranked where they are.
    parts = max(int(known.sparkSession.conf.get("spark.sql.shuffle.partitions")), known.count() // POSTINGS_PER_TASK)
    places = F.transform(F.sequence(F.lit(1), F.size("visible") + k), _by_place)
    asked = known.repartition(parts, "job_link").select(
        "job_link", F.explode(F.concat(F.transform("visible", _by_skill), places)).alias("key")
    )
    candidates = (
        checked_broadcast_join(asked, suggestions, "key")
        .groupBy("job_link", "skill")
        .agg(F.round(F.sum("score"), 9).alias("score"), F.min("place").alias("place"), F.max("own").alias("own"))
        .filter(~F.col("own"))
    )
    order = [F.desc("score"), F.asc_nulls_last("place"), F.asc("skill")]
    return top_k_per_group(candidates, ["job_link"], order, k).select("job_link", "rank", "skill")


def recommend_skills(postings: DataFrame, skills: DataFrame, k: int = 10) -> DataFrame:
    """Suggest ``k`` skills for every held-out posting from all but one of its
    skills, as learned from the other postings."""
    pairs, _ = materialize(posting_skills(postings, skills), "posting-skills")
    known, _ = materialize(held_out_skills(pairs), "held-out-skills")
    training = pairs.join(known.select("job_link"), "job_link", "left_anti")
    return suggest_skills(known, training, k)
