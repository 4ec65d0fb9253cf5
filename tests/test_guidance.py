"""What to learn next: made-up positions worked out by hand, and skills
hidden from real postings."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobmart.plans import guidance
from jobmart.plans.common import posting_skills
from jobmart.sources.tables import Deliveries


def test_bridge_between_positions(spark):
    postings = spark.createDataFrame(
        [("a", "Cook"), ("b", "Cook"), ("c", " Baker "), ("c", "Baker"), ("d", "Baker"), ("e", "Baker"), ("f", "Pilot"), (None, "Cook")],
        "job_link string, search_position string",
    )
    skills = spark.createDataFrame(
        [("a", "Knives, ovens"), ("b", "ovens"), ("c", "Ovens,dough,dough"), ("d", "dough,yeast"), (None, "ovens"), ("z", "flying")],
        "job_link string, job_skills string",
    )
    rows = {tuple(r)[:2]: (r.coverage, r.missing_skills) for r in guidance.position_skill_bridge(postings, skills).collect()}
    # Two of the bakers' postings have skills: dough 2, ovens 1, yeast 1.
    assert rows == {("Cook", "Baker"): (0.25, ["dough", "yeast"]), ("Baker", "Cook"): (1 - 1 / 3, ["knives"])}
    everything = guidance.position_skill_bridge(postings, skills.filter("job_link = 'a'"))
    assert everything.count() == 0


def test_suggestions_find_hidden_skills(spark, sf001):
    d = Deliveries(spark, sf001)
    pairs = posting_skills(d.postings, d.skills)
    known = guidance.held_out_skills(pairs)
    found = guidance.recommend_skills(d.postings, d.skills).cache()
    n = known.count()
    assert found.count() == 10 * n == found.select("job_link", "skill").distinct().count()
    shown = known.select("job_link", F.explode("visible").alias("skill"))
    assert found.join(shown, ["job_link", "skill"]).count() == 0
    hits = found.join(known, (found.job_link == known.job_link) & (found.skill == known.hidden)).count()
    assert hits >= 0.65 * n


def test_suggestions_are_filled_up_with_common_skills(spark):
    training = spark.createDataFrame(
        [(j, s) for j, held in {"p": "ab", "q": "ab", "r": "cde", "s": "ce", "t": "e"}.items() for s in held],
        "job_link string, skill string",
    )
    known = spark.createDataFrame([("x", ["a"]), ("y", ["unheard of"]), ("z", list("abcde"))], "job_link string, visible array<string>")
    rows = sorted(tuple(r) for r in guidance.suggest_skills(known, training, k=3).collect())
    assert rows == [("x", 1, "b"), ("x", 2, "e"), ("x", 3, "c"), ("y", 1, "e"), ("y", 2, "a"), ("y", 3, "b")]


def test_candidates_are_not_shuffled(spark):
    # Made-up postings; one shuffle deals out the postings, and none comes after their candidates are joined.
    training = spark.createDataFrame([(j, s) for j in "pqr" for s in "abc"], "job_link string, skill string")
    known = spark.createDataFrame([("x", ["a"])], "job_link string, visible array<string>")
    plan = guidance.suggest_skills(known, training, k=2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
