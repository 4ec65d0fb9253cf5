"""Learned queries: held-out quality and title clustering rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobmart.plans import deliveries, models
from jobmart.sources.tables import Deliveries


def _truth(d):
    return deliveries.latest_postings(d.postings).select(
        "job_link", F.trim("job_level").alias("level"), F.trim("job_type").alias("work_type")
    )


def test_held_out_rule_uses_final_digit_run(spark):
    df = spark.createDataFrame(
        [("a-3700000005",), ("a-3700000012",), ("x-15-y",), ("none",), ("b-10/",)], "job_link string"
    )
    got = {r.job_link: r.h for r in df.select("job_link", models.is_held_out().alias("h")).collect()}
    assert got == {"a-3700000005": True, "a-3700000012": False, "x-15-y": True, "none": False, "b-10/": True}


def test_job_level_accuracy_on_held_out(spark, sf001):
    d = Deliveries(spark, sf001)
    pred = models.predict_job_level(d.postings, d.skills).join(_truth(d), "job_link").collect()
    assert pred
    accuracy = sum(r.predicted == r.level for r in pred) / len(pred)
    assert accuracy >= 0.62


def test_work_type_accuracy_and_remote_recall(spark, sf001):
    d = Deliveries(spark, sf001)
    pred = models.predict_work_type(d.postings, d.summaries).join(_truth(d), "job_link").collect()
    accuracy = sum(r.predicted == r.work_type for r in pred) / len(pred)
    remote = [r for r in pred if r.work_type == "Remote"]
    assert accuracy >= 0.85
    assert sum(r.predicted == "Remote" for r in remote) / len(remote) >= 0.55


def test_summary_tokens_of_one_text_are_not_shuffled(spark):
    # Made-up summaries; "b" has two different ones, "a" the same one twice.
    rows = [("a", "Night work"), ("a", "Night work"), ("b", "day work"), ("b", "work remote")]
    found = models._summary_tokens(spark.createDataFrame(rows, "job_link string, job_summary string"))
    assert {r.job_link: sorted(r.tokens) for r in found.collect()} == {
        "a": ["d2:night work", "d:night", "d:work"],
        "b": ["d2:day work", "d2:work remote", "d:day", "d:remote", "d:work"],
    }


def test_skill_extraction_beats_raw_mentions(spark, sf001):
    from jobmart.plans.common import posting_skills
    from jobmart.plans.summaries import skills_from_summaries

    d = Deliveries(spark, sf001)
    known = {(r.job_link, r.skill) for r in posting_skills(d.postings, d.skills).collect()}
    predicted = {(r.job_link, r.skill) for r in models.skill_extraction_model(d.postings, d.skills, d.summaries).collect()}
    links = {link for link, _ in predicted}
    mentioned = {
        (r.job_link, r.skill)
        for r in skills_from_summaries(d.summaries, d.skills).collect()
        if r.job_link in links
    }
    def precision(pairs):
        return sum(p in known for p in pairs) / len(pairs)
    assert predicted and precision(predicted) >= precision(mentioned)


def test_title_core_removes_rank_and_qualifiers(spark):
    titles = [
        "senior data engineer - night shift",
        "manager, payroll specialist",
        "head of sales",
        "registered nurse (icu)",
        "staff software engineer ii",
        "lead",
    ]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r.c for r in df.select(models.title_core(F.col("t")).alias("c")).collect()]
    assert got == ["data engineer", "payroll specialist", "sales", "registered nurse", "software engineer", ""]


def test_skills_by_title_cluster_matches_brute_force(spark, odd):
    from collections import defaultdict

    from jobmart.plans.common import posting_skills

    d = Deliveries(spark, odd)
    cores = d.postings.select(
        "job_link", F.when(models.title_core(models.normalize_text("job_title")) != "",
                           models.title_core(models.normalize_text("job_title")))
        .otherwise(models.normalize_text("job_title")).alias("cluster")
    ).collect()
    clusters = defaultdict(set)
    for r in cores:
        if r.job_link and r.cluster:
            clusters[r.job_link].add(r.cluster)
    counts = defaultdict(int)
    for r in posting_skills(d.postings, d.skills).collect():
        for c in clusters.get(r.job_link, ()):
            counts[(c, r.skill)] += 1
    expected = {}
    by_cluster = defaultdict(list)
    for (c, s), n in counts.items():
        by_cluster[c].append((-n, s))
    for c, items in by_cluster.items():
        for i, (n, s) in enumerate(sorted(items)[:10], 1):
            expected[(c, i)] = (s, -n)
    got = {(r.cluster, r.rank): (r.skill, r.postings) for r in models.skills_by_title_cluster(d.postings, d.skills).collect()}
    assert got == expected
