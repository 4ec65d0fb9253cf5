"""The skill co-occurrence graph: families (connected components) and
centrality (a weighted PageRank).

Nodes are skills held by at least ``min_postings`` postings; an edge links
two nodes held together by at least ``min_postings`` postings, weighted by
that count.  Both algorithms iterate DataFrame joins between the edge list
and a per-node table; each round's node table is written under the
session's checkpoint folder and read back, which cuts the lineage (a lost
executor recomputes one round, not all of them) and keeps plans small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.components import connected_components
from jobmart.operators.ranking import global_rank
from jobmart.plans.common import posting_skills
from jobmart.plans.demand import frequent_skill_pairs
from jobmart.session import scratch_path

DAMPING = 0.85


@dataclass(frozen=True)
class SkillGraph:
    nodes: DataFrame  # skill
    edges: DataFrame  # src, dst, weight; both directions


def skill_graph(postings: DataFrame, skills: DataFrame, min_postings: int = 20) -> SkillGraph:
    pairs, support = frequent_skill_pairs(_materialize(posting_skills(postings, skills)), min_postings)
    nodes = support.filter(F.col("postings") >= min_postings).select("skill")
    forward = pairs.select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"), F.col("postings").alias("weight"))
    backward = forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    return SkillGraph(nodes, forward.unionByName(backward))


def _materialize(df: DataFrame) -> DataFrame:
    """Write a round's table under the shared checkpoint folder and read it
    back: the lineage is cut and the next round starts from files."""
    path = scratch_path(df.sparkSession, "graph-round")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def skill_families(graph: SkillGraph) -> DataFrame:
    """Per node, the smallest node of its component and the component size;
    a node without edges is a component of its own."""
    linked = connected_components(graph.edges).withColumnRenamed("node", "skill")
    labels = _materialize(
        graph.nodes.join(linked, "skill", "left").select("skill", F.coalesce("component", "skill").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("skill", "component", "size")


def weighted_pagerank(
    graph: SkillGraph, tolerance: float = 1e-10, steps_per_round: int = 10, max_rounds: int = 10_000
) -> DataFrame:
    """Stationary scores of s(v) = (1-d)/N + d * (sum over neighbours u of
    s(u) w(u,v) / W(u) + sum over isolated u of s(u) / N), iterated until the
    scores change by less than ``tolerance`` in total (L1 distance).

    Uniform redistribution of the isolated nodes' mass gives the same
    stationary vector, up to scale, as leaving that mass out: iterating
    x(v) = (1-d)/N + d * sum over u of x(u) w(u,v) / W(u) and normalizing x
    to sum 1 at the end yields s.  Each step then reads the previous one
    only through one join, so several steps chain in one plan and no
    per-step global sum is needed.  The stopping test is applied to the
    normalized change, using that sum(x) >= 1 - d.
    """
    nodes = _materialize(graph.nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("skill", F.lit(0.0).alias("score"))
    out_weight = graph.edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    edges = _materialize(
        graph.edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    )
    teleport = F.lit((1 - DAMPING) / n)

    def step(x: DataFrame) -> DataFrame:
        flow = (
            edges.join(x.withColumnRenamed("skill", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("x") * F.col("p")).alias("_in"))
            .withColumnRenamed("dst", "skill")
        )
        return nodes.join(flow, "skill", "left").select(
            "skill", (teleport + F.lit(DAMPING) * F.coalesce("_in", F.lit(0.0))).alias("x")
        )

    x = _materialize(nodes.select("skill", F.lit(1.0 / n).alias("x")))
    for _ in range(max_rounds):
        for _ in range(steps_per_round - 1):
            x = step(x)
        before = _materialize(x)
        after = _materialize(step(before))
        delta = (
            after.join(before.withColumnRenamed("x", "_before"), "skill")
            .agg(F.sum(F.abs(F.col("x") - F.col("_before"))))
            .first()[0]
        )
        x = after
        if delta < tolerance * (1 - DAMPING):
            break
    else:
        raise RuntimeError(f"scores did not settle in {max_rounds * steps_per_round} steps")
    total = x.agg(F.sum("x")).scalar()
    return x.select("skill", (F.col("x") / total).alias("score"))


def skill_graph_components(postings: DataFrame, skills: DataFrame, min_postings: int = 20) -> DataFrame:
    """Skill families: connected components of the frequent co-occurrence graph."""
    return skill_families(skill_graph(postings, skills, min_postings))


def skill_rank(postings: DataFrame, skills: DataFrame, min_postings: int = 20) -> DataFrame:
    """Skills scored by weighted PageRank on the co-occurrence graph, ranked
    by score descending then skill."""
    scores = _materialize(weighted_pagerank(skill_graph(postings, skills, min_postings)))
    partitions = max(1, scores.sparkSession.sparkContext.defaultParallelism)
    # Scores equal in exact arithmetic (skills always requested together) can
    # differ in the last bits; ranking on 12 decimals of the score relative to
    # the mean lets such ties fall back to the skill order at any node count.
    relative = F.round(F.col("score") * scores.count(), 12)
    ranked = global_rank(scores, [relative.desc(), F.col("skill").asc()], partitions)
    return ranked.select("skill", "score", "rank")
