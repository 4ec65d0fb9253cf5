"""Physical plans of the read-only queries: no Cartesian products or
nested-loop joins, no Python evaluation, and pushed-down scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from jobmart import queries
from jobmart.plans import demand


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(queries.top_skills_by_country(spark, sf001))
    assert "ReadSchema: struct<job_link:string,search_country:string>" in plan
    assert "ReadSchema: struct<job_link:string,job_skills:string>" in plan
    assert "PushedFilters: [IsNotNull(job_link), Not(EqualTo(job_link,))]" in plan


def test_top_k_per_group_limits_before_shuffle(spark, sf001):
    plan = _plan(queries.top_skills_by_country(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_posting_skill_pairs_are_never_shuffled(spark, sf001):
    plan = _plan(queries.posting_skills(spark, sf001))
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert shuffles and not [keys for keys in shuffles if "skill#" in keys]


def test_skill_lists_meet_their_postings_before_they_are_split(spark, sf001):
    tree = _plan(queries.posting_skills(spark, sf001)).split("\n\n")[0]
    assert tree.index("Generate") < tree.index("Join")


def test_rollup_never_compares_links_of_skills(spark, sf001):
    plan = _plan(queries.skill_rollup(spark, sf001))
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert shuffles and not [keys for keys in shuffles if "skill#" in keys and "job_link#" in keys]


def test_emerging_skills_split_the_lists_once(spark, sf001):
    assert "job_skills" not in _plan(queries.emerging_skills(spark, sf001))


def test_vocabulary_finds_repeats_link_by_link(spark, sf001):
    plan = _plan(queries.skill_vocabulary(spark, sf001))
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert shuffles and not [keys for keys in shuffles if "skill#" in keys and "job_link#" in keys]


def _shuffled_columns(plan: str) -> list[str]:
    """The columns of the rows that each shuffle moves."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", plan)


def test_dashboard_reports_shuffle_counts_not_pairs(spark, sf001, monkeypatch):
    plans = {}
    write = demand.write_table

    def explained(df, path):
        plans[path.rsplit("/", 1)[1]] = _plan(df)
        write(df, path)

    monkeypatch.setattr(demand, "write_table", explained)
    queries.refresh_dashboard(spark, sf001)
    for name in ("top_skills_by_country", "top_skills_by_city", "top_skills_by_level", "skill_monthly_trend"):
        shuffled = _shuffled_columns(plans[name])
        assert shuffled and not [columns for columns in shuffled if "job_link#" in columns and " skill#" in columns], name


def test_time_to_fill_shuffles_counts_not_pairs(spark, sf001):
    shuffled = _shuffled_columns(_plan(queries.time_to_fill(spark, sf001)))
    assert shuffled and not [columns for columns in shuffled if "job_link#" in columns and "value#" in columns]


def test_skill_lists_stay_in_all_parts(spark, sf001):
    assert "REPARTITION_BY_NUM" in _plan(queries.posting_skills(spark, sf001))


def test_skill_gaps_shuffle_employers_and_skills_once(spark, sf001):
    shuffled = [re.sub(r"#\w+", "", columns) for columns in _shuffled_columns(_plan(queries.company_skill_gaps(spark, sf001)))]
    assert len([columns for columns in shuffled if "company" in columns and "skill" in columns]) == 1
