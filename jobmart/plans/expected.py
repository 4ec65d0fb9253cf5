"""Expected results written as DuckDB SQL.

Each ``<query>.sql`` file beside the plan modules states, in plain SQL over
the raw delivery tables, what the query of that name returns.  The tests
run it with DuckDB and compare it with the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text stating the result of query ``name``."""
    return resources.files("jobmart.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    """Names of all queries that have an expected-result SQL file."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files("jobmart.plans").iterdir()
        if p.name.endswith(".sql")
    )
