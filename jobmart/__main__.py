"""Run one named jobmart job from the command line.

    python -m jobmart list
    python -m jobmart top_skills_by_country /data/deliveries --out /data/reports/top_skills --format parquet
    python -m jobmart top_skills /data/deliveries --show 20
    python -m jobmart publish /raw/postings.csv /raw/skills.csv --staged /data/staged --to /data/star

Without ``--out`` the result is shown; with it, the result replaces the
table at that path.  ``publish`` takes raw CSV files to the published star and
replaces the tables of its last run; ``publish --help`` lists how to name
another format, catalog or connector.  Cluster settings come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from jobmart import queries
from jobmart.plans import pipeline
from jobmart.plans.star import published_counts
from jobmart.session import build_session
from jobmart.sources.sinks import Destination


def available() -> dict:
    """Public functions of ``jobmart.queries`` taking (spark, root)."""
    jobs = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "root"]:
            jobs[name] = fn
    return jobs


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name, value


def publish(argv: list[str]) -> int:
    """Take raw CSV deliveries to the published star."""
    parser = argparse.ArgumentParser(prog="python -m jobmart publish", description=publish.__doc__)
    parser.add_argument("postings", help="postings CSV file or folder")
    parser.add_argument("skills", help="skills CSV file or folder")
    parser.add_argument("--staged", required=True, help="folder of the staged tables")
    parser.add_argument("--to", default="", help="folder, or database with --catalog")
    parser.add_argument("--format", default="parquet", help="write format or connector")
    parser.add_argument("--catalog", action="store_true", help="save as tables of the session catalog")
    parser.add_argument("--option", type=_pair, action="append", default=[], help="name=value for every write")
    parser.add_argument("--name", type=_pair, action="append", default=[], help="table=name to publish it under")
    parser.add_argument("--table-option", help="the connector's option that takes the table's name")
    args = parser.parse_args(argv)
    if not (args.to or args.table_option):
        parser.error("name a destination with --to or --table-option")
    destination = Destination(
        args.to, args.format, args.catalog, dict(args.option), dict(args.name), args.table_option
    )
    spark = build_session("jobmart-publish")
    pipeline.refresh_from_csv(spark, args.postings, args.skills, args.staged, destination)
    published_counts(spark, destination).show(truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["publish"]:
        return publish(argv[1:])
    jobs = available()
    parser = argparse.ArgumentParser(prog="python -m jobmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the landed delivery tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (parquet, orc, csv, json)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; try 'list'")
    spark = build_session(f"jobmart-{args.job}")
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.format(args.format).mode("overwrite").save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
