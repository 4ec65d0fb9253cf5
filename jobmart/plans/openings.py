"""How long postings stay open, from later checks of their pages.

A check says that a posting's page was open or closed on a day.  Checking
mostly stops once a page is closed and many postings are never seen closed,
so durations are read as survival times: a posting still open on its last
check counts as open until then, and never as closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.parsing import parse_date10, processed_instant
from jobmart.functions.text import strip_ws
from jobmart.operators.latest import greatest_per_key
from jobmart.plans.common import has_link, posting_countries, posting_links, posting_skills
from jobmart.plans.deliveries import posting_history

# Shares this close to a half count as a half.
TOLERANCE = 1e-9


def valid_checks(checks: DataFrame) -> DataFrame:
    """(job_link, state, day) of the checks that found a page open or closed on
    a real date."""
    state, day = F.lower(strip_ws("page_state")), parse_date10("checked_on")
    return (
        checks.filter(has_link())
        .select("job_link", state.alias("state"), day.alias("day"))
        .filter(F.col("state").isin("open", "closed") & F.col("day").isNotNull())
    )


def posting_lifetimes(postings: DataFrame, checks: DataFrame) -> DataFrame:
    """First day, last day seen open and closing day of every checked posting.

    A posting opened again after it was closed is open, and so is one with
    both states on the same day.  The days on which a posting was seen closed
    are gathered as a set, which the calendar bounds however often its page is
    checked, and which is combined before the shuffle.
    """
    seen = (
        valid_checks(checks)
        .groupBy("job_link")
        .agg(
            F.max(F.when(F.col("state") == "open", F.col("day"))).alias("last_open_day"),
            F.collect_set(F.when(F.col("state") == "closed", F.col("day"))).alias("closed_days"),
        )
    )
    first = postings.filter(has_link()).groupBy("job_link").agg(F.min(parse_date10("first_seen")).alias("first_day"))
    after = F.filter("closed_days", lambda d: F.col("last_open_day").isNull() | (d > F.col("last_open_day")))
    return (
        first.join(seen, "job_link")
        .withColumn("closed_day", F.array_min(after))
        .select(
            "job_link",
            "first_day",
            "last_open_day",
            "closed_day",
            F.date_diff(F.coalesce("closed_day", "last_open_day"), "first_day").alias("days_open"),
        )
    )


def time_to_fill(postings: DataFrame, skills: DataFrame, checks: DataFrame) -> DataFrame:
    """Median days that postings stay open, per country and per skill.

    The median comes from the Kaplan-Meier estimate: on each day count the
    share still open shrinks by the part of the postings under observation
    that closed then.  Groups are reduced to a histogram of day counts first,
    so a large one is never sorted posting by posting.
    """
    lives = posting_lifetimes(postings, checks).filter("days_open >= 0").select("job_link", "days_open", "closed_day")
    group = ["dimension", "value"]

    def counted(values: DataFrame, name: str) -> DataFrame:
        found = values.join(lives, "job_link").groupBy(F.col(name).alias("value"), "days_open")
        return found.agg(F.count(F.lit(1)).alias("n"), F.count("closed_day").alias("c")).withColumn("dimension", F.lit(name))

    # Each dimension is counted on its own: skills are made where their link's
    # lifetime is, and only counts are shuffled after.
    histogram = counted(posting_countries(postings), "country").unionByName(
        counted(posting_skills(postings, skills), "skill")
    )
    longer = Window.partitionBy(*group).orderBy(F.desc("days_open"))
    shorter = Window.partitionBy(*group).orderBy("days_open")
    still_open = histogram.withColumn("share", 1 - F.col("c") / F.sum("n").over(longer)).withColumn(
        "share", F.product("share").over(shorter)
    )
    return still_open.groupBy(*group).agg(
        F.sum("n").alias("postings"),
        F.sum("c").alias("closed"),
        F.min(F.when(F.col("share") <= 0.5 + TOLERANCE, F.col("days_open"))).alias("median_days"),
    )


def open_postings_by_day(postings: DataFrame, checks: DataFrame) -> DataFrame:
    """Postings open, first seen and closed on every day, per search country.

    Each posting adds one at its first day and takes one away when it is no
    longer open; the running total of these changes is the number open.  It
    holds until the next change, so days are filled in from a country's
    changes and not from its postings.
    """
    lives = posting_lifetimes(postings, checks).filter("days_open >= 0")
    changes = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(
            F.coalesce("closed_day", F.date_add("last_open_day", 1)).alias("day"),
            F.lit(-1).alias("change"),
            F.lit(0).alias("opened"),
            F.col("closed_day").isNotNull().cast("int").alias("closed"),
        ),
    )
    by_day = (
        posting_countries(postings)
        .join(lives, "job_link")
        .select("country", F.explode(changes).alias("x"))
        .groupBy("country", "x.day")
        .agg(F.sum("x.change").alias("change"), F.sum("x.opened").alias("opened"), F.sum("x.closed").alias("closed"))
    )
    days = Window.partitionBy("country").orderBy("day")
    totals = by_day.withColumns({"open_postings": F.sum("change").over(days), "next_day": F.lead("day").over(days)})
    until = F.when(F.col("open_postings") > 0, F.date_sub("next_day", 1)).otherwise(F.col("since"))
    filled = totals.withColumnRenamed("day", "since").withColumn("day", F.explode(F.sequence("since", until)))
    on_change = F.col("day") == F.col("since")
    return filled.select(
        "day",
        "country",
        "open_postings",
        F.when(on_change, F.col("opened")).otherwise(0).alias("opened"),
        F.when(on_change, F.col("closed")).otherwise(0).alias("closed"),
    ).filter("open_postings > 0 OR opened > 0 OR closed > 0")


def checks_with_version(checks: DataFrame, postings: DataFrame, delivery: DataFrame) -> DataFrame:
    """Every page check with the posting's version in force at the end of that day.

    Versions are those of ``posting_history``; one without a known time holds
    from the beginning.  A check before the first version keeps its row without
    one, a check of a link without any version has no row.  Versions and checks
    are first reduced to one for each link and day, so a link with very many of
    them has no more rows than the calendar has days.
    """
    shown = ["version", "job_title", "company", "search_country", "job_type"]
    history = posting_history(postings, delivery)
    began = F.date_from_unix_date(F.floor(processed_instant("valid_from")["seconds"] / 86_400).cast("int"))
    versions = greatest_per_key(history.withColumn("day", began), ["job_link", "day"], [], shown).select(
        "job_link", "day", F.lit(None).cast("string").alias("page_state"), F.struct(*shown).alias("version")
    )
    checked = valid_checks(checks).distinct().select(
        "job_link", "day", F.col("state").alias("page_state"), F.lit(None).cast(versions.schema["version"].dataType).alias("version")
    )
    link = Window.partitionBy("job_link")
    so_far = link.orderBy(F.col("day").asc_nulls_first(), F.col("page_state").asc_nulls_first())
    found = versions.unionByName(checked).withColumns(
        {
            "known": F.count("version").over(link),
            "in_force": F.last("version", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    return found.filter("page_state IS NOT NULL AND known > 0").select(
        "job_link", F.col("day").alias("checked_day"), "page_state", *[F.col(f"in_force.{name}").alias(name) for name in shown]
    )


def open_spells(postings: DataFrame, checks: DataFrame) -> DataFrame:
    """Runs of checked days on which a posting was open, or closed.

    A posting that opens again after it was closed has several open spells, one
    for each vacancy.  A day with both states counts as open, and days without a
    check end nothing.  Checks are first reduced to one row for each link and day,
    so a link checked very often has no more rows than the calendar has days.
    """
    # The greater of the two words is "open".
    daily = valid_checks(checks).groupBy("job_link", "day").agg(F.max("state").alias("page_state"))
    by_day = Window.partitionBy("job_link").orderBy("day")
    turned = F.coalesce(F.col("page_state") != F.lag("page_state").over(by_day), F.lit(True))
    return (
        daily.join(posting_links(postings), "job_link")
        .withColumn("turned", turned.cast("int"))
        .withColumn("spell", F.sum("turned").over(by_day).cast("int"))
        .groupBy("job_link", "spell", "page_state")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("checked_days"),
        )
    )
