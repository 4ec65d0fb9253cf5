"""Building blocks shared by the skill-demand and reporting plans.

A *posting* is a distinct non-empty ``job_link`` of the postings delivery;
several rows (re-scrapes, repeats) may describe it, and it belongs to every
attribute value found on any of its rows.  A *skill* is a comma-separated
token of the skills text with white space collapsed, edges trimmed and
letters lower-cased; empty tokens carry no skill.

Every helper returns distinct (job_link, value) pairs.  For postings ``distinct``
is aggregated map-side first, so repeated rows and a link holding a large
share of all rows are collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmart.functions.parsing import parse_date10
from jobmart.functions.skills import normalized_skill_set
from jobmart.functions.text import non_blank


def has_link(c: str = "job_link") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def posting_links(postings: DataFrame) -> DataFrame:
    """Distinct non-empty links of a postings delivery."""
    return postings.select("job_link").filter(has_link()).distinct()


def posting_values(postings: DataFrame, value: Column, name: str) -> DataFrame:
    """Distinct (job_link, ``name``) for every non-null value on a posting's rows."""
    return (
        postings.filter(has_link())
        .select("job_link", value.alias(name))
        .filter(F.col(name).isNotNull())
        .distinct()
    )


def posting_trimmed(postings: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Distinct (job_link, trimmed non-blank ``column``) pairs."""
    return posting_values(postings, non_blank(column), name or column)


def posting_countries(postings: DataFrame) -> DataFrame:
    """Distinct (job_link, country) with country the trimmed search country."""
    return posting_trimmed(postings, "search_country", "country")


def posting_dates(postings: DataFrame) -> DataFrame:
    """Distinct (job_link, first_seen) over the parseable first-seen dates."""
    return posting_values(postings, parse_date10("first_seen"), "first_seen")


def dealt_by_link(df: DataFrame) -> DataFrame:
    """Rows of a link together, in as many parts as the session's shuffles have.

    The number is given, or adaptive execution would merge parts by their packed
    size, and splitting the lists of a merged part takes many times that memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "job_link")


def _lists_by_link(skills: DataFrame) -> DataFrame:
    """The raw skill lists, those of a link together."""
    return dealt_by_link(skills.select("job_link", "job_skills"))


def _split_lists(lists: DataFrame) -> DataFrame:
    """Distinct (job_link, skill) of lists that are dealt by link."""
    return lists.select("job_link", F.explode(normalized_skill_set("job_skills")).alias("skill")).distinct()


def skill_pairs(skills: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """Distinct (job_link, skill) over all skills rows, known postings or not.

    The lists travel whole and are split where all lists of a link have met.  The
    pairs, with their long links, are then never shuffled, neither to find
    repeats nor to join them on ``job_link``.

    With ``details``, distinct rows of (job_link, ...), every one of them is paired
    with its link's skills.  Lists meet them before they are split, so the many
    pairs aren't sorted for a join.  Only a further list of a link can repeat its
    skills; pairs of all other links pass on without being held in memory.
    """
    lists = _lists_by_link(skills)
    if details is None:
        return _split_lists(lists)
    met = F.count(F.lit(1)).over(Window.partitionBy(*details.columns))
    detailed = lists.join(details, "job_link").withColumn("_lists", met)

    def split(part: DataFrame) -> DataFrame:
        return part.select(*details.columns, F.explode(normalized_skill_set("job_skills")).alias("skill"))

    return split(detailed.filter("_lists = 1")).unionByName(split(detailed.filter("_lists > 1")).distinct())


def posting_skills(postings: DataFrame, skills: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """Distinct (job_link, skill) pairs of the postings delivery.

    ``skills`` is the raw skills delivery, or the pairs themselves as
    written earlier (a table with a ``skill`` column): jobs computing many
    reports derive the pairs once and pass them to every plan.

    Lists are matched to postings before they are split, so the join on
    ``job_link`` sorts a row per list and not one per skill.  It meets each
    posting once, so a link repeated in a large share of the rows is not multiplied.

    ``details`` are distinct rows of (job_link, ...) about these postings, which
    are paired with the skills as in ``skill_pairs``.
    """
    if "skill" in skills.columns:
        pairs = skills.select("job_link", "skill")
        return pairs if details is None else details.join(pairs, "job_link")
    if details is not None:
        return skill_pairs(skills, details)
    return _split_lists(_lists_by_link(skills).join(posting_links(postings), "job_link"))
