"""Free-text summary analytics: search, length statistics and skill tagging.

Summary text is compared lower-cased with white-space runs (line breaks
included) made one space.  A word or skill is *mentioned* when it occurs
with neither a letter nor a digit directly before or after it.

Skill tagging avoids testing every skill against every text.  Any maximal
run of letters and digits inside a skill must appear as a whole word of
any text that mentions the skill, so each skill is looked up by the one of
its runs that the fewest texts hold; only the texts with that word are
checked with the exact boundary test.  Skills with no letter or digit at all
are looked up by their first character.  Words travel without their texts,
which join their candidate skills once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import collapse_ws, mentions_word, strip_ws, word_count
from jobmart.operators.joins import checked_broadcast_join, materialize
from jobmart.operators.percentiles import histogram_percentiles
from jobmart.plans.common import has_link, posting_countries, posting_links, posting_skills, skill_pairs
from jobmart.sources.sinks import write_table

_NON_ALNUM = "[^\\p{L}\\p{N}]+"


def normalized_summary(c: str | Column) -> Column:
    """Lower-cased text with every white-space run made one space."""
    return F.lower(collapse_ws(c))


def summary_search(
    summaries: DataFrame, postings: DataFrame, terms: Sequence[str] = ("remote", "python")
) -> DataFrame:
    """Postings with a summary mentioning every term, and their summary count."""
    text = normalized_summary("job_summary")
    matches = F.lit(True)
    for term in terms:
        matches = matches & mentions_word(text, F.lower(collapse_ws(F.lit(term))))
    per_link = summaries.groupBy("job_link").agg(
        F.count(F.lit(1)).alias("summaries"),
        F.max(F.coalesce(matches, F.lit(False))).alias("_any"),
    )
    return (
        per_link.filter("_any")
        .join(posting_links(postings), "job_link", "left_semi")
        .select("job_link", "summaries")
    )


def summary_stats(summaries: DataFrame, postings: DataFrame) -> DataFrame:
    """Per search country: summary rows, postings with summaries, and word
    counts (mean, max, median)."""
    rows = summaries.filter(strip_ws("job_summary") != "").select(
        "job_link", word_count("job_summary").alias("words")
    )
    by_country = rows.join(posting_countries(postings), "job_link")
    stats = by_country.groupBy("country").agg(
        F.count(F.lit(1)).alias("summaries"),
        F.count_distinct("job_link").alias("postings"),
        F.avg("words").alias("mean_words"),
        F.max("words").alias("max_words"),
    )
    median = histogram_percentiles(by_country, ["country"], "words", {"p50_words": 0.5})
    return stats.join(median, "country").select(
        "country",
        "summaries",
        "postings",
        F.col("mean_words").cast("double"),
        F.col("max_words").cast("int"),
        F.col("p50_words").cast("int"),
    )


def skill_vocabulary_links(skills: DataFrame, min_links: int = 5) -> DataFrame:
    """Normalized skills held by at least ``min_links`` distinct links."""
    return (
        skill_pairs(skills.filter(has_link()))
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("links"))
        .filter(F.col("links") >= min_links)
        .select("skill")
    )


def _words(text: str) -> Column:
    return F.filter(F.split(F.col(text), _NON_ALNUM), lambda w: w != "")


def skills_from_summaries(summaries: DataFrame, skills: DataFrame, min_links: int = 5) -> DataFrame:
    """Distinct (job_link, skill) for every known skill a summary mentions.

    The vocabulary is the normalized skills of the skills delivery held by
    at least ``min_links`` links.
    """
    vocabulary, _ = materialize(skill_vocabulary_links(skills, min_links), "vocabulary")
    symbols = vocabulary.filter(F.size(_words("skill")) == 0).select(F.substring("skill", 1, 1).alias("word"), "skill")
    terms = F.array_distinct(_words("text"))
    if not symbols.isEmpty():
        terms = F.array_union(terms, F.split(F.regexp_replace("text", "[\\p{L}\\p{N}]+", ""), ""))
    # Texts are de-duplicated first: the shuffle spreads them over tasks before
    # the costly normalization and word splitting run.  Two texts of a link with
    # the same hash only share their candidates.
    texts, _ = materialize(
        summaries.filter(F.col("job_summary").isNotNull())
        .select("job_link", "job_summary")
        .distinct()
        .select("job_link", normalized_summary("job_summary").alias("text"))
        .select("job_link", F.xxhash64("text").alias("text_hash"), "text", terms.alias("terms")),
        "summary-texts",
    )
    runs = vocabulary.select("skill", F.explode(F.array_distinct(_words("skill"))).alias("word"))
    held = checked_broadcast_join(texts.select(F.explode("terms").alias("word")), runs.select("word").distinct(), "word")
    rarest = (
        runs.join(held.groupBy("word").agg(F.count(F.lit(1)).alias("texts")), "word", "left")
        .groupBy("skill")
        .agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "word"))["word"].alias("word"))
    )
    keyed = rarest.select("word", "skill").unionByName(symbols)
    words = texts.select("job_link", "text_hash", F.explode("terms").alias("word"))
    candidates = (
        checked_broadcast_join(words, keyed, "word")
        .groupBy("job_link", "text_hash")
        .agg(F.collect_set("skill").alias("skills"))
    )
    return (
        texts.select("job_link", "text_hash", "text")
        .join(candidates, ["job_link", "text_hash"])
        .select("job_link", "text", F.explode("skills").alias("skill"))
        .filter(F.contains("text", "skill"))
        .filter(mentions_word(F.col("text"), F.col("skill")))
        .select("job_link", "skill")
        .distinct()
    )


def backfill_skills(
    postings: DataFrame, skills: DataFrame, summaries: DataFrame, min_links: int = 5
) -> DataFrame:
    """Extracted (posting, skill) pairs, completed with skills mentioned in
    the summaries of postings that have no extracted skill."""
    extracted, _ = materialize(posting_skills(postings, skills), "posting-skills")
    missing = posting_links(postings).join(extracted.select("job_link").distinct(), "job_link", "left_anti")
    tagged = skills_from_summaries(summaries.join(missing, "job_link", "left_semi"), skills, min_links)
    return extracted.withColumn("source", F.lit("extracted")).unionByName(
        tagged.withColumn("source", F.lit("summary"))
    )


def write_completed(df: DataFrame, path: str) -> DataFrame:
    """Write the completed (posting, skill) table and read it back."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
