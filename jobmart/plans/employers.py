"""Employer names that may be spellings of one employer.

Two names are at most d edits apart only if deleting up to d characters from
each can give the same text.  So every name is looked up by the texts that such
deletions leave, which are hashed, and pairs that meet are checked by their edit
distance.  The work per name depends on its length, not on how many names look
alike in some part, such as "solutions".

Very long names would leave too many texts.  They are cut into d + 1 parts
instead, of which one must be unchanged and at most d places away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import normalize_text
from jobmart.operators.joins import materialize
from jobmart.plans.common import has_link

LONG_NAME = 48


def _without_one(texts: Column) -> Column:
    """The texts, and each of them without any one of its characters."""
    shorter = lambda t: F.transform(
        F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))
    )
    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, shorter))))


def _deletion_keys(max_distance: int) -> Column:
    texts = F.array("name")
    for _ in range(max_distance):
        texts = _without_one(texts)
    return F.transform(texts, lambda t: F.xxhash64(t))


def _part_keys(max_distance: int, shifts: bool) -> Column:
    """Hashes of a name's equal parts; with ``shifts``, of all texts that could be
    such a part of a name up to ``max_distance`` longer or shorter."""
    parts = max_distance + 1
    lengths = range(-max_distance, max_distance + 1) if shifts else [0]
    keys = []
    for change in lengths:
        size = F.floor((F.length("name") + change) / parts).cast("int")
        for part in range(parts):
            for shift in lengths:
                start = size * part + 1 + shift
                keys.append(F.when(start > 0, F.xxhash64(F.lit(part), size, F.substring(F.col("name"), start, size))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def employer_names(*deliveries: DataFrame) -> DataFrame:
    """(name, postings): normalized employer names and their distinct links."""
    rows = deliveries[0].select("company", "job_link")
    for delivery in deliveries[1:]:
        rows = rows.unionByName(delivery.select("company", "job_link"))
    named = rows.select(normalize_text("company").alias("name"), F.when(has_link(), F.col("job_link")).alias("job_link"))
    return named.filter("name <> ''").distinct().groupBy("name").agg(F.count("job_link").alias("postings"))


def name_variants(*deliveries: DataFrame, max_distance: int = 2, min_length: int = 8) -> DataFrame:
    """Pairs of names at most ``max_distance`` insertions, deletions and
    replacements of characters apart, both at least ``min_length`` long."""
    names, _ = materialize(employer_names(*deliveries).filter(F.length("name") >= min_length), "employer-names")
    # A small table that a lot of work is done for.
    names = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name")
    short = names.filter(F.length("name") <= LONG_NAME).select("name", F.explode(_deletion_keys(max_distance)).alias("key"))
    long = names.filter(F.length("name") > LONG_NAME - max_distance)
    parts = long.select("name", F.explode(_part_keys(max_distance, shifts=False)).alias("key"))
    places = long.select("name", F.explode(_part_keys(max_distance, shifts=True)).alias("key"))

    def meeting(left: DataFrame, right: DataFrame) -> DataFrame:
        pairs = left.join(right.select(F.col("name").alias("other"), "key"), "key").filter("name <> other")
        return pairs.select(F.least("name", "other").alias("name_a"), F.greatest("name", "other").alias("name_b"))

    distance = F.levenshtein("name_a", "name_b", max_distance)
    close = (
        meeting(short, short.alias("again"))
        .unionByName(meeting(parts, places))
        .distinct()
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )
    for side in ("a", "b"):
        close = close.join(names.select(F.col("name").alias(f"name_{side}"), F.col("postings").alias(f"postings_{side}")), f"name_{side}")
    return close.select("name_a", "name_b", "distance", "postings_a", "postings_b")
