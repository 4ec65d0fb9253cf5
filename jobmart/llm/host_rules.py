"""Quality rules judged for documents and for the hosts that they come from.

A document fails if a rule of its own does.  Beyond that, softer signs are
counted for each host: its failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to them, so a host with few documents isn't
judged on chance.  Documents of hosts that mostly fail are dropped as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.storage import stored
from jobmart.llm.words import bound, count_of, worded_lines, words

WINDOW_WORDS = 8


@dataclass(frozen=True)
class RuleLimits:
    min_words: int = 20
    repeated_percent: int = 30
    symbol_percent: int = 10  # symbols to words, a sign of tables and junk
    duplicate_lines: int = 30  # percent of the words that must stand on repeated lines
    host_failure_rate: float = 0.5
    least_prior: float = 5.0  # documents that the prior counts as at least


def repeated_words(tokens: Column) -> Column:
    """How many words lie in an 8-word window that occurs at least twice.

    Windows are compared by hash first, and only texts that have equal hashes
    compare the windows themselves."""

    def of(array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(array) - WINDOW_WORDS)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(array, i + k) for k in range(WINDOW_WORDS)]))
        return F.when(F.size(array) < WINDOW_WORDS, 0).otherwise(
            bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(array)))
        )

    return bound(tokens, of).cast("long")


def _covered(array: Column) -> Column:
    """Words covered by repeated windows: the windows sorted by their text put
    equal ones side by side."""
    starts = F.sequence(F.lit(0), F.size(array) - WINDOW_WORDS)
    windows = F.array_sort(
        F.transform(
            starts,
            lambda i: F.struct(F.array_join(F.slice(array, i + 1, WINDOW_WORDS), " ").alias("words"), i.alias("at")),
        )
    )

    def repeated(w: Column) -> Column:
        same = lambda x, i, step: F.coalesce(F.get(w, i + step)["words"] == x["words"], F.lit(False))
        return F.filter(w, lambda x, i: same(x, i, 1) | F.when(i > 0, same(x, i, -1)).otherwise(False))

    places = bound(windows, lambda w: F.array_sort(F.transform(repeated(w), lambda x: x["at"])))
    return bound(
        places,
        lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
            F.lit(0),
            lambda total, width: total + width,
        ),
    )


def text_counts(documents: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Word, symbol and repetition counts of every whole text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = worded_lines(text)
    return documents.select(
        F.col(id_col),
        F.col(host_col).alias("host"),
        bound(
            words(text),
            lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")),
        ).alias("_w"),
        F.length(F.regexp_replace(text, r"\s+", "")).cast("long").alias("word_chars"),
        count_of(text, r"[#*$%&|<>]").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bound(lines, lambda x: F.size(x)).cast("long").alias("n_lines"),
    ).select(id_col, "host", "_w.*", "word_chars", "n_symbols", "n_dup_lines", "n_lines")


def host_verdicts(judged: DataFrame, limits: RuleLimits) -> DataFrame:
    """(host, failure_rate, host_failed) from documents' ``host`` and ``failed``.

    The beta prior has the mean and variance of the hosts' own rates (method
    of moments over hosts with at least two documents)."""
    hosts = judged.filter("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("k")
    )
    hosts = stored(hosts, "host-failures")
    rate = F.col("k") / F.col("n")
    mean, variance = hosts.filter("n > 1").agg(F.avg(rate), F.var_pop(rate)).first()
    mean = min(max(mean or 0.0, 1e-3), 1 - 1e-3)
    strength = max(mean * (1 - mean) / max(variance or 0.0, 1e-6) - 1, limits.least_prior)
    shrunk = (F.col("k") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", shrunk.alias("failure_rate"), (shrunk > limits.host_failure_rate).alias("host_failed"))


def judge_documents(
    documents: DataFrame,
    limits: RuleLimits = RuleLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Counts and verdicts of every document.

    ``base_failed``: too few words, or too many in repeated 8-word windows.
    ``kept``: it didn't fail so, and neither did its host.  Null texts have no
    words and fail.  Documents without a host are judged by themselves.
    """
    counts = stored(text_counts(documents, id_col, text_col, host_col), "text-counts")
    base = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words")
    )
    signs = (100 * F.col("n_symbols") > limits.symbol_percent * F.col("n_words")) | (
        100 * F.col("n_dup_lines") > limits.duplicate_lines * F.col("n_lines")
    )
    judged = counts.withColumns({"base_failed": base, "failed": base | signs})
    return judged.join(host_verdicts(judged, limits), "host", "left").select(
        id_col,
        "host",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept"),
        "failure_rate",
    )
