"""Words and lines of whole texts, as column expressions.

A word is a run of characters other than the six ASCII white-space ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row, also where
    ``body`` uses it inside the lambda of an array function."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")


def first_words(text: Column, n_words: Column) -> Column:
    """A text up to the end of its ``n_words``-th word, white space unchanged."""
    return F.array_join(F.slice(F.split(text, r"(?<=\S)(?=\s)"), F.lit(1), n_words.cast("int")), "")


def worded_lines(text: Column) -> Column:
    """The lines (split at newlines) that hold at least one word, unchanged."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"\S"))


def count_of(text: Column, char_class: str) -> Column:
    """How many characters of a text belong to a regular-expression class."""
    kept = F.regexp_replace(text, f"{char_class}+", "")
    return F.coalesce(F.length(text) - F.length(kept), F.lit(0)).cast("long")
