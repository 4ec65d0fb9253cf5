"""Skill list expressions.

A raw skills field is one comma-separated text.  The star keeps the raw
tokens (``split_skills``); demand analytics compare normalized skills, where
case and spacing never matter (``normalize_skill``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.functions.text import collapse_ws, normalize_text


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_skills(c: str | Column) -> Column:
    """Split at every comma, keeping tokens exactly as written (edge blanks,
    case, repeats and empty tokens).  Null or empty text gives a null array."""
    col = _col(c)
    return F.when(col != "", F.split(col, ",", -1))


def normalize_skill(c: str | Column) -> Column:
    """The comparable form of a raw token: white-space runs made one space,
    edges trimmed, lower-cased.  Empty means the token carries no skill."""
    return normalize_text(c)


def normalized_skill_set(c: str | Column) -> Column:
    """Distinct non-empty normalized skills of one raw skills text.

    White space is collapsed and letters lower-cased once for the whole
    text; after that every token's edge white space is at most one ASCII
    space, so a plain ``trim`` finishes the normalization of each token.
    """
    text = F.lower(collapse_ws(_col(c)))
    tokens = F.transform(F.split(text, ",", -1), lambda t: F.trim(t))
    return F.when(_col(c) != "", F.array_distinct(F.filter(tokens, lambda t: t != "")))
