"""Column expressions for cleaning free text.

Scraped fields carry stray blanks, tabs, line breaks and no-break spaces.
Every helper here is a built-in Spark expression (regex or string
function), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: ASCII blanks and controls, the C1 next
# line, the no-break space and the Unicode space separators.
_WHITESPACE_RANGES = [
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
]
WHITESPACE = "".join(chr(c) for first, last in _WHITESPACE_RANGES for c in range(first, last + 1))
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in _WHITESPACE_RANGES) + "]"
_WS_RUN = WHITESPACE_CLASS + "+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(c: str | Column) -> Column:
    """Replace every run of white space with a single ASCII space."""
    return F.regexp_replace(_col(c), _WS_RUN, " ")


def strip_ws(c: str | Column) -> Column:
    """Remove white space at both edges; inner text is kept as it is."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def non_blank(c: str | Column) -> Column:
    """The edge-stripped text, or null when nothing but white space is left."""
    s = strip_ws(c)
    return F.when(s != "", s)


def normalize_text(c: str | Column) -> Column:
    """Collapse white space runs, strip the edges and lower-case."""
    return F.lower(strip_ws(collapse_ws(c)))


def empty_to_null(c: str | Column) -> Column:
    """Null for an empty string; every other value unchanged."""
    col = _col(c)
    return F.when(col != "", col)


def is_blank(c: str | Column) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters (0 for null)."""
    s = strip_ws(c)
    return F.when(s.isNull() | (s == ""), F.lit(0)).otherwise(
        F.size(F.split(s, _WS_RUN))
    )


def mentions_word(text: Column, term: Column) -> Column:
    """True when ``term`` occurs in ``text`` with no letter or digit directly
    before or after it.  Both sides are expected to be normalized already."""
    pattern = F.concat(
        F.lit("(?<![\\p{L}\\p{N}])"),
        F.lit("\\Q"),
        F.regexp_replace(term, "\\\\E", "\\\\E\\\\\\\\E\\\\Q"),
        F.lit("\\E(?![\\p{L}\\p{N}])"),
    )
    return F.regexp_like(text, pattern)
