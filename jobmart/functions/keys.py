"""Reproducible surrogate keys for the star's dimensions.

Keys are computed from the natural key alone, so the fact and every
dimension agree on them across separate writes, a rerun gives the same ids,
and an incremental load keeps the ids of rows that already exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Id of the calendar row for an unknown (null) date.
NULL_DATE_ID = -1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _encode_field(c: Column) -> Column:
    # Length-prefixed text is injective: ("a,b", null) and ("a", "b,") differ.
    return F.coalesce(F.concat(F.char_length(c).cast("string"), F.lit(":"), c), F.lit("N"))


def natural_key_id(*cols: str | Column) -> Column:
    """A non-negative bigint from the first 60 bits of the MD5 of an
    injective encoding of the key columns; nulls are part of the key."""
    encoded = F.concat_ws("|", *[_encode_field(_col(c)) for c in cols])
    return F.conv(F.substring(F.md5(encoded), 1, 15), 16, 10).cast("long")


def date_id(c: str | Column) -> Column:
    """``yyyymmdd`` as a bigint, or ``NULL_DATE_ID`` for a null date."""
    d = _col(c)
    return F.coalesce(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long"),
        F.lit(NULL_DATE_ID).cast("long"),
    )
