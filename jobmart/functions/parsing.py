"""Typed readings of the scraper's raw text fields.

Raw deliveries keep every field as text.  These expressions turn them into
dates, booleans and instants without throwing on dirty values (ANSI mode is
on in Spark 4, so plain casts would fail the job on the first bad row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart.functions.text import strip_ws

_DATE10 = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INSTANT = (
    "^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})"
    "(\\.[0-9]+)?(([+-])([0-9]{2})(:?([0-9]{2}))?)?\\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date10(c: str | Column) -> Column:
    """The date written in the first ten characters when they form a real
    ``yyyy-mm-dd`` date (whatever follows), else null."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(_DATE10 + "$"), F.try_to_date(head, "yyyy-MM-dd"))


def parse_bool_word(c: str | Column) -> Column:
    """True or false only for the words ``true``/``false`` in any case."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def flag_state(c: str | Column) -> Column:
    """Scraper flag read leniently: ``t``/``true``/``1`` give ``true``,
    ``f``/``false``/``0`` give ``false``, anything else ``unknown``."""
    low = F.lower(strip_ws(c))
    return (
        F.when(low.isin("t", "true", "1"), F.lit("true"))
        .when(low.isin("f", "false", "0"), F.lit("false"))
        .otherwise(F.lit("unknown"))
    )


def is_valid_flag(c: str | Column) -> Column:
    """True when the flag text is one of the accepted spellings."""
    return flag_state(c) != "unknown"


def _instant(seconds: Column, fraction: Column) -> Column:
    return F.struct(seconds.alias("seconds"), fraction.alias("fraction"))


def processed_instant(c: str | Column) -> Column:
    """When a ``last_processed_time`` text says, as (seconds since the epoch in
    UTC, digits of the fraction without trailing zeros).  Such pairs compare like
    the times, however many digits a fraction has.

    Accepts ``yyyy-mm-dd hh:mm:ss`` with an optional fraction and an optional
    ``+hh``, ``+hhmm`` or ``+hh:mm`` offset, or a bare real date read as
    midnight UTC.  Anything else is null, which callers sort below every
    instant.  Pure arithmetic on the parsed parts keeps the result independent
    of the session time zone.
    """
    s = _col(c)
    day = F.regexp_extract(s, _INSTANT, 1)
    hh = F.regexp_extract(s, _INSTANT, 2).cast("long")
    mi = F.regexp_extract(s, _INSTANT, 3).cast("long")
    ss = F.regexp_extract(s, _INSTANT, 4).cast("long")
    fraction = F.rtrim(F.ltrim(F.regexp_extract(s, _INSTANT, 5), F.lit(".")), F.lit("0"))
    sign = F.when(F.regexp_extract(s, _INSTANT, 7) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.regexp_extract(s, _INSTANT, 8)
    off_m = F.regexp_extract(s, _INSTANT, 10)
    offset_sec = sign * (
        F.when(off_h == "", F.lit(0)).otherwise(off_h.cast("long")) * 3600
        + F.when(off_m == "", F.lit(0)).otherwise(off_m.cast("long")) * 60
    )
    parsed_day = F.try_to_date(day, "yyyy-MM-dd")
    seconds = F.unix_date(parsed_day).cast("long") * 86_400 + hh * 3600 + mi * 60 + ss - offset_sec
    time_ok = (
        s.rlike(_INSTANT)
        & parsed_day.isNotNull()
        & (hh < 24)
        & (mi < 60)
        & (ss < 60)
        & (F.when(off_m == "", F.lit(0)).otherwise(off_m.cast("long")) < 60)
    )
    midnight = F.unix_date(F.try_to_date(s, "yyyy-MM-dd")).cast("long") * 86_400
    bare = F.when(s.rlike(_DATE10 + "\\z") & midnight.isNotNull(), _instant(midnight, F.lit("")))
    return F.when(time_ok, _instant(seconds, fraction)).otherwise(bare)
