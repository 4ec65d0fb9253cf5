"""Column functions agree with plain-Python statements of the same rules on
random text, including tabs, line breaks, no-break and other Unicode spaces."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jobmart.functions.parsing import parse_bool_word, parse_date10, processed_instant
from jobmart.functions.skills import normalize_skill, normalized_skill_set
from jobmart.functions.text import word_count

SPACES = " \t\n\r\x0b\x0c\x85\xa0  　"
WS = "[" + re.escape(SPACES + "\x1c\x1d\x1e\x1f              ") + "]+"

text = st.text(alphabet=st.sampled_from(list("abcAB,.é-") + list(SPACES)), max_size=30)


def py_normalize(token: str) -> str:
    return re.sub(WS, " ", token).strip(" ").lower()


def py_skill_set(t: str | None):
    if t is None or t == "":
        return None
    out = []
    for tok in t.split(","):
        s = py_normalize(tok)
        if s and s not in out:
            out.append(s)
    return out


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr).collect()]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(text, min_size=1, max_size=20))
def test_skill_normalization_matches_python(spark, values):
    assert _eval(spark, values, normalize_skill("t")) == [py_normalize(v) for v in values]
    assert _eval(spark, values, normalized_skill_set("t")) == [py_skill_set(v) for v in values]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(text, min_size=1, max_size=20))
def test_word_count_matches_python(spark, values):
    assert _eval(spark, values, word_count("t")) == [len(re.sub(WS, " ", v).split()) for v in values]


dates = st.one_of(
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)).map(str),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9:.+]{0,20})?\Z"),
    st.sampled_from(["pending", "", "30/12/2023", "2024-02-30", "2024-2-3", "2024-01-21T07:00:00"]),
)


def py_date10(v: str):
    head = v[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dates, min_size=1, max_size=20))
def test_date_prefix_parsing_matches_python(spark, values):
    assert _eval(spark, values, parse_date10("t")) == [py_date10(v) for v in values]


INSTANT = re.compile(
    r"([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(([+-])([0-9]{2})(:?([0-9]{2}))?)?"
)


def py_instant(v: str):
    m = INSTANT.fullmatch(v)
    if m:
        try:
            day = dt.date.fromisoformat(m.group(1))
        except ValueError:
            day = None
        hh, mi, ss = int(m.group(2)), int(m.group(3)), int(m.group(4))
        off_m = int(m.group(10) or 0)
        if day and hh < 24 and mi < 60 and ss < 60 and off_m < 60:
            sign = -1 if m.group(7) == "-" else 1
            offset = sign * (int(m.group(8) or 0) * 3600 + off_m * 60)
            frac = (m.group(5) or "").lstrip(".").rstrip("0")
            days = (day - dt.date(1970, 1, 1)).days
            return days * 86_400 + hh * 3600 + mi * 60 + ss - offset, frac
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            return (dt.date.fromisoformat(v) - dt.date(1970, 1, 1)).days * 86_400, ""
        except ValueError:
            return None
    return None


instants = st.one_of(
    st.builds(
        lambda d, h, m, s, f, o: f"{d} {h:02d}:{m:02d}:{s:02d}{f}{o}",
        st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31)),
        st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
        st.sampled_from(["", ".5", ".256481", ".123456789"]),
        st.sampled_from(["", "+00", "-08", "+05:30", "+0530", "+02:75"]),
    ),
    dates,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(instants, min_size=1, max_size=20))
def test_processed_instant_matches_python(spark, values):
    assert _eval(spark, values, processed_instant("t")) == [py_instant(v) for v in values]


def test_bool_words_only(spark):
    values = ["true", "FALSE", "True", "t", "1", " true", "", None]
    assert _eval(spark, values, parse_bool_word("t")) == [True, False, True, None, None, None, None, None]
