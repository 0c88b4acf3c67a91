"""The text conversions against plain-Python statements of the same rules, on random text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.functions import parse_day, parse_int_code, parse_long_text

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def expected_int_code(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if INT_MIN <= v <= INT_MAX else None


def expected_long(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if LONG_MIN <= v <= LONG_MAX else None


def expected_day(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T].*)?", t, flags=re.S)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


codes = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{1,12}[ \t]{0,2}\Z"),
    st.text(alphabet=" +-.0123456789xn/a", max_size=8),
)
days = st.one_of(
    st.none(),
    st.from_regex(r"\A[ ]?20[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9:]{0,8})?[ ]?\Z"),
    st.text(alphabet=" -.T0123456789", max_size=14),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(codes, min_size=1, max_size=20))
def test_int_codes(spark_for_hypothesis, values):
    df = spark_for_hypothesis.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_int_code("s")).collect()]
    assert got == [expected_int_code(v) for v in values]
    got_long = [r[0] for r in df.select(parse_long_text("s")).collect()]
    assert got_long == [expected_long(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(days, min_size=1, max_size=20))
def test_days(spark_for_hypothesis, values):
    df = spark_for_hypothesis.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_day("s")).collect()]
    assert got == [expected_day(v) for v in values]
