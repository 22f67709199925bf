"""Property checks of the column parsers against plain Python."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketflow.functions import category_level, parse_whole_number

NUMBER_TEXT = st.one_of(
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
    st.integers(min_value=-(10**6), max_value=10**6).map(lambda i: f"{i}.0"),
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-1e6, max_value=1e6).map(str),
    st.integers(min_value=1, max_value=9).map(lambda i: f"{i}.2E1"),
    st.sampled_from(["x", "", "NaN", "12.5", "1e3", "-0", "  7 ", "3000000000", "9223372036854775808"]),
)


def _python_whole(text: str, lo: int, hi: int):
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    i = int(d)
    return i if lo <= i <= hi else None


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=60))
def test_whole_numbers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_whole_number("t", "int").alias("i"), parse_whole_number("t", "bigint").alias("b")).collect()
    for r in rows:
        assert r.i == _python_whole(r.t, -(2**31), 2**31 - 1), r
        assert r.b == _python_whole(r.t, -(2**63), 2**63 - 1), r


CODES = st.one_of(
    st.none(),
    st.lists(st.text(alphabet="abcz.é ", max_size=6), min_size=1, max_size=4).map(".".join),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(CODES, min_size=1, max_size=60))
def test_category_levels_match_python(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    rows = df.select("c", category_level("c", 1).alias("l1"), category_level("c", 2).alias("l2")).collect()
    for r in rows:
        parts = r.c.split(".") if r.c is not None else None
        assert r.l1 == (parts[0] if parts else None), r
        assert r.l2 == (parts[1] if parts and len(parts) > 1 else None), r
