"""Column functions against plain-Python statements of their rules, on generated
inputs. Each generated batch is evaluated in one Spark job."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from soundreel.functions import artist_string, credit_pieces, is_valid_iso_date, release_year, title_key

DATE_TEXT = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.text(alphabet="0123456789- /T:", max_size=12),
)

CREDIT_TEXT = st.text(alphabet="ab ,.Jé", max_size=20)

TITLE_TEXT = st.text(alphabet="abcXYZ ÉéßİΣσςΑΛΟΓ,'", max_size=15)


def _expected_year(text):
    return dt.date.fromisoformat(text).year if is_valid_iso_date(text) else None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), DATE_TEXT), min_size=1, max_size=40))
def test_release_year_is_strict(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(release_year("d")).collect()]
    assert got == [None if t is None else _expected_year(t) for t in texts]


@settings(max_examples=8, deadline=None)
@given(st.lists(CREDIT_TEXT, min_size=1, max_size=40))
def test_credit_pieces_split_at_every_comma(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    got = [list(r[0]) for r in df.select(credit_pieces("a")).collect()]
    assert got == [[p.strip(" ") for p in t.split(",")] for t in texts]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(alphabet="ab, ", max_size=4)),
                                                max_size=5)), min_size=1, max_size=30))
def test_artist_string_joins_non_empty_names(spark, lists):
    df = spark.createDataFrame([(v,) for v in lists], "names array<string>")
    got = [r[0] for r in df.select(artist_string("names")).collect()]
    assert got == [", ".join(n for n in (v or []) if n) for v in lists]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), TITLE_TEXT), min_size=1, max_size=40))
def test_title_key_is_unicode_default_lower_case(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(title_key("t")).collect()]
    assert got == [None if t is None else t.lower() for t in titles]
