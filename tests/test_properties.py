"""Property tests: the column rules agree with plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import leading_date, slugify

ALPHABET = st.sampled_from(list("aZ09 -_/().,:'Ééçãõñü") + ["İ", "ß", "Σ", "😀", "\t", "漢"])


def python_slug(name: str) -> str:
    return re.sub(r"[^a-z0-9_-]", "-", name.lower())


def python_leading_date(text: str | None):
    if text is None or not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(int(text[0:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


date_texts = st.one_of(
    st.none(),
    st.text(ALPHABET, max_size=12),
    st.builds(
        lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
        st.sampled_from(["", " 00:00:00", " 00:00:00+09:00", "T12:00:00Z", "x", "/"]),
    ),
    st.builds(lambda d, m, y: f"{d:02d}/{m:02d}/{y:04d}", st.integers(1, 31), st.integers(1, 12),
              st.integers(1990, 2030)),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=60))
def test_leading_date_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", leading_date("t").alias("d")).collect()}
    assert got == {i: python_leading_date(t) for i, t in enumerate(texts)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=20), min_size=1, max_size=40))
def test_slug_matches_python_rule(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = {r["i"]: r["s"] for r in df.select("i", slugify(F.col("n")).alias("s")).collect()}
    assert got == {i: python_slug(n) for i, n in enumerate(names)}
