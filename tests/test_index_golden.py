"""A hand-worked case that separates the index definitions.

Anchor 2020-03-11, two-day window; category x holds A and B, category y
holds C, which has no bar on the anchor day.  The expected levels were
worked out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import index
from tidemark.operators.events import event_catalog

# Made-up adjusted closes; C has no bar on the anchor day.
PRICES = {
    ("A", "x"): [40, 44, 50, 55, 66],
    ("B", "x"): [80, 96, 100, 110, 99],
    ("C", "y"): [10, 12, None, 20, 25],
}
DAYS = [dt.date(2020, 3, d) for d in (9, 10, 11, 12, 13)]


@pytest.fixture(scope="module")
def curated(spark):
    rows = [
        (sym, day, float(p), cat)
        for (sym, cat), prices in PRICES.items()
        for day, p in zip(DAYS, prices)
        if p is not None
    ]
    return spark.createDataFrame(rows, "symbol string, date date, adj_close double, category string")


def catalog(spark, end=None):
    events = spark.createDataFrame([("Golden", "2020-03-11", 2, end)],
                                   "name string, anchor_date string, window_days int, end_date string")
    return event_catalog(events)


def levels(df):
    return {(r["category"], r["date"].day): r["mean_index"] for r in df.collect()}


def check(actual, expected):
    assert set(actual) == set(expected)
    for key, value in expected.items():
        if value is None:
            assert actual[key] is None, key
        else:
            assert actual[key] == pytest.approx(value, rel=1e-12), key


def test_event_scope(spark, curated):
    totals = index.daily_category_totals(index.priced_windows(curated, catalog(spark)))
    check(levels(index.event_index(totals)), {
        ("x", 9): 120, ("x", 10): 140, ("x", 11): 150, ("x", 12): 165, ("x", 13): 165,
        ("y", 9): 100, ("y", 10): 120, ("y", 12): 200, ("y", 13): 250,
    })


def test_event_baselines(spark, curated):
    totals = index.daily_category_totals(index.priced_windows(curated, catalog(spark)))
    rows = {r["category"]: r for r in index.event_baselines(totals).collect()}
    assert (rows["x"]["baseline_symbol"], rows["x"]["baseline"], rows["x"]["on_anchor"]) == ("A", 50.0, True)
    assert (rows["y"]["baseline_symbol"], rows["y"]["baseline_date"].day, rows["y"]["on_anchor"]) == ("C", 9, False)


def test_phase_scope(spark, curated):
    totals = index.daily_category_totals(index.priced_windows(curated, catalog(spark)),
                                         by=("slug", "phase", "category"))
    check(levels(index.phase_index(totals)), {
        ("x", 9): 150, ("x", 10): 175, ("x", 11): 150, ("x", 12): 150, ("x", 13): 150,
        ("y", 9): 100, ("y", 10): 120, ("y", 12): 100, ("y", 13): 125,
    })


def test_phase_scope_with_end_date(spark, curated):
    totals = index.daily_category_totals(index.priced_windows(curated, catalog(spark, "2020-03-12")),
                                         by=("slug", "phase", "category"))
    check(levels(index.phase_index(totals)), {
        ("x", 9): 150, ("x", 10): 175, ("x", 11): 150, ("x", 12): 165, ("x", 13): 150,
        ("y", 9): 100, ("y", 10): 120, ("y", 12): None, ("y", 13): 125,
    })
    bases = {(r["phase"], r["category"]): r for r in
             index.phase_baselines(totals).collect()}
    assert bases[("during", "y")]["has_anchor"] is True
    assert bases[("during", "y")]["baseline"] is None


def test_symbol_scope(spark, curated):
    windows = index.priced_windows(curated, catalog(spark))
    check(levels(index.symbol_event_index(windows)), {
        ("x", 9): 80, ("x", 10): 92, ("x", 11): 100, ("x", 12): 110, ("x", 13): 115.5,
        ("y", 9): 100, ("y", 10): 120, ("y", 12): 200, ("y", 13): 250,
    })


def test_scaling_a_category_leaves_its_index_unchanged(spark, curated):
    from pyspark.sql import functions as F

    scaled = curated.withColumn(
        "adj_close", F.when(F.col("category") == "x", F.col("adj_close") * 7.5).otherwise(F.col("adj_close"))
    )
    a = levels(index.event_index(index.daily_category_totals(index.priced_windows(curated, catalog(spark)))))
    b = levels(index.event_index(index.daily_category_totals(index.priced_windows(scaled, catalog(spark)))))
    check(b, a)


def test_zero_or_null_baseline_gives_null_index(spark):
    rows = [("A", dt.date(2020, 3, 11), 0.0, "x"), ("A", dt.date(2020, 3, 12), 5.0, "x"),
            ("B", dt.date(2020, 3, 11), None, "y"), ("B", dt.date(2020, 3, 12), 5.0, "y")]
    cur = spark.createDataFrame(rows, "symbol string, date date, adj_close double, category string")
    out = levels(index.event_index(index.daily_category_totals(index.priced_windows(cur, catalog(spark)))))
    assert all(v is None for v in out.values()) and len(out) == 4
