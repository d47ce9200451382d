"""Catalog validation, phase ranges, chart ranges and overlapping events."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from tidemark.operators import events

SCHEMA = "name string, anchor_date string, window_days int, end_date string"


# Catalog rows in these tests are made up.
def cat(spark, rows):
    return events.event_catalog(spark.createDataFrame(rows, SCHEMA))


def test_slug_keeps_every_character_position(spark):
    rows = cat(spark, [("Eleição Geral (1996)", "1996-11-05", None, None),
                       ("  Storm / Peak ", "2017-09-06", 40, "")]).collect()
    got = {r["name"]: r for r in rows}
    assert got["Eleição Geral (1996)"]["slug"] == "elei--o-geral--1996-"
    assert got["Eleição Geral (1996)"]["window_days"] == 60
    assert got["  Storm / Peak "]["slug"] == "--storm---peak-"
    assert got["  Storm / Peak "]["end_date"] == dt.date(2017, 9, 6)


@pytest.mark.parametrize("rows,message", [
    ([("A B", "2020-01-01", 5, None), ("a-b", "2020-02-01", 5, None)], "share the slug"),
    ([(None, "2020-01-01", 5, None)], "has no name"),
    ([("x", "2020-02-30", 5, None)], "invalid anchor_date"),
    ([("x", "2020-01-01", 5, "01/02/2020")], "invalid end_date"),
])
def test_invalid_catalog_fails_whole_job(spark, rows, message):
    with pytest.raises((PySparkException, CapturedException)) as err:
        cat(spark, rows).collect()
    assert message in str(err.value)


def test_phase_bounds_and_empty_ranges(spark):
    rows = cat(spark, [("zero", "2020-03-11", 0, None), ("backwards", "2020-03-11", 3, "2020-03-08")])
    got = {(r["slug"], r["phase"]): r for r in events.phase_bounds(rows).collect()}
    assert got[("zero", "pre")]["empty"] and got[("zero", "post")]["empty"]
    assert not got[("zero", "during")]["empty"]
    assert got[("backwards", "during")]["empty"]
    assert got[("backwards", "post")]["start_date"] == dt.date(2020, 3, 12)
    assert got[("backwards", "pre")]["start_date"] == dt.date(2020, 3, 8)


def test_report_ranges(spark):
    rows = cat(spark, [("a", "2020-03-11", 60, None), ("b", "2020-03-01", 60, "2020-04-30")])
    got = {r["slug"]: (r["range_start"], r["range_end"]) for r in events.report_ranges(rows).collect()}
    assert got["a"] == (dt.date(2020, 2, 1), dt.date(2020, 4, 30))
    assert got["b"] == (dt.date(2020, 1, 1), dt.date(2020, 6, 30))


def test_overlapping_events_match_brute_force(spark):
    specs = [("e1", "2020-01-15", 10, None), ("e2", "2020-01-30", 5, None), ("e3", "2020-03-01", 0, None),
             ("e4", "2020-02-20", 30, "2020-02-25"), ("e5", "2019-12-01", 200, None),
             ("e6", "2021-01-01", 0, "2020-12-01")]
    catalog = cat(spark, specs)
    got = {(r["slug_a"], r["slug_b"]): (r["overlap_start"], r["overlap_end"], r["days"])
           for r in events.overlapping_events(catalog).collect()}
    spans = {}
    for r in events.phase_bounds(catalog).where("NOT empty").collect():
        s, e = spans.get(r["slug"], (r["start_date"], r["end_date"]))
        spans[r["slug"]] = (min(s, r["start_date"]), max(e, r["end_date"]))
    expected = {}
    for a, b in itertools.combinations(sorted(spans), 2):
        s, e = max(spans[a][0], spans[b][0]), min(spans[a][1], spans[b][1])
        if s <= e:
            expected[(a, b)] = (s, e, (e - s).days + 1)
    assert got == expected


def test_windows_equal_one_date_filter_per_phase(spark):
    days = [dt.date(2020, 3, 1) + dt.timedelta(days=i) for i in range(30)]
    prices = spark.createDataFrame([("S", d, 1.0, "c") for d in days],
                                   "symbol string, date date, adj_close double, category string")
    catalog = cat(spark, [("ev", "2020-03-11", 3, "2020-03-15"), ("other", "2020-03-12", 1, None)])
    rows = events.window_rows(prices, catalog).collect()
    got = sorted((r["slug"], r["phase"], r["date"]) for r in rows)
    expected = []
    for b in events.phase_bounds(catalog).collect():
        expected += [(b["slug"], b["phase"], d) for d in days if b["start_date"] <= d <= b["end_date"]]
    assert got == sorted(expected)
