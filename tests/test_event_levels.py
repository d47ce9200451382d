"""Baselines, recoveries and point-in-time bars around an event, worked out by hand on made-up bars."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import curate, events, index

CATALOG = "name string, anchor_date string, window_days int, end_date string"
RAW = (
    "snapshot string, fetched_at timestamp, date string, open double, high double, low double, close double, "
    "adj_close double, volume double, symbol string, category string"
)


def raw_bars(spark, rows):
    """Raw lines from (run day and bar day in March 2020, symbol, price, category)."""
    lines = []
    for run, day, symbol, price, category in rows:
        at = dt.datetime(2020, 3, run, 12, tzinfo=dt.timezone.utc)
        lines.append((f"quotes_202003{run:02d}_120000.csv", at, f"2020-03-{day:02d}", 1.0, 1.0, 1.0, price, price, 5.0, symbol, category))
    return spark.createDataFrame(lines, RAW)


def one_event(spark, anchor="2020-03-10", days=5):
    return events.event_catalog(spark.createDataFrame([("Shock", anchor, days, None)], CATALOG))


def windows(spark, rows):
    return index.priced_windows(curate.curate_prices(raw_bars(spark, rows)), one_event(spark))


def test_recovery_counts_days_from_the_anchor(spark):
    falls = [(30, d, "A", p, "back") for d, p in [(9, 8.0), (10, 10.0), (11, 9.0), (12, 9.5), (14, 10.0)]]
    stays = [(30, d, "B", p, "down") for d, p in [(10, 10.0), (12, 9.0), (13, 9.9)]]
    never = [(30, d, "C", p, "up") for d, p in [(8, 4.0), (11, 5.0)]]
    zero = [(30, d, "D", p, "zero") for d, p in [(10, 0.0), (11, 5.0)]]
    totals = index.daily_category_totals(windows(spark, falls + stays + never + zero))
    got = {r["category"]: tuple(r)[2:] for r in index.recovery_days(totals).collect()}
    day = lambda d: dt.date(2020, 3, d)
    assert got == {
        "back": (100.0, day(11), day(14), 4),
        "down": (100.0, day(12), None, None),
        "up": (100.0, None, None, None),
        "zero": (None, None, None, None),
    }


def test_symbol_baselines_prefer_the_anchor_day(spark):
    rows = windows(spark, [(30, 9, "A", 8.0, "c"), (30, 10, "A", 10.0, "c"), (30, 12, "B", 3.0, "c"), (30, 13, "B", 4.0, "c")])
    got = sorted(tuple(r) for r in index.symbol_event_baselines(rows).collect())
    assert got == [("shock", "A", dt.date(2020, 3, 10), 10.0, True), ("shock", "B", dt.date(2020, 3, 12), 3.0, False)]


def test_bars_as_known_ignore_later_runs(spark):
    raw = raw_bars(spark, [
        (8, 6, "A", 1.0, None), (9, 6, "A", 2.0, None), (10, 6, "A", 3.0, "c"),  # revised on the anchor day
        (9, 7, "A", 4.0, "c"), (12, 7, "A", 4.0, "c"),  # fetched again, unchanged
        (10, 8, "A", 5.0, "c"),  # first fetched too late
    ])
    got = sorted((r["date"].day, r["snapshot"], r["close"], r["category"], r["revised"]) for r in events.bars_as_known(raw, one_event(spark)).collect())
    assert got == [
        (6, "quotes_20200309_120000.csv", 2.0, "uncategorized", True),
        (7, "quotes_20200309_120000.csv", 4.0, "c", False),
    ]
