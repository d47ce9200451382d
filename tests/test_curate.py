"""Curation of dirty raw lines: typing, rejection, de-duplication, categories."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tidemark.operators import curate

RAW = ("snapshot string, fetched_at timestamp, date string, open double, high double, low double, "
       "close double, adj_close double, volume double, symbol string, category string")
T1 = dt.datetime(2020, 4, 1, 12, 0, 0)
T2 = dt.datetime(2020, 4, 2, 12, 0, 0)
NAN = float("nan")


# Every raw line below is made up for these tests.
def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def line(snapshot="quotes_20200401_120000.csv", at=T1, date="2020-03-11", o=1.0, h=2.0, low=0.5, c=1.5,
         adj=1.4, vol=1000.0, sym="AAA", category="tech"):
    return (snapshot, at, date, o, h, low, c, adj, vol, sym, category)


def test_later_snapshot_wins_and_ties_break_on_values(spark):
    rows = [
        line(c=1.5), line(snapshot="quotes_20200402_120000.csv", at=T2, c=1.7),
        line(snapshot="quotes_20200402_120000.csv", at=T2, c=1.6, category=None),
    ]
    out = curate.curate_prices(raw(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["close"] == 1.6 and out[0]["category"] == "uncategorized"


def test_dirty_lines_are_rejected_with_first_reason(spark):
    rows = [
        line(date="junk"), line(date="2020-02-30"), line(date=None), line(date="13/05/2019"),
        line(sym=None), line(o=NAN), line(c=None), line(vol=NAN), line(vol=None),
        line(date="2020-03-11 00:00:00+09:00", sym="OK1"), line(adj=None, sym="OK2"),
        line(adj=NAN, sym="OK3"), line(vol=0.0, sym="OK4"), line(date="2020-03-12", o=None, sym=None),
    ]
    df = raw(spark, rows)
    reasons = sorted(r["reason"] for r in curate.rejected_bars(df).collect())
    assert reasons == sorted(["bad_date"] * 4 + ["no_symbol", "no_price", "no_price", "no_volume",
                                                 "no_volume", "no_symbol"])
    kept = {r["symbol"]: r for r in curate.curate_prices(df).collect()}
    assert set(kept) == {"OK1", "OK2", "OK3", "OK4"}
    assert kept["OK1"]["date"] == dt.date(2020, 3, 11)
    assert kept["OK2"]["adj_close"] is None and kept["OK3"]["adj_close"] is None
    assert kept["OK4"]["volume"] == 0
    assert kept["OK1"]["volume"] == 1000 and (kept["OK1"]["year"], kept["OK1"]["month"], kept["OK1"]["day"]) == (2020, 3, 11)


def test_typed_raw_bars_keeps_every_line(spark):
    rows = [line(date="N/A", o=NAN, vol=NAN), line(), line()]
    out = curate.typed_raw_bars(raw(spark, rows)).collect()
    assert len(out) == 3
    bad = [r for r in out if r["date"] == "N/A"][0]
    assert bad["trade_date"] is None and bad["open"] is None and bad["volume"] is None


def test_symbols_are_exact_text(spark):
    rows = [line(sym="AAA"), line(sym="aaa"), line(sym="AAA ")]
    assert curate.curate_prices(raw(spark, rows)).count() == 3


def test_curation_ignores_input_order_and_partitioning(spark, sf001):
    from tidemark.sources import tables

    bars = tables.price_bars(spark, sf001)
    a = curate.curate_prices(bars)
    b = curate.curate_prices(bars.repartition(13).orderBy(F.rand(3)))
    assert_same(spark_rows(b), spark_rows(a))


def test_curation_is_idempotent(spark):
    rows = [line(), line(snapshot="quotes_20200402_120000.csv", at=T2, c=1.8, date="2020-03-12")]
    once = curate.curate_prices(raw(spark, rows), keep_snapshot=True)
    again_raw = once.select(
        "snapshot", F.lit(T1).alias("fetched_at"), F.col("date").cast("string").alias("date"),
        "open", "high", "low", "close", "adj_close", F.col("volume").cast("double").alias("volume"),
        "symbol", "category",
    )
    twice = curate.curate_prices(again_raw, keep_snapshot=True)
    assert_same(spark_rows(twice), spark_rows(once))


def test_latest_snapshot_rows_and_empty_input(spark):
    rows = [line(), line(snapshot="quotes_20200402_120000.csv", at=T2, sym="B")]
    got = curate.latest_snapshot_rows(raw(spark, rows)).collect()
    assert [r["symbol"] for r in got] == ["B"]
    with pytest.raises(Exception) as err:
        curate.latest_snapshot_rows(raw(spark, [])).collect()
    assert "no raw snapshot" in str(err.value)


def test_dedupe_summary_counts_candidates(spark):
    rows = [line(), line(), line(snapshot="quotes_20200402_120000.csv", at=T2), line(date="junk")]
    got = curate.dedupe_summary(raw(spark, rows)).collect()
    assert [(r["snapshot"], r["candidates"], r["snapshots"]) for r in got] == [
        ("quotes_20200402_120000.csv", 3, 2)
    ]
