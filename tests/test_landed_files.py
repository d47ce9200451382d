"""Landing and reading snapshots keeps every row and its exact text; bad catalogs fail early."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.operators import curate, events, summaries
from tidemark.plans import pipeline
from tidemark.sinks import writers
from tidemark.sources import raw


def test_text_survives_and_flat_files_are_read(spark, tmp_path):
    # Made-up bars whose symbols differ only by outer spaces.
    rows = spark.createDataFrame(
        [("2024-01-05", 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, s, "tech") for s in (" AAA ", "AAA")],
        "date string, open double, high double, low double, close double, adj_close double, volume double, symbol string, category string",
    )
    writers.write_raw_snapshot(rows, str(tmp_path), datetime(2024, 1, 6, tzinfo=timezone.utc))
    (tmp_path / "quotes_20240107_000000.csv").write_text("symbol,Date,Open,High,Low,Close,Adj Close,Volume\nBBB,2024-01-05,1,2,1,2,2,7\n")
    found = {(r["snapshot"], r["symbol"]) for r in raw.read_raw_snapshots(spark, str(tmp_path)).collect()}
    assert found == {
        ("quotes_20240106_000000.csv", " AAA "), ("quotes_20240106_000000.csv", "AAA"), ("quotes_20240107_000000.csv", "BBB"),
    }


@pytest.mark.parametrize("rows", [
    [("One", "2020-01-01", None, None), ("one", "2021-01-01", None, None)],
    [(None, "2020-01-01", None, None)],
    [("One", "2020-13-01", None, None)],
    [("One", "2020-01-01", None, "soon")],
])
def test_a_bad_catalog_fails_at_once(spark, rows):
    table = spark.createDataFrame(rows, "name string, anchor_date string, window_days int, end_date string")
    with pytest.raises(Exception):
        events.validate_catalog(events.event_catalog(table))


def test_drawdown_after_a_level_of_zero(spark):
    series = spark.sql("select 'e' slug, 'c' category, date'2024-01-01' + i date, double(array(0, 100, 50)[i]) mean_index from range(3) t(j) lateral view explode(array(int(j))) x as i")
    assert summaries.index_drawdowns(series).first()["max_drawdown"] == 0.5


def test_files_without_categories_are_labelled_from_the_map(spark, tmp_path):
    # Made-up files: one with the column, though empty, and one without it in its own folder.
    raw = tmp_path / "raw"
    (raw / "snapshot=quotes_20240107_000000.csv").mkdir(parents=True)
    (raw / "quotes_20240106_000000.csv").write_text("date,open,high,low,close,adj_close,volume,symbol,category\n2024-01-05,1,2,1,2,2,7,AAA,\n")
    (raw / "snapshot=quotes_20240107_000000.csv" / "part-0.csv").write_text(
        "symbol,Date,Open,High,Low,Close,AdjClose,Volume\nAAA,2024-01-06,1,2,1,2,2,7\n AAA,2024-01-06,1,2,1,2,2,7\n"
    )
    listings = spark.createDataFrame([(0, "tech", "AAA"), (1, "banks", "AAA")], "position long, category string, symbol string")

    def labels(symbol_map):
        rows = pipeline.curate_landed_files(spark, str(raw), symbol_map, str(tmp_path / "prices")).collect()
        return sorted((r["symbol"], r["day"], r["category"]) for r in rows)

    assert labels(listings) == [(" AAA", 6, "uncategorized"), ("AAA", 5, "uncategorized"), ("AAA", 6, "banks"), ("AAA", 6, "tech")]
    assert labels(None) == [(" AAA", 6, "uncategorized"), ("AAA", 5, "uncategorized"), ("AAA", 6, "uncategorized")]


def test_adjusted_closes_share_the_basis_of_the_last_day(spark):
    # Made-up runs: the second adjusts the first days by a half, the third knows only the last day.
    rows = [
        ("run1", "2024-01-01", 10.0, 10.0), ("run1", "2024-01-02", 12.0, 12.0),
        ("run2", "2024-01-02", 12.0, 6.0), ("run2", "2024-01-03", 8.0, 8.0),
        ("run3", "2024-01-04", 9.0, None),
    ]
    bars = spark.createDataFrame(rows, "snapshot string, date string, close double, adj_close double").selectExpr(
        "snapshot", "timestamp'2024-02-01' fetched_at", "date", "close open", "close high", "close low", "close",
        "adj_close", "5D volume", "'AAA' symbol", "'tech' category",
    )
    tripled = F.when(F.col("snapshot") == "run2", F.col("adj_close") * 3).otherwise(F.col("adj_close"))
    for scaled in (bars, bars.withColumn("adj_close", tripled)):
        found = {r["day"]: r["adj_close"] for r in curate.restate_adjusted_closes(scaled).collect()}
        assert found == pytest.approx({1: 5.0, 2: 6.0, 3: 8.0, 4: 9.0})
        assert found[4] == 9.0
