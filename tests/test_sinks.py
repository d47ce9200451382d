"""Writers: event-window partitions, reruns, curated layout, snapshot round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tidemark.operators import categories, curate, events
from tidemark.sinks import writers
from tidemark.sources import raw as raw_io
from tidemark.sources import tables

SCHEMA = "name string, anchor_date string, window_days int, end_date string"


# Made-up curated bars: one symbol, one bar per day.
def curated_rows(spark, days):
    rows = [("S1", d, 1.0, 1.0, 1.0, 1.0, 1.0, 10, "c", d.year, d.month, d.day) for d in days]
    return spark.createDataFrame(rows, raw_io.CURATED_SCHEMA)


def test_rerun_clears_phases_that_became_empty_and_keeps_other_events(spark):
    root = tempfile.mkdtemp(prefix="windows-")
    days = [dt.date(2020, 3, 1) + dt.timedelta(days=i) for i in range(20)]
    first = events.event_catalog(spark.createDataFrame(
        [("Keep", "2020-03-05", 2, None), ("Move", "2020-03-10", 2, None)], SCHEMA))
    cur = curated_rows(spark, days)
    writers.write_event_windows(events.event_windows(cur, first), root, first)
    before = raw_io.read_event_windows(spark, root)
    assert before.where("slug = 'move'").count() == 5
    # The second run only configures 'move', now anchored where no bars exist.
    second = events.event_catalog(spark.createDataFrame([("Move", "2021-03-10", 2, None)], SCHEMA))
    writers.write_event_windows(events.event_windows(cur, second), root, second)
    after = raw_io.read_event_windows(spark, root)
    assert after.where("slug = 'move'").count() == 0
    assert after.where("slug = 'keep'").count() == before.where("slug = 'keep'").count() == 5
    assert raw_io.read_event_windows(spark, root, slug="keep", phase="pre").count() == 2


def test_curated_table_keeps_each_symbol_in_one_file(spark, sf001):
    path = tempfile.mkdtemp(prefix="curated-") + "/prices"
    cur = curate.curate_prices(tables.price_bars(spark, sf001))
    writers.write_curated_prices(cur, path)
    per_symbol = (
        spark.read.parquet(path).select("symbol", F.input_file_name().alias("f"))
        .groupBy("symbol").agg(F.count_distinct("f").alias("files"))
    )
    assert per_symbol.where("files > 1").count() == 0
    assert_same(spark_rows(raw_io.read_curated_prices(spark, path)), spark_rows(cur))


def test_raw_snapshot_round_trip(spark, sf001):
    rows = categories.collect_quotes(tables.quote_batches(spark, sf001), tables.symbol_map(spark, sf001))
    root = tempfile.mkdtemp(prefix="raw-") + "/raw"
    path = writers.write_raw_snapshot(rows, root, dt.datetime(2024, 1, 5, 9, 30, tzinfo=dt.timezone.utc))
    assert path.endswith("snapshot=quotes_20240105_093000.csv")
    back = raw_io.read_raw_snapshots(spark, root)
    first = back.first()
    assert first["fetched_at"] == dt.datetime(2024, 1, 5, 9, 30)
    got = back.select(F.to_date("date"), "open", "high", "low", "close", "adj_close", "volume", "symbol", "category")
    assert_same(spark_rows(got), spark_rows(rows))
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert files, "a CSV file with a header is written"
    with open(os.path.join(path, sorted(files)[0])) as fh:
        assert fh.readline().strip() == "date,open,high,low,close,adj_close,volume,symbol,category"


def test_empty_collection_run_fails(spark, sf001):
    rows = categories.collect_quotes(tables.quote_batches(spark, sf001), tables.symbol_map(spark, sf001))
    with pytest.raises(ValueError):
        writers.write_raw_snapshot(rows.limit(0), tempfile.mkdtemp(), dt.datetime.now(dt.timezone.utc))


def test_snapshots_with_other_column_orders_are_aligned_by_name(spark):
    root = tempfile.mkdtemp(prefix="raw-") + "/raw"
    # Made-up snapshots: one in the collector's layout, one from another tool
    # with reordered, provider-style headers and no category column.
    first = os.path.join(root, "snapshot=quotes_20200401_120000.csv")
    second = os.path.join(root, "snapshot=quotes_20200402_120000.csv")
    os.makedirs(first)
    os.makedirs(second)
    with open(os.path.join(first, "part-0.csv"), "w") as fh:
        fh.write("date,open,high,low,close,adj_close,volume,symbol,category\n")
        fh.write("2020-03-11,1.0,2.0,0.5,1.5,1.4,1000.0,AAA,tech\n")
    with open(os.path.join(second, "part-0.csv"), "w") as fh:
        fh.write("symbol,Volume,Close,Date,Open,High,Low,Adj Close\n")
        fh.write("BBB,2000,3.5,2020-03-12,3.0,4.0,2.5,3.4\n")
    got = {r["symbol"]: r for r in raw_io.read_raw_snapshots(spark, root).collect()}
    assert (got["AAA"]["close"], got["AAA"]["volume"], got["AAA"]["category"]) == (1.5, 1000.0, "tech")
    b = got["BBB"]
    assert (b["date"], b["open"], b["close"], b["adj_close"], b["volume"], b["category"]) == (
        "2020-03-12", 3.0, 3.5, 3.4, 2000.0, None)
    assert b["fetched_at"] == dt.datetime(2020, 4, 2, 12, 0)


def test_reading_one_event_phase_prunes_partitions(spark):
    root = tempfile.mkdtemp(prefix="windows-")
    days = [dt.date(2020, 3, 1) + dt.timedelta(days=i) for i in range(20)]
    cat = events.event_catalog(spark.createDataFrame(
        [("Keep", "2020-03-05", 2, None), ("Other", "2020-03-10", 2, None)], SCHEMA))
    cur = curated_rows(spark, days)
    writers.write_event_windows(events.event_windows(cur, cat), root, cat)
    one = raw_io.read_event_windows(spark, root, slug="keep", phase="post")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "keep" in plan.split("PartitionFilters")[1]
    assert sorted(r["date"].day for r in one.collect()) == [6, 7]
