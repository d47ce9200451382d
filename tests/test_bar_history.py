"""Versions of bars: their intervals recreate every earlier curated table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tidemark.operators import curate
from tidemark.sinks import history
from tidemark.sources import tables


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_history_recreates_the_table_as_of_any_snapshot(spark, request, dataset, tmp_path):
    raw = tables.price_bars(spark, request.getfixturevalue(dataset)).where("date LIKE '201%' OR date LIKE '202%'").cache()
    names = sorted(r["snapshot"] for r in raw.select("snapshot").distinct().collect())
    table = str(tmp_path / "bars")
    third = len(names) // 3
    for part in (names[:third], names[third : 2 * third], names[third : 2 * third], names[2 * third :], names[:third]):
        history.extend_bar_history(spark, raw.where(F.col("snapshot").isin(part)), table)
    versions = history.read_bar_history(spark, table).cache()
    for name in (names[0], names[third], names[-2], names[-1]):
        expected = curate.curate_prices(raw.where(F.col("snapshot") <= name))
        got = history.bars_as_of(versions, name)
        assert_same(spark_rows(got), spark_rows(expected.select(*got.columns)))


def test_only_changes_start_a_version(spark, tmp_path):
    """Made-up bars: a repeated value, a change to null, a day left out, and a return to the first value."""
    closes = {"s1": 1.0, "s2": 1.0, "s3": None, "s5": 1.0, "s6": 1.0}
    raw = spark.createDataFrame(
        [(s, "2024-01-02", 1.0, 1.0, 1.0, 1.0, adj, 5.0, "AAA", None) for s, adj in closes.items()],
        "snapshot string, date string, open double, high double, low double, close double, adj_close double, volume double, symbol string, category string",
    ).withColumn("fetched_at", F.current_timestamp())
    table = str(tmp_path / "bars")
    for _ in range(2):
        for part in ("s1", "s2", "s3", "s4", "s5", "s6"):
            history.extend_bar_history(spark, raw.where(F.col("snapshot") == part), table)
    got = [(r["version"], r["adj_close"], r["category"], r["valid_from"], r["valid_to"]) for r in history.read_bar_history(spark, table).collect()]
    assert sorted(got) == [(1, 1.0, "uncategorized", "s1", "s3"), (2, None, "uncategorized", "s3", "s5"), (3, 1.0, "uncategorized", "s5", None)]
