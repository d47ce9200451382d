"""Readers for the four input tables of an event study.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame; nothing is read until an action runs, so column pruning and
filter push-down reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRICE_BARS = "price_bars"
SYMBOL_MAP = "symbol_map"
WORLD_EVENTS = "world_events"
QUOTE_BATCHES = "quote_batches"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw snapshot lines: snapshot, fetched_at, date text, prices, symbol, category."""
    return read_table(spark, root, PRICE_BARS)


def symbol_map(spark: SparkSession, root: str) -> DataFrame:
    """The category map flattened: position, category, symbol."""
    return read_table(spark, root, SYMBOL_MAP)


def world_events(spark: SparkSession, root: str) -> DataFrame:
    """The event catalog: name, anchor_date, window_days, end_date."""
    return read_table(spark, root, WORLD_EVENTS)


def quote_batches(spark: SparkSession, root: str) -> DataFrame:
    """Wide provider responses of a collection run, values in parallel lists."""
    return read_table(spark, root, QUOTE_BATCHES)
