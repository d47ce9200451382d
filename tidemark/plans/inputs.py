"""Shared first steps of the jobs: curated prices, the catalog, window rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import curate, events, index
from tidemark.operators.returns import daily_returns
from tidemark.sources import tables


def curated(spark: SparkSession, root: str) -> DataFrame:
    """Curated prices computed from every raw snapshot of ``root``."""
    return curate.curate_prices(tables.price_bars(spark, root))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """The validated, keyed event catalog of ``root``."""
    return events.event_catalog(tables.world_events(spark, root))


def windows(spark: SparkSession, root: str) -> DataFrame:
    """Window rows with price and anchor, for the index jobs."""
    return index.priced_windows(curated(spark, root), catalog(spark, root))


def returns(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns(curated(spark, root))
