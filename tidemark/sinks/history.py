"""A stored table with every version of every bar, extended by new snapshots alone.

The table only grows: a row is added when a snapshot gives a bar values that differ
from its version before.  When a version ends follows from the next one, so rows are
never changed, and loading a snapshot again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.curate import VALUE_FIELDS, clean_bars, fill_missing_category, keep_latest
from tidemark.sinks.versions import path_exists
from tidemark.sources.workspace import stored_once

VALUES = [*VALUE_FIELDS, "category"]
STORED_SCHEMA = (
    "symbol string, date date, open double, high double, low double, close double, adj_close double, volume long, "
    "category string, valid_from string, year int"
)


def _stored(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(table)


def extend_bar_history(spark: SparkSession, raw: DataFrame, table: str) -> None:
    """Add the versions that the snapshots in ``raw`` bring.

    Snapshots must be loaded in order of their names, any number at a time.
    """
    rows = fill_missing_category(keep_latest(clean_bars(raw), ("symbol", "date", "snapshot")))
    rows = stored_once(
        rows.select("symbol", "date", *VALUES, F.col("snapshot").alias("valid_from"), F.year("date").alias("year")), "versions"
    )
    years = [r["year"] for r in rows.select("year").distinct().collect()]
    # The version that counts for each bar so far; only years that the new bars fall in are read.
    current = _stored(spark, table).where(F.col("year").isin(years)).groupBy("symbol", "date", "year").agg(
        F.max_by(F.struct(*VALUES, "valid_from"), "valid_from").alias("v")
    ).select("symbol", "date", "v.*", "year", F.lit(True).alias("stored"))
    by_bar = Window.partitionBy("symbol", "date")
    before = F.lag(F.struct(*VALUES)).over(by_bar.orderBy("valid_from"))
    known_to = F.max(F.when(F.col("stored"), F.col("valid_from"))).over(by_bar)
    # A snapshot that is loaded again is no later than what it brought the first time.
    later = current.unionByName(rows.withColumn("stored", F.lit(False))).withColumn("known_to", known_to).where(
        "stored OR known_to IS NULL OR valid_from > known_to"
    )
    new = later.withColumn("before", before).where(~F.col("stored") & ~F.col("before").eqNullSafe(F.struct(*VALUES)))
    new.select("symbol", "date", *VALUES, "valid_from", "year").hint("rebalance", "year").write.mode("append").partitionBy("year").parquet(table)


def read_bar_history(spark: SparkSession, table: str) -> DataFrame:
    """Every version: symbol, date, version (from 1), the values, valid_from and valid_to (NULL for the current one)."""
    by_bar = Window.partitionBy("symbol", "date").orderBy("valid_from")
    return _stored(spark, table).select(
        "symbol", "date", F.row_number().over(by_bar).alias("version"), *VALUES,
        "valid_from", F.lead("valid_from").over(by_bar).alias("valid_to"),
    )


def bars_as_of(history: DataFrame, snapshot: str) -> DataFrame:
    """The bars as a curation of all snapshots up to ``snapshot`` had them."""
    valid = (F.col("valid_from") <= snapshot) & (F.col("valid_to").isNull() | (F.col("valid_to") > snapshot))
    return history.where(valid).select("symbol", "date", *VALUES)
