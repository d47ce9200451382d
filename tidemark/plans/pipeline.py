"""The end-to-end pipeline: collect (optional), curate, and cut event windows.

Layout under ``base`` (any local or distributed URI)::

    base/raw/snapshot=<name>/           landed CSV snapshots (kept)
    base/curated/prices/                curated bars (overwritten)
    base/curated/quarantine/reason=/    raw lines curation rejected (overwritten)
    base/curated/event_windows/slug=/phase=/   window rows (per-partition overwrite)
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import categories as cats
from tidemark.operators import curate, events, gaps
from tidemark.sinks import upsert, writers
from tidemark.sources import raw as raw_io
from tidemark.sources.config import read_category_map, read_event_catalog
from tidemark.sources.provider import fetch_daily_bars, fetch_missing_bars

HISTORY_START = "2000-01-01"


def ingest_prices(spark: SparkSession, categories_path: str, provider, start: str = HISTORY_START,
                  end: str | None = None, batch_size: int = 5, concurrency: int = 4,
                  pause_seconds: float = 2.0) -> DataFrame:
    """Category map -> long, categorised raw bars of every listed symbol, sorted.

    A symbol listed twice is requested once and labelled with its last
    listing's category.  The provider is asked here, once per batch of symbols;
    its answers are stored before anything else is done with them.
    """
    end = end or datetime.now(timezone.utc).strftime("%Y-%m-%d")
    listings = read_category_map(spark, categories_path)
    symbols = listings.groupBy("symbol").agg(F.min("position").alias("position"))
    bars = writers.store_collected_rows(
        fetch_daily_bars(symbols, provider, start, end, batch_size, concurrency, pause_seconds)
    )
    labelled = cats.lookup_category(bars, listings)
    return curate.sort_bars(labelled.select(*writers.RAW_FIELDS))


def curate_landed_files(spark: SparkSession, raw_root: str, symbol_map: DataFrame | None, out: str) -> DataFrame:
    """Curate a folder of raw files, with and without categories; overwrite the curated table and read it back."""
    raw = raw_io.read_raw_snapshots(spark, raw_root, mark_labelled=True)
    writers.write_curated_prices(curate.curate_landed(raw, symbol_map), out)
    return raw_io.read_curated_prices(spark, out)


def refresh(spark: SparkSession, base: str, catalog: DataFrame, symbol_map: DataFrame | None = None) -> DataFrame:
    """Curate every snapshot under ``base``/raw and rebuild the event windows.

    Files without a category column are labelled from ``symbol_map``, if given.

    Returns the stored row count of every configured (slug, phase), empty
    ones included.  Each step overwrites whole tables or partitions, so a
    rerun, or a restart after a stop at any point, gives the same result.
    """
    base = base.rstrip("/")
    events.validate_catalog(catalog)
    prices_path = f"{base}/curated/prices"
    windows_path = f"{base}/curated/event_windows"
    stored = curate_landed_files(spark, f"{base}/raw", symbol_map, prices_path)
    raw = raw_io.read_raw_snapshots(spark, f"{base}/raw")
    writers.write_quarantine(curate.rejected_bars(raw), f"{base}/curated/quarantine")
    writers.write_event_windows(events.event_windows(stored, catalog), windows_path, catalog)
    counts = raw_io.read_event_windows(spark, windows_path).groupBy("slug", "phase").agg(
        F.count(F.lit(1)).alias("rows")
    )
    configured = catalog.select("slug", F.explode(F.array(*[F.lit(p) for p in events.PHASES])).alias("phase"))
    return configured.join(counts, ["slug", "phase"], "left").select(
        "slug", "phase", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def run_pipeline(spark: SparkSession, base: str, categories_path: str, events_path: str,
                 provider=None, taken_at: datetime | None = None, **fetch_options) -> DataFrame:
    """Collect a new snapshot when a provider is given, then refresh curated data and windows."""
    catalog = events.event_catalog(read_event_catalog(spark, events_path))
    events.validate_catalog(catalog)
    if provider is not None:
        rows = ingest_prices(spark, categories_path, provider, **fetch_options)
        writers.write_raw_snapshot(rows, f"{base.rstrip('/')}/raw", taken_at or datetime.now(timezone.utc))
    return refresh(spark, base, catalog, curate.usable_category_map(spark, categories_path))


def collect_and_refresh(spark: SparkSession, base: str, quotes: DataFrame, symbol_map: DataFrame,
                        catalog: DataFrame, taken_at: datetime) -> DataFrame:
    """Land collected quotes beside earlier runs, refresh everything, and return the window rows.

    ``quotes`` are wide provider batches.  An invalid catalog or a run without
    rows fails before anything is overwritten.
    """
    events.validate_catalog(catalog)
    rows = cats.collect_quotes(quotes, symbol_map)
    writers.write_raw_snapshot(rows, f"{base.rstrip('/')}/raw", taken_at)
    refresh(spark, base, catalog, symbol_map)
    configured = catalog.select("slug")
    return raw_io.read_event_windows(spark, f"{base.rstrip('/')}/curated/event_windows").join(configured, "slug", "left_semi")


def fill_history_gaps(spark: SparkSession, raw_root: str, table: str, symbol_map: DataFrame, provider, taken_at: datetime,
                      start: str = HISTORY_START, end: str | None = None, batch_size: int = 5, concurrency: int = 4,
                      pause_seconds: float = 2.0) -> DataFrame:
    """Collect only the bars that the incrementally maintained ``table`` lacks; returns the bars added.

    The provider is asked for each listed symbol on the days without a bar.
    Its answers land as one new snapshot, which must be later than all earlier
    ones, and are merged into the table; existing bars stay as they are.  With
    nothing new, no snapshot is written.
    """
    held = upsert.read_stored(spark, table).select("symbol", "date")
    end = end or taken_at.astimezone(timezone.utc).strftime("%Y-%m-%d")
    missing = gaps.missing_ranges(held, symbol_map, start, end)
    bars = cats.lookup_category(fetch_missing_bars(missing, provider, batch_size, concurrency, pause_seconds), symbol_map)
    # A provider may answer with more than it was asked for.
    new = writers.store_collected_rows(bars.select(*writers.RAW_FIELDS).join(held, ["symbol", "date"], "left_anti"))
    if new.isEmpty():
        return spark.createDataFrame([], raw_io.CURATED_SCHEMA)
    landed = writers.land_snapshot(new, raw_root, taken_at).rsplit("/", 1)[1]
    raw = raw_io.read_raw_snapshots(spark, raw_root, entries=[landed])
    upsert.merge_snapshots(spark, raw, table)
    return curate.curate_prices(raw)
