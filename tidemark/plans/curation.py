"""Jobs over raw snapshots: typing, cleaning, de-duplication, categories, quality."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.operators import categories as cats
from tidemark.operators import curate, overlap, quality
from tidemark.plans.inputs import curated
from tidemark.sinks import history, writers
from tidemark.sources import raw as raw_io
from tidemark.sources import tables
from tidemark.sources.workspace import fresh_dir


def typed_raw_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line with declared types and its parsed trade date."""
    return curate.typed_raw_bars(tables.price_bars(spark, root))


def curate_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Curate all snapshots, overwrite the curated table, and read it back."""
    out = out or f"{fresh_dir(spark, 'curated')}/prices"
    writers.write_curated_prices(curated(spark, root), out)
    return raw_io.read_curated_prices(spark, out)


def restate_adjusted_closes(spark: SparkSession, root: str) -> DataFrame:
    """Curated bars with every symbol's adjusted closes on one basis."""
    return curate.restate_adjusted_closes(tables.price_bars(spark, root))


def quarantine_bad_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the raw lines curation rejects to a quarantine table; read it back."""
    out = out or f"{fresh_dir(spark, 'curated')}/quarantine"
    rejected = curate.rejected_bars(tables.price_bars(spark, root))
    writers.write_quarantine(rejected, out)
    return raw_io.read_quarantine(spark, out)


def dedupe_bars(spark: SparkSession, root: str) -> DataFrame:
    """Per (symbol, date): winning snapshot, candidate rows and distinct snapshots."""
    return curate.dedupe_summary(tables.price_bars(spark, root))


def curate_latest_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Curate only the newest collection run and overwrite the curated table with it."""
    out = out or f"{fresh_dir(spark, 'curated')}/prices"
    latest = curate.latest_snapshot_rows(tables.price_bars(spark, root))
    writers.write_curated_prices(curate.curate_prices(latest), out)
    return raw_io.read_curated_prices(spark, out)


def symbol_categories(spark: SparkSession, root: str) -> DataFrame:
    """One category per listed symbol, the last listing winning."""
    return cats.symbol_categories(tables.symbol_map(spark, root))


def categorised_bars(spark: SparkSession, root: str) -> DataFrame:
    """Curated bars labelled from the category map, symbols listed twice fanned out."""
    return cats.categorised_bars(curated(spark, root), tables.symbol_map(spark, root))


def collect_quotes(spark: SparkSession, root: str, raw_root: str | None = None,
                   taken_at: datetime | None = None) -> DataFrame:
    """Land the provider batches of a run as one CSV snapshot; read the snapshot back."""
    raw_root = raw_root or f"{fresh_dir(spark, 'landing')}/raw"
    taken_at = taken_at or datetime.now(timezone.utc)
    rows = cats.collect_quotes(tables.quote_batches(spark, root), tables.symbol_map(spark, root))
    path = writers.write_raw_snapshot(rows, raw_root, taken_at)
    landed = raw_io.read_raw_snapshots(spark, raw_root).where(
        F.col("snapshot") == path.rsplit("snapshot=", 1)[1]
    )
    return landed.select(
        F.to_date("date").alias("date"), "open", "high", "low", "close", "adj_close", "volume",
        "symbol", "category",
    ).orderBy("symbol", "date")


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_inventory(tables.price_bars(spark, root))


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.bar_revisions(tables.price_bars(spark, root))


def late_bars(spark: SparkSession, root: str, min_lag_days: int = 5) -> DataFrame:
    return quality.late_bars(tables.price_bars(spark, root), min_lag_days)


def suspect_bars(spark: SparkSession, root: str) -> DataFrame:
    return quality.suspect_bars(curated(spark, root))


def category_membership_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return cats.membership_conflicts(curated(spark, root), tables.symbol_map(spark, root))


def raw_category_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return cats.raw_category_mismatches(curated(spark, root), tables.symbol_map(spark, root))


def approx_distinct_symbols_by_run(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_distinct_symbols_by_run(tables.price_bars(spark, root))


def approx_shared_symbols_by_year(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Store summaries of the runs that ``table`` lacks, then estimate the symbols that years share."""
    table = table or f"{fresh_dir(spark, 'summaries')}/symbols"
    overlap.add_runs(spark, tables.price_bars(spark, root), table)
    return overlap.shared_symbols(overlap.read_summaries(spark, table))


def bar_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.bar_coverage(curated(spark, root))


def missing_trading_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_trading_days(curated(spark, root))


DEFAULT_UPSERT_CUTOFF = "2020-01-01T00:00:00Z"


def build_bar_history(spark: SparkSession, root: str, cutoff: str = DEFAULT_UPSERT_CUTOFF, table: str | None = None) -> DataFrame:
    """Store every version of every bar: snapshots fetched before ``cutoff`` first, then the later ones."""
    table = table or f"{fresh_dir(spark, 'history')}/bars"
    raw = tables.price_bars(spark, root)
    at = F.to_timestamp(F.lit(cutoff))
    names = raw.groupBy("snapshot").agg((F.min("fetched_at") < at).alias("early"))
    # Names order the snapshots, so the first load ends before the first later name.
    bound = names.where(~F.col("early")).agg(F.min("snapshot")).first()[0]
    early = F.lit(True) if bound is None else F.col("snapshot") < bound
    history.extend_bar_history(spark, raw.where(early), table)
    history.extend_bar_history(spark, raw.where(~early), table)
    return history.read_bar_history(spark, table)


def upsert_curated_prices(spark: SparkSession, root: str, cutoff: str = DEFAULT_UPSERT_CUTOFF,
                          table: str | None = None) -> DataFrame:
    """Load snapshots fetched before ``cutoff``, then merge the later ones into the table.

    The result equals a full curation of all snapshots, whatever the cutoff.
    """
    from tidemark.sinks import upsert

    table = table or f"{fresh_dir(spark, 'upsert')}/prices"
    raw = tables.price_bars(spark, root)
    at = F.to_timestamp(F.lit(cutoff))
    upsert.merge_snapshots(spark, raw.where(F.col("fetched_at") < at), table)
    upsert.merge_snapshots(spark, raw.where(F.col("fetched_at") >= at), table)
    return upsert.curated_view(upsert.read_stored(spark, table))


def withdraw_collection_runs(spark: SparkSession, root: str, snapshots: DataFrame | None = None, table: str | None = None) -> DataFrame:
    """Take collection runs back out of the maintained table; by default those with rows fetched in 2020 or 2021 (UTC)."""
    from tidemark.sinks import upsert

    raw = tables.price_bars(spark, root)
    if table is None:
        table = f"{fresh_dir(spark, 'withdraw')}/prices"
        upsert.merge_snapshots(spark, raw, table)
    if snapshots is None:
        snapshots = raw.where(F.year(utc_date("fetched_at")).isin(2020, 2021)).select("snapshot")
    return upsert.withdraw_snapshots(spark, raw, table, snapshots)
