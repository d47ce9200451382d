"""Writers for raw snapshots, the curated table and the event windows.

Layout under a base path (any local or distributed URI):

* ``raw/snapshot=<name>/``        one landed CSV snapshot per folder
* ``curated/prices/``             curated bars, each symbol's rows in one file
* ``curated/quarantine/``         raw lines rejected by curation
* ``curated/event_windows/slug=<slug>/phase=<phase>/``  window rows

Every write is an overwrite of a whole table or of whole partitions, so a
job that is stopped and started again converges to the same files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.curate import CURATED_COLUMNS
from tidemark.operators.events import PHASES
from tidemark.sinks.versions import path_exists
from tidemark.sources.workspace import fresh_dir

RAW_FIELDS = ["date", "open", "high", "low", "close", "adj_close", "volume", "symbol", "category"]


def snapshot_name(taken_at: datetime) -> str:
    """Snapshot name carrying the UTC run stamp, e.g. quotes_20240105_093000.csv."""
    stamp = taken_at.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"quotes_{stamp}.csv"


def store_collected_rows(rows: DataFrame) -> DataFrame:
    """The rows of a collection run, computed once and read back, so a provider behind them is asked once."""
    staged = f"{fresh_dir(rows.sparkSession, 'landing')}/rows"
    rows.write.parquet(staged)
    return rows.sparkSession.read.schema(rows.schema).parquet(staged)


def land_snapshot(rows: DataFrame, raw_root: str, taken_at: datetime) -> str:
    """Write stored rows as a new CSV snapshot with a header, sorted by symbol, then date, their text as it is."""
    path = f"{raw_root.rstrip('/')}/snapshot={snapshot_name(taken_at)}"
    (
        rows.select(*RAW_FIELDS)
        .orderBy("symbol", "date")
        .write.mode("errorifexists")
        .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
    return path


def write_raw_snapshot(rows: DataFrame, raw_root: str, taken_at: datetime) -> str:
    """Land one collection run as a CSV snapshot; older snapshots stay.  Fails when the run produced no rows."""
    rows = store_collected_rows(rows.select(*RAW_FIELDS))
    if rows.isEmpty():
        raise ValueError("the collection run returned no rows")
    return land_snapshot(rows, raw_root, taken_at)


def write_curated_prices(curated: DataFrame, path: str) -> str:
    """Overwrite the curated table; all rows of a symbol land in the same file.

    Hash-partitioning on symbol puts each symbol in one task; within a file
    rows are sorted by (symbol, date), so Parquet row-group statistics on
    date prune well for window reads.
    """
    (
        curated.select(*CURATED_COLUMNS)
        .repartition("symbol")
        .sortWithinPartitions("symbol", "date")
        .write.mode("overwrite")
        .parquet(path)
    )
    return path


def write_quarantine(rejected: DataFrame, path: str) -> str:
    """Overwrite the quarantine table of rejected raw lines, partitioned by reason."""
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)
    return path


def write_event_windows(windows: DataFrame, root: str, catalog: DataFrame) -> str:
    """Write window rows partitioned by slug and phase.

    Partitions written by this run replace their old contents (dynamic
    overwrite); partitions of events not in the catalog are left untouched.
    A configured phase whose folder exists from an earlier run but has no
    rows now is overwritten with an empty file, so no stale rows survive a
    rerun.  Only then are the window rows kept (persisted) for the check.
    """
    root = root.rstrip("/")
    spark = windows.sparkSession
    configured = catalog.select(
        "slug", F.explode(F.array(*[F.lit(p) for p in PHASES])).alias("phase")
    ).collect()
    existing = {
        (r["slug"], r["phase"]) for r in configured
        if path_exists(spark, f"{root}/slug={r['slug']}/phase={r['phase']}")
    }
    if existing:
        windows = windows.persist(StorageLevel.MEMORY_AND_DISK)
    # Rebalance clusters rows by (slug, phase) so each folder gets few files,
    # while adaptive execution splits an oversized (event, phase) across
    # tasks and merges tiny ones.
    (
        windows.hint("rebalance", "slug", "phase")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slug", "phase")
        .parquet(root)
    )
    if existing:
        filled = {(r["slug"], r["phase"]) for r in windows.select("slug", "phase").distinct().collect()}
        blank = windows.select(*[c for c in windows.columns if c not in ("slug", "phase")]).limit(0)
        for slug, phase in sorted(existing - filled):
            blank.write.mode("overwrite").parquet(f"{root}/slug={slug}/phase={phase}")
        windows.unpersist()
    return root
