"""Event-study jobs: catalog, windows, indices and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import correlations, events, index, summaries
from tidemark.plans.inputs import catalog, curated, windows
from tidemark.sinks import writers
from tidemark.sources import raw as raw_io
from tidemark.sources import tables
from tidemark.sources.workspace import fresh_dir

DEFAULT_SERIES_SLUG = "global-lockdown-declared"
DEFAULT_SERIES_CATEGORY = "technology"


def event_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The validated catalog: slug, name, anchor_date, window_days, end_date."""
    return catalog(spark, root)


def event_phase_bounds(spark: SparkSession, root: str) -> DataFrame:
    return events.phase_bounds(catalog(spark, root))


def event_report_ranges(spark: SparkSession, root: str) -> DataFrame:
    return events.report_ranges(catalog(spark, root))


def overlapping_events(spark: SparkSession, root: str) -> DataFrame:
    return events.overlapping_events(catalog(spark, root))


def build_event_windows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cut curated prices into event windows, write them by slug and phase, read back."""
    out = out or f"{fresh_dir(spark, 'curated')}/event_windows"
    cat = catalog(spark, root)
    events.validate_catalog(cat)
    cur = curated(spark, root)
    writers.write_event_windows(events.event_windows(cur, cat), out, cat)
    return raw_io.read_event_windows(spark, out)


def _daily_totals(spark, root):
    return index.daily_category_totals(windows(spark, root))


def event_index(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: per event, each category's daily mean index, one baseline per event."""
    return index.event_index(_daily_totals(spark, root))


def event_baselines(spark: SparkSession, root: str) -> DataFrame:
    return index.event_baselines(_daily_totals(spark, root))


def phase_totals(spark, root):
    return index.daily_category_totals(windows(spark, root), by=("slug", "phase", "category"))


def phase_index(spark: SparkSession, root: str) -> DataFrame:
    return index.phase_index(phase_totals(spark, root))


def phase_baselines(spark: SparkSession, root: str) -> DataFrame:
    return index.phase_baselines(phase_totals(spark, root))


def symbol_event_index(spark: SparkSession, root: str) -> DataFrame:
    return index.symbol_event_index(windows(spark, root))


def symbol_event_index_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Per event and symbol, the price that the symbol-scope index sets to 100."""
    return index.symbol_event_baselines(windows(spark, root))


def category_recovery_days(spark: SparkSession, root: str) -> DataFrame:
    """Per event and category, how long the index took to return to its anchor level."""
    return index.recovery_days(_daily_totals(spark, root))


def pre_event_bars_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Each event's pre-phase bars as they were known before the anchor day."""
    return events.bars_as_known(tables.price_bars(spark, root), catalog(spark, root))


def event_categories(spark: SparkSession, root: str) -> DataFrame:
    return index.event_categories(windows(spark, root))


def anchor_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    return index.anchor_day_coverage(windows(spark, root))


def window_count_rollup(spark: SparkSession, root: str) -> DataFrame:
    return index.window_count_rollup(windows(spark, root))


def category_series(spark: SparkSession, root: str, slug: str = DEFAULT_SERIES_SLUG,
                    category: str = DEFAULT_SERIES_CATEGORY) -> DataFrame:
    """One chart line of the event-scope index, in date order."""
    return index.category_series(event_index(spark, root), slug, category)


def report_range_series(spark: SparkSession, root: str) -> DataFrame:
    """Stitched phase-scope series inside each event's chart range, ordered for plotting."""
    ranges = events.report_ranges(catalog(spark, root))
    series = phase_index(spark, root)
    return (
        series.join(ranges, "slug")
        .where(F.col("date").between(F.col("range_start"), F.col("range_end")))
        .select("slug", "category", "date", "mean_index")
        .orderBy("slug", "date", "category")
    )


def phase_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.phase_summary(event_index(spark, root), catalog(spark, root))


def category_phase_pivot(spark: SparkSession, root: str) -> DataFrame:
    return summaries.category_phase_pivot(event_index(spark, root), catalog(spark, root))


def index_drawdowns(spark: SparkSession, root: str) -> DataFrame:
    return summaries.index_drawdowns(event_index(spark, root))


def category_index_correlations(spark: SparkSession, root: str) -> DataFrame:
    return correlations.category_index_correlations(event_index(spark, root))


def refresh_event_study(spark: SparkSession, base: str, catalog_root: str) -> DataFrame:
    """Materialise the raw snapshots under ``base`` into curated prices and event windows.

    The catalog is the world_events table of ``catalog_root``; it is
    validated before any work starts.  Returns the stored row count of
    every configured (slug, phase).
    """
    from tidemark.plans.pipeline import refresh

    return refresh(spark, base, events.event_catalog(tables.world_events(spark, catalog_root)))


def category_event_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per event and category: index move from the pre to the post phase, next to the mean post CAR."""
    from tidemark.plans.measures import cumulative_abnormal_returns

    return summaries.category_event_impact(category_phase_pivot(spark, root), cumulative_abnormal_returns(spark, root))
