"""Each job with reference SQL returns the same rows as that SQL, on the
regular tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duckdb_rows, spark_rows
from tidemark.plans import curation, measures, studies
from tidemark.plans.sql import REFERENCE_SQL

JOBS = {
    "curate_prices": curation.curate_prices,
    "dedupe_bars": curation.dedupe_bars,
    "event_catalog": studies.event_catalog,
    "event_phase_bounds": studies.event_phase_bounds,
    "build_event_windows": studies.build_event_windows,
    "event_index": studies.event_index,
    "event_baselines": studies.event_baselines,
    "phase_index": studies.phase_index,
    "daily_returns": measures.daily_returns,
    "monthly_bars": measures.monthly_bars,
    "symbol_categories": curation.symbol_categories,
    "late_bars": curation.late_bars,
    "event_report_ranges": studies.event_report_ranges,
    "symbol_phase_returns": measures.symbol_phase_returns,
    "bar_coverage": curation.bar_coverage,
    "rolling_volatility": measures.rolling_volatility,
    "category_daily_returns": measures.category_daily_returns,
    "event_categories": studies.event_categories,
    "anchor_day_coverage": studies.anchor_day_coverage,
    "window_count_rollup": studies.window_count_rollup,
    "phase_baselines": studies.phase_baselines,
    "symbol_event_index": studies.symbol_event_index,
    "asof_anchor_prices": measures.asof_anchor_prices,
    "event_horizon_returns": measures.event_horizon_returns,
    "category_phase_returns": measures.category_phase_returns,
    "top_movers_by_event": measures.top_movers_by_event,
    "volatility_shift": measures.volatility_shift,
    "event_volume_shift": measures.event_volume_shift,
    "abnormal_returns": measures.abnormal_returns,
    "cumulative_abnormal_returns": measures.cumulative_abnormal_returns,
    "event_significance": measures.event_significance,
    "market_model_betas": measures.market_model_betas,
    "market_model_abnormal_returns": measures.market_model_abnormal_returns,
    "adjustment_changes": measures.adjustment_changes,
    "volume_spikes": measures.volume_spikes,
    "suspect_bars": curation.suspect_bars,
    "missing_trading_days": curation.missing_trading_days,
    "snapshot_inventory": curation.snapshot_inventory,
    "bar_revisions": curation.bar_revisions,
    "category_membership_conflicts": curation.category_membership_conflicts,
    "raw_category_mismatches": curation.raw_category_mismatches,
    "quarantine_bad_bars": curation.quarantine_bad_bars,
    "categorised_bars": curation.categorised_bars,
    "phase_summary": studies.phase_summary,
    "category_phase_pivot": studies.category_phase_pivot,
    "index_drawdowns": studies.index_drawdowns,
    "typed_raw_bars": curation.typed_raw_bars,
    "curate_latest_snapshot": curation.curate_latest_snapshot,
    "collect_quotes": curation.collect_quotes,
    "category_series": studies.category_series,
    "report_range_series": studies.report_range_series,
    "within_category_correlations": measures.within_category_correlations,
    "category_index_correlations": studies.category_index_correlations,
    "category_event_impact": studies.category_event_impact,
}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, request, name, dataset):
    root = request.getfixturevalue(dataset)
    df = JOBS[name](spark, root)
    expected = duckdb_rows(root, REFERENCE_SQL[name])
    assert_same(spark_rows(df), expected)
