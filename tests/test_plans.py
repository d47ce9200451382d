"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from tidemark.plans import curation, measures, studies


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [studies.event_index, studies.phase_index, studies.build_event_windows,
                                 measures.abnormal_returns, measures.volatility_shift,
                                 measures.asof_anchor_prices, studies.overlapping_events])
def test_no_nested_loop_or_cartesian_joins(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("job", [studies.event_index, studies.phase_index, curation.curate_prices,
                                 measures.daily_returns, measures.market_model_abnormal_returns])
def test_no_python_evaluation_in_core_jobs(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in text


def test_dedupe_limits_groups_before_the_shuffle(spark, sf001):
    from tidemark.operators import curate
    from tidemark.sources import tables

    text = plan_text(curate.curate_prices(tables.price_bars(spark, sf001)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_event_index_prunes_columns_and_pushes_filters(spark, sf001):
    df = studies.event_index(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "price_bars.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(symbol)" in scan
    # Unneeded raw columns never leave the scan.
    assert "fetched_at" not in scan.split("ReadSchema")[1]


def test_event_day_table_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(studies.event_index(spark, sf001))


def test_top_movers_cut_each_group_before_the_shuffle(spark, sf001):
    text = plan_text(measures.top_movers_by_event(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_event_days_filter_the_raw_rows_before_the_dedupe_shuffle(spark, sf001):
    text = plan_text(studies.event_index(spark, sf001))
    first_exchange = text.rfind("Exchange")
    # The lowest operators are printed last: the day filter must sit under the
    # first shuffle of the raw rows, inside the scan-side filter.
    scan_side = text[text.rfind("WindowGroupLimit"):]
    assert "INSET" in scan_side or " IN (" in scan_side
    assert first_exchange != -1


def test_day_filter_keeps_previous_bars_of_returns(spark, sf001):
    # A date filter pushed below the lag window would change prev_date; the
    # restricted returns must equal the full returns on the same days.
    from tests.compare import assert_same, spark_rows
    from tidemark.operators import events
    from tidemark.operators.returns import daily_returns
    from tidemark.plans.inputs import catalog, curated

    cat = catalog(spark, sf001)
    days = events.event_dates(cat)
    size = events.day_table_size(cat)
    rets = daily_returns(curated(spark, sf001))
    restricted = events.restrict_to_days(rets, days, size)
    full = rets.join(days.select("date").distinct(), "date").select(*rets.columns)
    assert_same(spark_rows(restricted), spark_rows(full))
