"""Jobs measuring returns, risk, volume and abnormal performance around events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import approx, correlations
from tidemark.operators import returns as r
from tidemark.plans.inputs import catalog, curated, returns, windows


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return returns(spark, root)


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return r.rolling_volatility(returns(spark, root))


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    return r.monthly_bars(curated(spark, root))


def category_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return r.category_daily_returns(returns(spark, root))


def asof_anchor_prices(spark: SparkSession, root: str, max_gap: int = 10) -> DataFrame:
    return r.asof_anchor_prices(curated(spark, root), catalog(spark, root), max_gap)


def event_horizon_returns(spark: SparkSession, root: str) -> DataFrame:
    return r.event_horizon_returns(curated(spark, root), catalog(spark, root))


def symbol_phase_returns(spark: SparkSession, root: str) -> DataFrame:
    return r.symbol_phase_returns(windows(spark, root))


def category_phase_returns(spark: SparkSession, root: str) -> DataFrame:
    return r.category_phase_returns(symbol_phase_returns(spark, root))


def top_movers_by_event(spark: SparkSession, root: str) -> DataFrame:
    return r.top_movers(symbol_phase_returns(spark, root))


def volatility_shift(spark: SparkSession, root: str) -> DataFrame:
    return r.volatility_shift(returns(spark, root), catalog(spark, root))


def event_volume_shift(spark: SparkSession, root: str) -> DataFrame:
    return r.event_volume_shift(curated(spark, root), catalog(spark, root))


def abnormal_returns(spark: SparkSession, root: str) -> DataFrame:
    return r.abnormal_returns(returns(spark, root), catalog(spark, root)).drop("anchor_date", "window_days")


def cumulative_abnormal_returns(spark: SparkSession, root: str) -> DataFrame:
    return r.cumulative_abnormal_returns(r.abnormal_returns(returns(spark, root), catalog(spark, root)))


def event_significance(spark: SparkSession, root: str) -> DataFrame:
    return r.event_significance(cumulative_abnormal_returns(spark, root))


def market_model_betas(spark: SparkSession, root: str) -> DataFrame:
    return r.market_model_betas(r.abnormal_returns(returns(spark, root), catalog(spark, root)))


def market_model_abnormal_returns(spark: SparkSession, root: str) -> DataFrame:
    abn = r.abnormal_returns(returns(spark, root), catalog(spark, root))
    return r.market_model_abnormal_returns(abn, r.market_model_betas(abn))


def adjustment_changes(spark: SparkSession, root: str) -> DataFrame:
    return r.adjustment_changes(curated(spark, root))


def volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    return r.volume_spikes(curated(spark, root))


def within_category_correlations(spark: SparkSession, root: str) -> DataFrame:
    return correlations.within_category_correlations(returns(spark, root))


def correlation_components(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    return correlations.correlation_components(within_category_correlations(spark, root), threshold)


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_return_quantiles(returns(spark, root))


def approx_volume_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_volume_percentiles(curated(spark, root))
