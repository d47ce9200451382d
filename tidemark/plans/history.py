"""Jobs over each category's whole history of daily returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import history
from tidemark.plans.inputs import catalog
from tidemark.plans.measures import category_daily_returns
from tidemark.sources.workspace import shared_root


def _category_returns(spark: SparkSession, root: str) -> DataFrame:
    """One row per category and day, stored once because every job here reads it several times."""
    shared_root(spark)
    return category_daily_returns(spark, root).checkpoint()


def event_placebo_tests(spark: SparkSession, root: str) -> DataFrame:
    """Whether each category's move after an event was unusual among moves after other dates."""
    return history.placebo_tests(_category_returns(spark, root), catalog(spark, root))


def category_granger_causality(spark: SparkSession, root: str) -> DataFrame:
    """Whether one category's past returns help to predict another's."""
    return history.granger_causality(_category_returns(spark, root))


def joint_event_effects(spark: SparkSession, root: str) -> DataFrame:
    """The effects of events with overlapping windows, told apart by one fit."""
    return history.joint_event_effects(_category_returns(spark, root), catalog(spark, root))


def event_lookalike_periods(spark: SparkSession, root: str) -> DataFrame:
    """The period of each category's history that most resembles its path after an event."""
    return history.lookalike_periods(_category_returns(spark, root), catalog(spark, root))


def volatility_regimes(spark: SparkSession, root: str) -> DataFrame:
    """When each category's history turned calm or turbulent."""
    return history.volatility_regimes(_category_returns(spark, root))
