"""Data-quality reports on raw snapshots and curated bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import is_weekend, leading_date, utc_date
from tidemark.operators.curate import TIE_BREAK, clean_bars, curate_prices, rejection_reason

VALUES = ["open", "high", "low", "close", "adj_close", "volume"]


def _weekdays_before(day_index):
    # Weekdays among day indices [0, x), index 0 being a Monday.
    return F.floor(day_index / 7) * 5 + F.least(F.pmod(day_index, F.lit(7)), F.lit(5))


def weekdays_between(first, last):
    """Number of Monday-to-Friday dates from ``first`` to ``last`` inclusive."""
    n = F.datediff(last, first) + 1
    w = F.weekday(first)
    return (_weekdays_before(w + n) - _weekdays_before(w)).cast("bigint")


def bar_coverage(curated: DataFrame) -> DataFrame:
    """Per symbol: span, bars, weekdays in the span, missing weekdays, weekend bars."""
    agg = curated.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(~is_weekend("date"), 1)).alias("_weekday_bars"),
        F.count(F.when(is_weekend("date"), 1)).alias("weekend_bars"),
        F.count(F.when(F.col("adj_close").isNull(), 1)).alias("null_adj_close"),
    )
    weekdays = weekdays_between(F.col("first_date"), F.col("last_date"))
    return agg.select(
        "symbol", "first_date", "last_date", "bars",
        weekdays.alias("weekdays"),
        (weekdays - F.col("_weekday_bars")).alias("missing"),
        "weekend_bars", "null_adj_close",
    )


def missing_trading_days(curated: DataFrame) -> DataFrame:
    """Weekdays inside each symbol's span without a bar, with how many symbols traded.

    Only the gaps between consecutive bars are expanded, so the work is
    proportional to the missing days, not to symbols x calendar.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    gaps = curated.select("symbol", "date", F.lead("date").over(w).alias("next")).where(
        F.datediff("next", "date") > 1
    )
    missing = gaps.select(
        "symbol",
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next", 1))).alias("date"),
    ).where(~is_weekend("date"))
    traded = curated.groupBy("date").agg(F.count(F.lit(1)).alias("traded_symbols"))
    return missing.join(traded, "date", "left").select(
        "symbol", "date", F.coalesce("traded_symbols", F.lit(0)).alias("traded_symbols")
    )


def suspect_bars(curated: DataFrame) -> DataFrame:
    """Curated bars that break a price rule, with the list of broken rules."""
    o, h, low, c = (F.col(x) for x in ["open", "high", "low", "close"])
    rules = [
        ("non_positive", (o <= 0) | (h <= 0) | (low <= 0) | (c <= 0)),
        ("high_below_low", h < low),
        ("open_outside_range", (o > h) | (o < low)),
        ("close_outside_range", (c > h) | (c < low)),
        ("weekend", is_weekend("date")),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return curated.select("symbol", "date", issues.alias("issues")).where(F.size("issues") > 0)


def bar_revisions(raw: DataFrame) -> DataFrame:
    """(symbol, date) keys whose candidates disagree on their values across runs."""
    cands = clean_bars(raw)
    tie = [F.col(c) for c in TIE_BREAK]
    agg = cands.groupBy("symbol", "date").agg(
        F.count_distinct(F.struct(*VALUES)).alias("versions"),
        F.min(F.struct(F.col("snapshot"), *tie)).alias("first"),
    ).where(F.col("versions") > 1)
    latest = curate_prices(raw).select(
        "symbol", "date", F.col("close").alias("last_close"), F.col("adj_close").alias("last_adj_close")
    )
    return agg.join(latest, ["symbol", "date"]).select(
        "symbol", "date", "versions",
        F.col("first.close").alias("first_close"), "last_close",
        F.col("first.adj_close").alias("first_adj_close"), "last_adj_close",
    )


def late_bars(raw: DataFrame, min_lag_days: int = 5) -> DataFrame:
    """Bars first landed more than ``min_lag_days`` calendar days after their date."""
    agg = clean_bars(raw).groupBy("symbol", "date").agg(F.min("fetched_at").alias("first_seen"))
    lag = F.datediff(utc_date("first_seen"), F.col("date"))
    return agg.select("symbol", "date", "first_seen", lag.alias("lag_days")).where(
        F.col("lag_days") > min_lag_days
    )


def snapshot_inventory(raw: DataFrame) -> DataFrame:
    """One row per landed snapshot: size, coverage, rejects, exact repeats, winners.

    Exact repeats are counted by grouping on every column (a partial
    aggregate, so repeats collapse before the shuffle); the per-snapshot
    figures are then summed from those groups.
    """
    cols = raw.columns
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    bad = rejection_reason().isNotNull()
    day = leading_date("date")
    per_snap = groups.groupBy("snapshot").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.sum("_n").alias("rows"),
        F.sum(F.when(bad, F.col("_n")).otherwise(0)).alias("rejected"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated"),
        F.count_distinct("symbol").alias("symbols"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )
    winning = (
        curate_prices(raw, keep_snapshot=True).groupBy("snapshot").agg(F.count(F.lit(1)).alias("winning"))
    )
    return per_snap.join(winning, "snapshot", "left").select(
        "snapshot", "fetched_at", "rows", "rejected", "repeated", "symbols", "first_date", "last_date",
        F.coalesce("winning", F.lit(0)).cast("bigint").alias("winning"),
    )


def approx_distinct_symbols_by_run(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per snapshot and a HyperLogLog++ estimate of its distinct symbols."""
    return raw.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("symbol", rsd).alias("symbols"),
    )
