"""Summaries of the event-scope index: per-phase levels, pivots and drawdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio
from tidemark.operators.events import BROADCAST_DAY_LIMIT, PHASES, day_table_size, phase_days


def index_by_phase(index: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Index rows assigned to every phase whose range holds their date."""
    days = phase_days(catalog).select("slug", "phase", "date")
    side = F.broadcast(days) if day_table_size(catalog) <= BROADCAST_DAY_LIMIT else days
    return index.join(side, ["slug", "date"], how)


def phase_summary(index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (slug, phase, category): days with a value, date span, min, max and mean level."""
    rows = index_by_phase(index, catalog)
    return rows.groupBy("slug", "phase", "category").agg(
        F.count("mean_index").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("mean_index").alias("min_index"),
        F.max("mean_index").alias("max_index"),
        F.avg("mean_index").alias("avg_index"),
    )


def category_phase_pivot(index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (slug, category): mean index in each phase, one column per phase."""
    rows = index_by_phase(index, catalog, "left")
    return rows.groupBy("slug", "category").agg(
        *[F.avg(F.when(F.col("phase") == p, F.col("mean_index"))).alias(f"{p}_avg") for p in PHASES]
    )


def index_drawdowns(index: DataFrame) -> DataFrame:
    """Deepest peak-to-trough fall of each (slug, category) index series.

    The running peak carries the date it was first reached, so one ordered
    window and one aggregate give the depth, the trough and its peak.  A
    window partition is one event's series for one category: bounded by the
    window length.
    """
    rows = index.where(F.col("mean_index").isNotNull())
    w = Window.partitionBy("slug", "category").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    day_no = F.datediff("date", F.lit("1970-01-01"))
    peak = F.max(F.struct(F.col("mean_index").alias("v"), (-day_no).alias("neg_day"), F.col("date").alias("d"))).over(w)
    withdd = rows.select(
        "slug", "category", "date",
        peak["d"].alias("peak_date"),
        (1 - ratio(F.col("mean_index"), peak["v"])).alias("dd"),
    )
    # An undefined fall (from a peak of 0) only counts where a series has no other.
    deepest = F.min(F.struct(F.col("dd").isNull(), (-F.col("dd")).alias("neg_dd"), F.col("date"), F.col("peak_date")))
    return withdd.groupBy("slug", "category").agg(deepest.alias("m")).select(
        "slug", "category",
        (-F.col("m.neg_dd")).alias("max_drawdown"),
        F.col("m.peak_date").alias("peak_date"),
        F.col("m.date").alias("trough_date"),
    )


def category_event_impact(pivot: DataFrame, car: DataFrame) -> DataFrame:
    """Per (slug, category): how far the index moved from before to after the event.

    Joins the per-phase index averages with the cumulative abnormal returns
    of the category's symbols: impact_points is post_avg - pre_avg (index
    points on the event-scope base of 100), car_symbols and mean_car_post
    describe the market-adjusted view of the same move.  Both inputs are
    per (event, category) or per (event, symbol) aggregates.
    """
    cars = car.where(F.col("car_post").isNotNull()).groupBy("slug", "category").agg(
        F.count(F.lit(1)).alias("car_symbols"),
        F.avg("car_post").alias("mean_car_post"),
    )
    return pivot.join(cars, ["slug", "category"], "left").select(
        "slug", "category", "pre_avg", "post_avg",
        (F.col("post_avg") - F.col("pre_avg")).alias("impact_points"),
        F.coalesce("car_symbols", F.lit(0)).cast("bigint").alias("car_symbols"),
        "mean_car_post",
    )
