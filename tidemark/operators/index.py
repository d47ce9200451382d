"""Base-100 category indices around events.

Two definitions exist and both are kept:

* event scope -- one baseline per (event, category) across all three phases:
  the lowest symbol's price on the anchor day, or, when the category has no
  bar that day, the lowest symbol's price on its earliest window day;
* phase scope -- one baseline per (event, phase, category), then the three
  phase series are stitched, the first phase in pre, during, post order
  winning each (category, date).

Plan shape: window rows are aggregated once to (slug, [phase,] category,
date) with a map-side partial aggregate -- price sum, count and the
lowest-symbol row of that day.  Baselines and rebasing then run on that
small table (events x categories x window days), so no shuffle of raw
window rows is keyed on a category that may hold a third of all symbols,
and nothing unbounded is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio
from tidemark.operators.events import PHASES, window_rows

PRICE = "adj_close"


def priced_windows(curated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Window rows with ``price`` (adj_close; NULL stays NULL) and the anchor."""
    return window_rows(curated, catalog).withColumn("price", F.col(PRICE))


def daily_category_totals(windows: DataFrame, by: tuple[str, ...] = ("slug", "category")) -> DataFrame:
    """Per (by..., date): price sum and count, bar count and the lowest-symbol bar.

    ``first`` is struct(symbol, price) of the lowest symbol that day; its price
    may be NULL.
    """
    return windows.groupBy(*by, "anchor_date", "date").agg(
        F.sum("price").alias("price_sum"),
        F.count("price").alias("priced"),
        F.count(F.lit(1)).alias("bars"),
        F.min(F.struct("symbol", "price")).alias("first"),
    )


def _mean_index(price_sum, priced, baseline):
    # Mean of price / baseline * 100 over the day's priced bars.
    return F.when(priced > 0, ratio(price_sum, baseline) * 100 / priced)


def event_baselines(totals: DataFrame) -> DataFrame:
    """Per (slug, category): baseline_date, baseline_symbol, baseline, on_anchor."""
    pick = F.min(
        F.struct(
            (F.col("date") != F.col("anchor_date")).alias("off_anchor"),
            F.col("date"),
            F.col("first.symbol").alias("symbol"),
            F.col("first.price").alias("price"),
        )
    )
    return totals.groupBy("slug", "category").agg(pick.alias("b")).select(
        "slug",
        "category",
        F.col("b.date").alias("baseline_date"),
        F.col("b.symbol").alias("baseline_symbol"),
        F.col("b.price").alias("baseline"),
        (~F.col("b.off_anchor")).alias("on_anchor"),
    )


def event_index(totals: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Event-scope index: slug, category, date, mean_index (+ ``keep``)."""
    w = Window.partitionBy("slug", "category")
    baseline = F.min(
        F.struct(
            (F.col("date") != F.col("anchor_date")).alias("off_anchor"),
            F.col("date"),
            F.col("first.price").alias("price"),
        )
    ).over(w)["price"]
    return totals.select(
        "slug", "category", "date",
        _mean_index(F.col("price_sum"), F.col("priced"), baseline).alias("mean_index"), *keep,
    )


def recovery_days(totals: DataFrame) -> DataFrame:
    """Per (slug, category): when the event-scope index fell below its anchor level and came back.

    ``level`` is the index on the day of its baseline.  Values that differ
    from it by rounding alone count as equal.  Dates are NULL where the index
    never falls, or never returns inside the window.
    """
    w = Window.partitionBy("slug", "category")
    day, value, level = F.col("date"), F.col("mean_index"), F.col("level")
    off_anchor = (day != F.col("anchor_date")).alias("off_anchor")
    below = value < level - F.abs(level) * 1e-9
    return (
        event_index(totals, keep=("anchor_date",))
        .withColumn("level", F.min(F.struct(off_anchor, "date", "mean_index")).over(w)["mean_index"])
        .withColumn("fall_date", F.min(F.when((day > F.col("anchor_date")) & below, day)).over(w))
        .groupBy("slug", "category", "anchor_date", "level", "fall_date")
        .agg(F.min(F.when((day > F.col("fall_date")) & ~below, day)).alias("recovery_date"))
        .select(
            "slug", "category", "level", "fall_date", "recovery_date",
            F.datediff("recovery_date", "anchor_date").alias("recovery_days"),
        )
    )


def symbol_event_baselines(windows: DataFrame) -> DataFrame:
    """Per (slug, symbol): the price that ``symbol_event_index`` sets to 100, and its day."""
    off_anchor = (F.col("date") != F.col("anchor_date")).alias("off_anchor")
    return windows.groupBy("slug", "symbol").agg(F.min(F.struct(off_anchor, "date", "price")).alias("b")).select(
        "slug", "symbol", F.col("b.date").alias("baseline_date"), F.col("b.price").alias("baseline"),
        (~F.col("b.off_anchor")).alias("on_anchor"),
    )


def phase_baselines(totals: DataFrame) -> DataFrame:
    """Per (slug, phase, category): has_anchor and the phase-scope baseline row.

    ``totals`` is keyed by (slug, phase, category, date).  When any bar of the
    phase lies on the anchor day, each category uses its anchor-day bar (none
    gives NULLs); otherwise each uses its earliest day in the phase.
    """
    on_anchor = F.col("date") == F.col("anchor_date")
    per_cat = totals.groupBy("slug", "phase", "category").agg(
        F.min(F.when(on_anchor, F.struct("date", "first"))).alias("anchor_row"),
        F.min(F.struct("date", "first")).alias("first_row"),
    )
    has_anchor = F.max(F.col("anchor_row").isNotNull()).over(Window.partitionBy("slug", "phase"))
    chosen = F.when(has_anchor, F.col("anchor_row")).otherwise(F.col("first_row"))
    return per_cat.select(
        "slug", "phase", "category",
        has_anchor.alias("has_anchor"),
        chosen["date"].alias("baseline_date"),
        chosen["first"]["symbol"].alias("baseline_symbol"),
        chosen["first"]["price"].alias("baseline"),
    )


def phase_index(totals: DataFrame) -> DataFrame:
    """Phase-scope index, stitched: slug, category, date, mean_index."""
    bases = phase_baselines(totals).select("slug", "phase", "category", "baseline")
    per_phase = totals.join(bases, ["slug", "phase", "category"]).select(
        "slug", "phase", "category", "date",
        _mean_index(F.col("price_sum"), F.col("priced"), F.col("baseline")).alias("mean_index"),
    )
    return stitch_phases(per_phase)


def symbol_event_index(windows: DataFrame) -> DataFrame:
    """Index with each symbol rebased on itself: slug, category, date, mean_index.

    A symbol's baseline is its anchor-day price, else its earliest window
    price.  The window is per (slug, symbol), whose size is bounded by the
    window length, not by the data.
    """
    w = Window.partitionBy("slug", "symbol")
    base = F.min(
        F.struct((F.col("date") != F.col("anchor_date")).alias("off"), F.col("date"), F.col("price"))
    ).over(w)["price"]
    indexed = windows.withColumn("_index", ratio(F.col("price"), base) * 100)
    return indexed.groupBy("slug", "category", "date").agg(F.avg("_index").alias("mean_index"))


def event_categories(windows: DataFrame) -> DataFrame:
    """Per (slug, category): symbols, bars, first_date, last_date."""
    per_symbol = windows.groupBy("slug", "category", "symbol").agg(
        F.count_distinct("date").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_symbol.groupBy("slug", "category").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.sum("bars").alias("bars"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def anchor_day_coverage(windows: DataFrame) -> DataFrame:
    """Per (slug, category): symbols, anchor_symbols, anchor_priced, fallback."""
    on_anchor = F.col("date") == F.col("anchor_date")
    per_symbol = windows.groupBy("slug", "category", "symbol").agg(
        F.max(on_anchor).alias("on_anchor"),
        F.max(on_anchor & F.col("price").isNotNull()).alias("priced"),
    )
    return per_symbol.groupBy("slug", "category").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count(F.when(F.col("on_anchor"), 1)).alias("anchor_symbols"),
        F.count(F.when(F.col("priced"), 1)).alias("anchor_priced"),
    ).withColumn("fallback", F.col("anchor_symbols") == 0)


def window_count_rollup(windows: DataFrame) -> DataFrame:
    """Row and distinct-symbol counts per (slug, phase, category) with subtotals."""
    gid = F.col("_gid")
    level = F.when(gid == 0, 0).when(gid == 1, 1).when(gid == 3, 2).otherwise(3)
    return windows.rollup("slug", "phase", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.grouping_id("slug", "phase", "category").alias("_gid"),
    ).select(level.cast("int").alias("level"), "slug", "phase", "category", "rows", "symbols")


def category_series(index: DataFrame, slug: str, category: str) -> DataFrame:
    """One chart line: date and mean_index of one event and category, by date."""
    return (
        index.where((F.col("slug") == slug) & (F.col("category") == category))
        .select("date", "mean_index")
        .orderBy("date")
    )


def stitch_phases(series: DataFrame, value: str = "mean_index") -> DataFrame:
    """Per (slug, category, date), the value of the first phase in pre, during, post order.

    The first phase that has the key wins even when its value is NULL.
    """
    rank = F.array_position(F.array(*[F.lit(p) for p in PHASES]), F.col("phase"))
    return (
        series.groupBy("slug", "category", "date")
        .agg(F.min(F.struct(rank.alias("rank"), F.col(value).alias("v"))).alias("pick"))
        .select("slug", "category", "date", F.col("pick.v").alias(value))
    )
