"""Returns, volatility and volume measures on curated daily bars.

Every per-symbol window here is partitioned by symbol and ordered by date.
After curation a symbol has at most one bar per calendar day, so a window
partition is bounded by the length of the history, however often a hot
symbol was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import ratio
from tidemark.operators.events import (
    catalog_size,
    day_table_size,
    event_dates,
    join_on_days,
    phase_days,
    restrict_to_days,
)



def by_symbol():
    """Each symbol's bars in date order."""
    return Window.partitionBy("symbol").orderBy("date")


def daily_returns(curated: DataFrame) -> DataFrame:
    """symbol, date, category, prev_date, ret: adjusted-close return over the previous bar."""
    prev_price = F.lag("adj_close").over(by_symbol())
    prev_date = F.lag("date").over(by_symbol())
    return (
        curated.select(
            "symbol", "date", "category",
            prev_date.alias("prev_date"),
            (ratio(F.col("adj_close"), prev_price) - 1).alias("ret"),
        )
        .where(F.col("prev_date").isNotNull())
    )


def rolling_volatility(returns: DataFrame, bars: int = 20) -> DataFrame:
    """symbol, date, n_returns, vol_20: sample deviation of the last ``bars`` returns."""
    frame = by_symbol().rowsBetween(-(bars - 1), Window.currentRow)
    n_rows = F.count(F.lit(1)).over(frame)
    n_ret = F.count("ret").over(frame)
    sd = F.stddev_samp("ret").over(frame)
    return returns.select(
        "symbol", "date",
        n_ret.cast("int").alias("n_returns"),
        F.when((n_rows >= bars) & (n_ret >= 2), sd).alias(f"vol_{bars}"),
    )


def monthly_bars(curated: DataFrame) -> DataFrame:
    """Monthly OHLC per symbol: open of the first bar, close of the last."""
    return curated.groupBy("symbol", "year", "month").agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.max_by("adj_close", "date").alias("adj_close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("days"),
    )


def category_daily_returns(returns: DataFrame) -> DataFrame:
    """Equal-weight daily return per (category, date)."""
    return returns.groupBy("category", "date").agg(
        F.count("ret").alias("symbols"),
        F.avg("ret").alias("mean_ret"),
    )


def asof_prices(curated: DataFrame, catalog: DataFrame, max_gap: int = 10,
                before_anchor: bool = False) -> DataFrame:
    """Per (slug, symbol): the latest bar at most ``max_gap`` days before the anchor.

    On or before the anchor by default; strictly before it with
    ``before_anchor``.  An as-of join done as an equi-join: each anchor is
    expanded to the ``max_gap + 1`` candidate days, broadcast when their
    checked count is small.
    Columns: slug, symbol, anchor_date, asof_date, category, adj_close.
    """
    last = 1 if before_anchor else 0
    days = catalog.select(
        "slug", "anchor_date",
        F.explode(F.sequence(F.date_sub("anchor_date", max_gap), F.date_sub("anchor_date", last))).alias("date"),
    )
    size = catalog_size(catalog) * (max_gap + 1)
    prices = restrict_to_days(curated.select("symbol", "date", "category", "adj_close"), days, size)
    joined = join_on_days(prices, days, size)
    pick = F.max(F.struct("date", "category", "adj_close")).alias("p")
    return joined.groupBy("slug", "symbol", "anchor_date").agg(pick).select(
        "slug", "symbol", "anchor_date",
        F.col("p.date").alias("asof_date"),
        F.col("p.category").alias("category"),
        F.col("p.adj_close").alias("adj_close"),
    )


def asof_anchor_prices(curated: DataFrame, catalog: DataFrame, max_gap: int = 10) -> DataFrame:
    """slug, symbol, category, asof_date, asof_adj_close, gap_days."""
    return asof_prices(curated, catalog, max_gap).select(
        "slug", "symbol", "category", "asof_date",
        F.col("adj_close").alias("asof_adj_close"),
        F.datediff("anchor_date", "asof_date").alias("gap_days"),
    )


def event_horizon_returns(curated: DataFrame, catalog: DataFrame,
                          horizons: tuple[int, ...] = (1, 5, 20), max_gap: int = 10) -> DataFrame:
    """Return from the last bar before the anchor to the k-th bar on or after it.

    Bars are numbered per symbol; the first bar on or after the anchor is the
    one after the base bar, so the k-th is ``base + k`` -- an equi-join on
    (symbol, bar number) instead of a search.
    """
    numbered = curated.select(
        "symbol", "date", "category", "adj_close",
        F.row_number().over(by_symbol()).alias("seq"),
    )
    base = asof_prices(numbered, catalog, max_gap, before_anchor=True)
    # asof_prices keeps adj_close and category; fetch the base bar's number too.
    base = base.join(numbered.select("symbol", F.col("date").alias("asof_date"), "seq"),
                     ["symbol", "asof_date"])
    targets = base.select(
        "slug", "symbol", "category", "asof_date", F.col("adj_close").alias("base_price"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("k"), (F.col("seq") + k).alias("seq")) for k in horizons])).alias("t"),
    ).select("*", F.col("t.k").alias("k"), F.col("t.seq").alias("seq")).drop("t")
    later = numbered.select("symbol", "seq", F.col("adj_close").alias("price"))
    rets = targets.join(later, ["symbol", "seq"], "left").withColumn(
        "ret", ratio(F.col("price"), F.col("base_price")) - 1
    )
    return (
        rets.groupBy("slug", "symbol", "category", F.col("asof_date").alias("base_date"))
        .pivot("k", list(horizons))
        .agg(F.first("ret"))
        .select("slug", "symbol", "category", "base_date",
                *[F.col(str(k)).alias(f"ret_{k}") for k in horizons])
    )


def symbol_phase_returns(windows: DataFrame) -> DataFrame:
    """Per (slug, phase, symbol): first-to-last-bar return within the phase."""
    agg = windows.groupBy("slug", "phase", "symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("adj_close", "date").alias("first_price"),
        F.max_by("adj_close", "date").alias("last_price"),
        F.max_by("category", "date").alias("category"),
    )
    return agg.select(
        "slug", "phase", "symbol", "category", "bars", "first_date", "last_date",
        "first_price", "last_price",
        (ratio(F.col("last_price"), F.col("first_price")) - 1).alias("ret"),
    )


def category_phase_returns(phase_returns: DataFrame) -> DataFrame:
    """Per (slug, phase, category): symbols with a return, mean, min and max."""
    return phase_returns.groupBy("slug", "phase", "category").agg(
        F.count("ret").alias("symbols"),
        F.avg("ret").alias("mean_ret"),
        F.min("ret").alias("min_ret"),
        F.max("ret").alias("max_ret"),
    )


def top_movers(phase_returns: DataFrame, k: int = 5, phase: str = "post") -> DataFrame:
    """Top ``k`` gainers ('up') and losers ('down') per event over one phase.

    ``row_number() <= k`` lets Spark cut each group map-side before the
    shuffle, so a large event never gathers all its symbols in one task.
    """
    rows = phase_returns.where((F.col("phase") == phase) & F.col("ret").isNotNull())
    both = rows.select(
        "slug", "symbol", "category", "ret",
        F.explode(F.array(F.lit("up"), F.lit("down"))).alias("direction"),
    )
    signed = F.when(F.col("direction") == "up", -F.col("ret")).otherwise(F.col("ret"))
    w = Window.partitionBy("slug", "direction").orderBy(signed, F.col("symbol"))
    return (
        both.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("slug", "direction", F.col("rank").cast("int").alias("rank"), "symbol", "category", "ret")
    )


def _pre_post_rows(df: DataFrame, catalog: DataFrame) -> DataFrame:
    days = phase_days(catalog, ["pre", "post"])
    return join_on_days(df, days, day_table_size(catalog, ["pre", "post"]))


def volatility_shift(returns: DataFrame, catalog: DataFrame, min_returns: int = 5) -> DataFrame:
    """Per (slug, symbol): return volatility in the post range against the pre range."""
    rows = _pre_post_rows(returns, catalog)
    is_pre, is_post = F.col("phase") == "pre", F.col("phase") == "post"
    agg = rows.groupBy("slug", "symbol").agg(
        F.count(F.when(is_pre, F.col("ret"))).alias("n_pre"),
        F.stddev_samp(F.when(is_pre, F.col("ret"))).alias("pre_vol"),
        F.count(F.when(is_post, F.col("ret"))).alias("n_post"),
        F.stddev_samp(F.when(is_post, F.col("ret"))).alias("post_vol"),
        F.max_by("category", "date").alias("category"),
    )
    return agg.where((F.col("n_pre") >= min_returns) & (F.col("n_post") >= min_returns)).select(
        "slug", "symbol", "category", "n_pre", "pre_vol", "n_post", "post_vol",
        ratio(F.col("post_vol"), F.col("pre_vol")).alias("ratio"),
    )


def event_volume_shift(curated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (slug, symbol): mean volume in the post range against the pre range."""
    rows = _pre_post_rows(curated.select("symbol", "date", "volume"), catalog)
    is_pre, is_post = F.col("phase") == "pre", F.col("phase") == "post"
    agg = rows.groupBy("slug", "symbol").agg(
        F.count(F.when(is_pre, 1)).alias("n_pre"),
        F.avg(F.when(is_pre, F.col("volume"))).alias("pre_avg"),
        F.count(F.when(is_post, 1)).alias("n_post"),
        F.avg(F.when(is_post, F.col("volume"))).alias("post_avg"),
    )
    return agg.select(
        "slug", "symbol", "n_pre", "pre_avg", "n_post", "post_avg",
        ratio(F.col("post_avg"), F.col("pre_avg")).alias("ratio"),
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Equal-weight market return per date over all symbols with a return."""
    return returns.groupBy("date").agg(F.avg("ret").alias("market_ret"))


def abnormal_returns(returns: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (slug, symbol, date) in any phase range: ret, market_ret, ar = ret - market_ret.

    Keeps anchor_date and window_days for the cumulative measures.
    """
    priced = returns.where(F.col("ret").isNotNull())
    market = market_returns(priced)
    days = event_dates(catalog)
    rows = join_on_days(priced.select("symbol", "date", "category", "ret"), days, day_table_size(catalog))
    return rows.join(market, "date").select(
        "slug", "symbol", "date", "category", "ret", "market_ret",
        (F.col("ret") - F.col("market_ret")).alias("ar"),
        "anchor_date", "window_days",
    )


def _in_pre(a="anchor_date", w="window_days"):
    return (F.col("date") < F.col(a)) & (F.col("date") >= F.date_sub(F.col(a), F.col(w)))


def _in_post(a="anchor_date", w="window_days"):
    return (F.col("date") > F.col(a)) & (F.col("date") <= F.date_add(F.col(a), F.col(w)))


def cumulative_abnormal_returns(abnormal: DataFrame) -> DataFrame:
    """Per (slug, symbol): n_pre, car_pre, n_post, car_post and the latest category."""
    pre, post = _in_pre(), _in_post()
    return abnormal.groupBy("slug", "symbol").agg(
        F.max_by("category", "date").alias("category"),
        F.count(F.when(pre, 1)).alias("n_pre"),
        F.sum(F.when(pre, F.col("ar"))).alias("car_pre"),
        F.count(F.when(post, 1)).alias("n_post"),
        F.sum(F.when(post, F.col("ar"))).alias("car_post"),
    )


def event_significance(car: DataFrame) -> DataFrame:
    """Per (slug, category): t-test of the post-event CAR against zero."""
    agg = car.where(F.col("car_post").isNotNull()).groupBy("slug", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("car_post").alias("mean_car"),
        F.stddev_samp("car_post").alias("sd_car"),
    )
    sd = F.when(F.col("n") >= 2, F.col("sd_car"))
    return agg.select(
        "slug", "category", "n", "mean_car", sd.alias("sd_car"),
        ratio(F.col("mean_car"), sd / F.sqrt(F.col("n"))).alias("t_stat"),
    )


def market_model_betas(abnormal: DataFrame, min_rows: int = 20) -> DataFrame:
    """OLS of ret on market_ret over the pre range, per (slug, symbol)."""
    pre = abnormal.where(_in_pre())
    agg = pre.groupBy("slug", "symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ret").alias("mean_ret"),
        F.avg("market_ret").alias("mean_mkt"),
        F.covar_samp("ret", "market_ret").alias("cov"),
        F.var_samp("market_ret").alias("var"),
    )
    beta = ratio(F.col("cov"), F.col("var"))
    return agg.where(F.col("n") >= min_rows).select(
        "slug", "symbol", "n",
        (F.col("mean_ret") - beta * F.col("mean_mkt")).alias("alpha"),
        beta.alias("beta"),
    )


def market_model_abnormal_returns(abnormal: DataFrame, betas: DataFrame) -> DataFrame:
    """Post-event CAR under each symbol's fitted market model."""
    post = abnormal.where(_in_post())
    fitted = betas.where(F.col("beta").isNotNull()).select("slug", "symbol", "alpha", "beta")
    rows = post.join(fitted, ["slug", "symbol"])
    ar = F.col("ret") - (F.col("alpha") + F.col("beta") * F.col("market_ret"))
    return rows.groupBy("slug", "symbol").agg(
        F.count(F.lit(1)).alias("n_post"),
        F.sum(ar).alias("car_mm"),
    )


def adjustment_changes(curated: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Days when adj_close / close changes against the symbol's previous such day."""
    rows = curated.where(F.col("adj_close").isNotNull() & (F.col("close") > 0)).select(
        "symbol", "date", (F.col("adj_close") / F.col("close")).alias("factor")
    )
    prev = F.lag("factor").over(by_symbol())
    out = rows.select(
        "symbol", "date",
        F.lag("date").over(by_symbol()).alias("prev_date"),
        ratio(F.col("factor"), prev).alias("change"),
    )
    return out.where(F.col("prev_date").isNotNull() & (F.abs(F.col("change") - 1) > tolerance))


def volume_spikes(curated: DataFrame, lookback: int = 20, threshold: float = 3.0) -> DataFrame:
    """Bars whose volume is at least ``threshold`` times the mean of the previous ``lookback``."""
    frame = by_symbol().rowsBetween(-lookback, -1)
    rows = curated.select(
        "symbol", "date", "volume",
        F.avg("volume").over(frame).alias("avg_20"),
        F.count(F.lit(1)).over(frame).alias("_n"),
    )
    return rows.where(
        (F.col("_n") == lookback) & (F.col("avg_20") > 0) & (F.col("volume") >= threshold * F.col("avg_20"))
    ).select("symbol", "date", "volume", "avg_20", (F.col("volume") / F.col("avg_20")).alias("ratio"))
