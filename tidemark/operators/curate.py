"""Raw snapshots -> the curated daily price table.

Collection runs overlap, so one (symbol, date) bar arrives in many snapshots,
sometimes revised.  Curation types the raw lines, rejects unusable ones, keeps
one bar per (symbol, date) -- the one from the latest snapshot name -- and
labels it with a category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import leading_date, nan_to_null, whole_number

PRICE_FIELDS = ["open", "high", "low", "close"]
VALUE_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]
UNCATEGORIZED = "uncategorized"

# Within one snapshot, the surviving bar is the smallest by these columns,
# NULLs first.
TIE_BREAK = ["close", "open", "high", "low", "adj_close", "volume", "category"]

CURATED_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "adj_close", "volume",
    "category", "year", "month", "day",
]

# Reasons a raw line is rejected, in the order they are tested.
REJECT_REASONS = ["bad_date", "no_symbol", "no_price", "no_volume"]


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def typed_raw_bars(raw: DataFrame) -> DataFrame:
    """Every raw line with declared types; nothing is dropped.

    ``trade_date`` is the leading YYYY-MM-DD of ``date`` (NULL when invalid),
    NaN prices and volumes become NULL and volume becomes a whole number.
    """
    return raw.select(
        "snapshot",
        "fetched_at",
        "date",
        leading_date("date").alias("trade_date"),
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close", "adj_close"]],
        whole_number("volume").alias("volume"),
        "symbol",
        "category",
    )


def rejection_reason(date_text: Column | str = "date") -> Column:
    """First reason a raw line fails curation, or NULL when it is usable."""
    date_text = F.col(date_text) if isinstance(date_text, str) else date_text
    no_price = F.lit(False)
    for c in PRICE_FIELDS:
        no_price = no_price | _missing(F.col(c))
    return (
        F.when(leading_date(date_text).isNull(), F.lit("bad_date"))
        .when(F.col("symbol").isNull(), F.lit("no_symbol"))
        .when(no_price, F.lit("no_price"))
        .when(_missing(F.col("volume")), F.lit("no_volume"))
    )


def rejected_bars(raw: DataFrame) -> DataFrame:
    """The raw lines curation drops, as written, each with its first reason."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def clean_bars(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable raw lines, typed: the candidates for each (symbol, date).

    Columns: snapshot, fetched_at, symbol, date, open, high, low, close,
    adj_close, volume, category (as landed, possibly NULL), then ``extra``.
    """
    ok = F.lit(True)
    for c in PRICE_FIELDS + ["volume"]:
        ok = ok & ~_missing(F.col(c))
    return (
        raw.withColumn("_date", leading_date("date"))
        .where(F.col("_date").isNotNull() & F.col("symbol").isNotNull() & ok)
        .select(
            "snapshot",
            "fetched_at",
            "symbol",
            F.col("_date").alias("date"),
            *[F.col(c) for c in PRICE_FIELDS],
            nan_to_null("adj_close").alias("adj_close"),
            whole_number("volume").alias("volume"),
            "category",
            *extra,
        )
    )


def winner_order() -> list[Column]:
    """Ordering of a (symbol, date) group: latest snapshot first, then the tie break."""
    return [F.col("snapshot").desc()] + [F.col(c).asc_nulls_first() for c in TIE_BREAK]


def keep_latest(candidates: DataFrame, keys: tuple[str, ...] = ("symbol", "date")) -> DataFrame:
    """One row per key: the candidate from the greatest snapshot name.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated copies of a bar are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*winner_order())
    return (
        candidates.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def finish_curated(winners: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Category default and calendar parts; the curated column layout."""
    return winners.select(
        "symbol",
        "date",
        *VALUE_FIELDS,
        F.coalesce(F.col("category"), F.lit(UNCATEGORIZED)).alias("category"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        *extra,
    )


def curate_prices(raw: DataFrame, keep_snapshot: bool = False) -> DataFrame:
    """Raw snapshot lines -> one curated bar per (symbol, date).

    Symbols are taken exactly as written; the landed category is kept (NULL
    becomes 'uncategorized').  With ``keep_snapshot`` the winning snapshot name
    is kept as an extra column.
    """
    winners = keep_latest(clean_bars(raw))
    return finish_curated(winners, ("snapshot",) if keep_snapshot else ())


def curate_landed(raw: DataFrame, symbol_map: DataFrame | None) -> DataFrame:
    """Curated bars of raw lines with a ``labelled`` flag, which is false in files without a category column.

    Bars of labelled files keep their category and the map is not consulted.
    The others get that of every listing of their symbol, so a symbol listed
    twice yields two rows; unlisted symbols, and all without a map, are
    'uncategorized'.
    """
    bars = finish_curated(keep_latest(clean_bars(raw, ("labelled",))), ("labelled",))
    if symbol_map is None:
        return bars.select(*CURATED_COLUMNS)
    listings = symbol_map.select(F.col("symbol").alias("_symbol"), F.col("category").alias("_listed"))
    bare = ~F.col("labelled")
    return (
        bars.join(listings, bare & (F.col("symbol") == F.col("_symbol")), "left")
        .withColumn("category", F.when(bare, F.coalesce("_listed", F.lit(UNCATEGORIZED))).otherwise(F.col("category")))
        .select(*CURATED_COLUMNS)
    )


def restate_adjusted_closes(raw: DataFrame) -> DataFrame:
    """Curated bars whose adjusted closes all share the basis of the symbol's last day.

    Every run adjusts prices as of its own date, so only ratios within one run
    can be trusted.  For two neighbouring days the ratio comes from the latest
    run that has positive prices for both (1 without such a run); multiplied
    from the last day backwards, they give each day's factor on the close.
    """
    per_run = keep_latest(clean_bars(raw), ("symbol", "date", "snapshot"))
    bars = finish_curated(keep_latest(per_run)).withColumn(
        "_day", F.row_number().over(Window.partitionBy("symbol").orderBy("date"))
    )
    run = Window.partitionBy("symbol", "snapshot").orderBy("_day")
    links = (
        per_run.where("close > 0 AND adj_close > 0")
        .select("symbol", "date", "snapshot", (F.col("adj_close") / F.col("close")).alias("_ratio"))
        .join(bars.select("symbol", "date", "_day"), ["symbol", "date"])
        .withColumn("_next", F.lead(F.struct("_day", "_ratio")).over(run))
        .where("_next._day = _day + 1")
        .groupBy("symbol", "_day")
        .agg(F.max_by(F.col("_ratio") / F.col("_next._ratio"), "snapshot").alias("_link"))
    )
    onwards = Window.partitionBy("symbol").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    factor = F.exp(F.sum(F.ln(F.coalesce("_link", F.lit(1.0)))).over(onwards))
    return (
        bars.join(links, ["symbol", "_day"], "left")
        .withColumn("adj_close", F.col("close") * factor)
        .select(*CURATED_COLUMNS)
    )


def dedupe_summary(raw: DataFrame) -> DataFrame:
    """Per (symbol, date): the winning snapshot and how many candidates it beat."""
    return clean_bars(raw).groupBy("symbol", "date").agg(
        F.max("snapshot").alias("snapshot"),
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("snapshot").alias("snapshots"),
    )


def latest_snapshot_rows(raw: DataFrame) -> DataFrame:
    """The rows of the most recent collection run.

    The run with the greatest fetched_at wins, ties going to the greatest
    snapshot name.  Only the per-snapshot maximum travels through the
    shuffle; the rows themselves are filtered in place.
    """
    latest = raw.groupBy().agg(
        F.max(F.struct("fetched_at", "snapshot")).alias("_latest")
    ).select(
        F.when(
            F.col("_latest").isNull(), F.raise_error(F.lit("no raw snapshot exists"))
        ).otherwise(F.col("_latest.snapshot")).alias("_snapshot")
    )
    return raw.join(F.broadcast(latest), raw["snapshot"] == latest["_snapshot"]).drop("_snapshot")


# Column names providers and older snapshots use, mapped to the canonical ones.
CANONICAL_NAMES = {
    "Date": "date", "Open": "open", "High": "high", "Low": "low", "Close": "close",
    "Adj Close": "adj_close", "AdjClose": "adj_close", "Volume": "volume",
}


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename provider-style columns ('Adj Close', 'Date', ...) to the canonical names."""
    present = {old: new for old, new in CANONICAL_NAMES.items() if old in df.columns and new not in df.columns}
    return df.withColumnsRenamed(present) if present else df


def fill_missing_category(df: DataFrame) -> DataFrame:
    """NULL category becomes 'uncategorized'."""
    return df.withColumn("category", F.coalesce(F.col("category"), F.lit(UNCATEGORIZED)))


def ensure_category(df: DataFrame, symbol_map: DataFrame | None = None) -> DataFrame:
    """Give every bar a category.

    A table that has a ``category`` column keeps it (NULL filled) and the map
    is not consulted; one without it is joined with every listing of the map
    (a symbol listed twice yields two rows); with no usable map every bar
    is 'uncategorized'.
    """
    if "category" in df.columns:
        return fill_missing_category(df)
    if symbol_map is None:
        return df.withColumn("category", F.lit(UNCATEGORIZED))
    listings = symbol_map.select("symbol", F.col("category"))
    return fill_missing_category(df.join(listings, "symbol", "left"))


def usable_category_map(spark: SparkSession, path: str) -> DataFrame | None:
    """The category map at ``path``; a missing, empty or malformed one is reported as a warning and gives None."""
    import warnings

    from tidemark.sources.config import read_category_map

    try:
        listings = read_category_map(spark, path)
        if listings.isEmpty():
            raise ValueError("the category map is empty")
    except Exception as exc:
        warnings.warn(f"category map {path} unusable ({exc}); bars are left uncategorized", stacklevel=2)
        return None
    return listings


def ensure_category_from_file(df: DataFrame, path: str) -> DataFrame:
    """``ensure_category`` with the map read from a JSON file, if it is usable."""
    if "category" in df.columns:
        return fill_missing_category(df)
    return ensure_category(df, usable_category_map(df.sparkSession, path))


def select_price(df: DataFrame) -> DataFrame:
    """Add ``price``: the adjusted close column if the table has one, else close.

    The choice is made per table, not per row, so a NULL adjusted close
    stays NULL.
    """
    for name in ("adj_close", "AdjClose", "Adj Close", "close", "Close"):
        if name in df.columns:
            return df.withColumn("price", F.col(f"`{name}`"))
    raise ValueError("the table has no close price column")


def sort_bars(df: DataFrame) -> DataFrame:
    """Bars in (symbol, date) order."""
    return df.orderBy("symbol", "date")
