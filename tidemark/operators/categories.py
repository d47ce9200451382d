"""Category labels for symbols, from the category map.

The map is a list of (position, category, symbol) listings.  A symbol may be
listed more than once; the collector labels bars with its *last* listing,
while curation of snapshots that carry no category joins every listing and
so fans a twice-listed symbol out into two rows.  Symbols are exact text:
case and surrounding spaces make different symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.curate import CURATED_COLUMNS, UNCATEGORIZED


def symbol_categories(symbol_map: DataFrame) -> DataFrame:
    """One row per listed symbol: category of its last listing, listings, first_position."""
    return symbol_map.groupBy("symbol").agg(
        F.max_by("category", "position").alias("category"),
        F.count(F.lit(1)).alias("listings"),
        F.min("position").alias("first_position"),
    )


def lookup_category(df: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Replace ``category`` by the symbol's last listed category, or 'uncategorized'."""
    cats = symbol_categories(symbol_map).select("symbol", F.col("category").alias("_mapped"))
    base = df.drop("category") if "category" in df.columns else df
    return base.join(cats, "symbol", "left").withColumn(
        "category", F.coalesce(F.col("_mapped"), F.lit(UNCATEGORIZED))
    ).drop("_mapped")


def categorised_bars(curated: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Curated bars labelled from every listing of their symbol (fan-out kept)."""
    listings = symbol_map.select("symbol", F.col("category").alias("_listed"))
    return (
        curated.drop("category")
        .join(listings, "symbol", "left")
        .withColumn("category", F.coalesce(F.col("_listed"), F.lit(UNCATEGORIZED)))
        .select(*CURATED_COLUMNS)
    )


def membership_conflicts(curated: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Audit of the map against the bars: 'multi', 'unmapped' and 'no_bars' symbols."""
    listed = symbol_map.groupBy("symbol").agg(
        F.array_sort(F.collect_set("category")).alias("categories")
    )
    traded = curated.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"))
    both = listed.join(traded, "symbol", "full")
    cats = F.coalesce(F.col("categories"), F.array().cast("array<string>"))
    bars = F.coalesce(F.col("bars"), F.lit(0)).cast("bigint")
    kinds = F.filter(
        F.array(
            F.when(F.size(cats) >= 2, F.lit("multi")),
            F.when(F.col("categories").isNull(), F.lit("unmapped")),
            F.when(F.col("categories").isNotNull() & F.col("bars").isNull(), F.lit("no_bars")),
        ),
        lambda k: k.isNotNull(),
    )
    return both.select("symbol", F.explode(kinds).alias("kind"), cats.alias("categories"), bars.alias("bars"))


def raw_category_mismatches(curated: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Per symbol: curated bars whose landed category differs from the current map."""
    mapped = lookup_category(curated.select("symbol", "date", F.col("category").alias("landed")), symbol_map)
    differs = F.col("landed") != F.col("category")
    agg = mapped.groupBy("symbol").agg(
        F.first("category").alias("mapped_category"),
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(differs, 1)).alias("mismatched"),
        F.min(F.when(differs, F.col("date"))).alias("first_date"),
        F.max(F.when(differs, F.col("date"))).alias("last_date"),
    )
    return agg.where(F.col("mismatched") > 0)


def unpivot_quotes(batches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wide provider batches -> one row per (batch row, ticker): the long raw layout, then the columns in ``keep``.

    The value lists are aligned with ``symbols``; NaN becomes NULL, all-NULL
    rows and repeated dates are kept.  ``date`` is the UTC calendar date of
    the batch timestamp.
    """
    from tidemark.functions import nan_to_null, utc_date

    fields = ["open", "high", "low", "close", "adj_close", "volume"]
    zipped = F.arrays_zip(F.col("symbols").alias("symbol"), *[F.col(f).alias(f) for f in fields])
    rows = batches.select(utc_date("date").alias("date"), *keep, F.inline(zipped))
    return rows.select("date", *[nan_to_null(f).alias(f) for f in fields], "symbol", *keep)


def collect_quotes(batches: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Long, categorised snapshot rows of a collection run, sorted by symbol and date."""
    rows = lookup_category(unpivot_quotes(batches), symbol_map)
    return rows.select(
        "date", "open", "high", "low", "close", "adj_close", "volume", "symbol", "category"
    ).orderBy("symbol", "date")


WIDE_SEPARATOR = "__"
WIDE_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]


def unpivot_wide_quotes(wide: DataFrame, symbols: list[str], date_col: str = "date") -> DataFrame:
    """A wide quote table (``<symbol>__<field>`` columns) -> one row per symbol and date.

    Symbols without any column are skipped; rows whose values are all NULL
    are kept.  Field columns a symbol lacks are NULL.
    """
    cols = set(wide.columns)
    structs = []
    for sym in symbols:
        names = {f: f"{sym}{WIDE_SEPARATOR}{f}" for f in WIDE_FIELDS}
        if not any(n in cols for n in names.values()):
            continue
        structs.append(F.struct(
            F.col(date_col).alias("date"),
            *[(F.col(f"`{n}`") if n in cols else F.lit(None)).cast("double").alias(f) for f, n in names.items()],
            F.lit(sym).alias("symbol"),
        ))
    if not structs:
        raise ValueError("none of the requested symbols has columns in the batch")
    return wide.select(F.inline(F.array(*structs)))


def union_quote_batches(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of quote tables, columns aligned by name (missing ones NULL)."""
    if not frames:
        raise ValueError("no quote batch to combine")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
