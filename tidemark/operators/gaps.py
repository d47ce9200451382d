"""Which days of a wanted history have no bar yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_ranges(bars: DataFrame, listings: DataFrame, start: str, end: str) -> DataFrame:
    """For every listed symbol without a bar on some day: position, symbol and ``ranges`` (first, last) of such days.

    Days run from ``start`` to ``end``, both included, weekends too.  A symbol without bars has one range.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    symbols = listings.groupBy("symbol").agg(F.min("position").alias("position"))
    held = bars.join(symbols, "symbol").where(F.col("date").between(first, last)).select("position", "symbol", "date")
    marks = held.unionByName(symbols.select("position", "symbol", F.date_sub(first, 1).alias("date")))
    following = F.lead("date").over(Window.partitionBy("symbol").orderBy("date"))
    gaps = marks.select(
        "position", "symbol", F.date_add("date", 1).alias("first"),
        F.date_sub(F.coalesce(following, F.date_add(last, 1)), 1).alias("last"),
    )
    return gaps.where("first <= last").groupBy("position", "symbol").agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges")
    )
