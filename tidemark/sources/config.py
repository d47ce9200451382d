"""Readers for the two configuration files: the category map and the event catalog.

* category map: one JSON object, category -> list of symbols, in file order;
* event catalog: one JSON array of {name, anchor_date, window_days?, end_date?}.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENTS_JSON_SCHEMA = "name string, anchor_date string, window_days int, end_date string"


def read_category_map(spark: SparkSession, path: str) -> DataFrame:
    """The category map flattened to (position, category, symbol), in file order.

    ``from_json`` into a map keeps the keys in file order.  The map is one
    JSON value, so positions are computed inside that row: each category's
    offset is the number of listings before it, and a listing's position is
    its category's offset plus its index in the list.  A missing file is an
    error.
    """
    text = spark.read.text(path, wholetext=True)
    entries = F.map_entries(F.from_json("value", "map<string, array<string>>"))
    sizes = F.transform(entries, lambda e: F.size(e["value"]))
    numbered = F.transform(
        entries,
        lambda e, i: F.struct(
            e["key"].alias("category"),
            e["value"].alias("symbols"),
            F.aggregate(F.slice(sizes, 1, i), F.lit(0), lambda acc, n: acc + n).alias("offset"),
        ),
    )
    cats = text.select(F.explode(numbered).alias("c"))
    return cats.select(
        F.col("c.category").alias("category"), F.col("c.offset").alias("offset"),
        F.posexplode("c.symbols").alias("s_pos", "symbol"),
    ).select((F.col("offset") + F.col("s_pos")).cast("bigint").alias("position"), "category", "symbol")


def read_event_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The event catalog JSON array in the world_events layout; malformed JSON fails."""
    return (
        spark.read.schema(EVENTS_JSON_SCHEMA)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path)
    )
