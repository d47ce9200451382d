"""Filtering URLs by listed hosts and paths.

A blocked Bloom filter, one 64-bit word per block, holds the listed prefixes.
Testing a key is then a join on its block number with a small table, and
only the keys that pass go on to the exact join with the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Listed prefixes per 64-bit block of the filter.
BLOCK_KEYS = 6
#: The filter never has more blocks than this: 16 bytes each, so it can always be broadcast.
MOST_BLOCKS = 1 << 18

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^(?>.*?://)([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^(?>.*?://)[^/?#]*(/[^?#]*)", 1), F.lit(""))


def _with_block(keys: DataFrame, blocks: int) -> DataFrame:
    """Each key's block and its four bits there, all from one hash of the key."""
    places = [f"shiftleft(1L, cast(pmod(shiftright(key_hash, {shift}), 64) as int))" for shift in (0, 8, 16, 24)]
    return (
        keys.withColumn("key_hash", F.xxhash64("listed_host", "listed_path"))
        .withColumn("block", F.pmod(F.shiftright("key_hash", 32), F.lit(blocks)))
        .withColumn("bits", F.expr(" | ".join(places)))
        .drop("key_hash")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that decides each page's URL, and its verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's path; the longest
    fitting rule wins, and of equal rules the least verdict.  A URL that no
    rule fits gets ``default``.  A null URL, or one without ``://``, has an
    empty host and path, which no rule fits.  One row per input row:
    page_id, host, path, rule (host and path together, or null), verdict.
    """
    listed = rules.groupBy(F.col("host").alias("listed_host"), F.col("path").alias("listed_path")).agg(
        F.min("verdict").alias("listed_verdict")
    )
    # The lengths are bounded by the longest URL a list can hold.
    size, lengths = listed.agg(F.count("*"), F.sort_array(F.collect_set(F.length("listed_path")))).first()
    blocks = min(MOST_BLOCKS, size // BLOCK_KEYS + 1)
    bloom = _with_block(listed, blocks).groupBy("block").agg(F.bit_or("bits").alias("set_bits"))

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    distinct = urls.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    reached = F.filter(F.lit(lengths or [0]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = (
        distinct.withColumn("listed_host", F.explode(hosts))
        .withColumn("listed_path", F.explode(F.transform(reached, lambda n: F.substring(F.col("path"), F.lit(1), n))))
    )
    possible = (
        _with_block(keys, blocks)
        .join(F.broadcast(bloom), "block")
        .where(F.col("bits").bitwiseAND(F.col("set_bits")) == F.col("bits"))
        .drop("block", "bits", "set_bits")
    )
    longest = F.struct(F.length("listed_host") + F.length("listed_path"), F.length("listed_host"))
    found = (
        possible.join(listed, ["listed_host", "listed_path"])
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(F.concat("listed_host", "listed_path").alias("rule"), "listed_verdict"), longest).alias("best"))
    )
    return urls.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.listed_verdict", F.lit(default)).alias("verdict"),
    )


def default_rules(spark: SparkSession) -> DataFrame:
    """The listed prefixes that pages are judged by unless a caller brings others."""
    return spark.createDataFrame(RULES, "host string, path string, verdict string")
