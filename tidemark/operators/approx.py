"""Approximate statistics with bounded error, computed in one mergeable pass.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna sketch that
merges across partitions); ``accuracy`` bounds the rank error at ``n /
accuracy``.  Distinct counts use HyperLogLog++.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000


def approx_return_quantiles(returns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (category, year): exact count and approximate 1st, 50th, 99th percentiles of ret."""
    q = F.percentile_approx("ret", [0.01, 0.5, 0.99], accuracy)
    return (
        returns.where(F.col("ret").isNotNull())
        .groupBy("category", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("category", "year", "n",
                F.col("q")[0].alias("q01"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q99"))
    )


def approx_volume_percentiles(curated: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per symbol: bar count, approximate median and 90th-percentile volume."""
    q = F.percentile_approx("volume", [0.5, 0.9], accuracy)
    return curated.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), q.alias("q")).select(
        "symbol", "bars",
        F.col("q")[0].cast("bigint").alias("median_volume"),
        F.col("q")[1].cast("bigint").alias("p90_volume"),
    )
