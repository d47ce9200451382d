"""How many symbols years of collection share, from small summaries stored once per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.sinks.versions import path_exists

SUMMARY_SCHEMA = "snapshot string, year int, symbols binary"
#: Sketches keep up to 2 to the power of this many hashes: an error of about 0.8 % in a union.
SKETCH_SIZE = 14


def summarise_runs(raw: DataFrame) -> DataFrame:
    """One sketch of the symbols that each snapshot brought, for each UTC year of its rows."""
    return (
        raw.where("symbol IS NOT NULL AND fetched_at IS NOT NULL")
        .groupBy("snapshot", F.year(utc_date("fetched_at")).alias("year"))
        .agg(F.theta_sketch_agg("symbol", SKETCH_SIZE).alias("symbols"))
    )


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """The stored summaries; none before the first run."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(table)


def add_runs(spark: SparkSession, raw: DataFrame, table: str) -> None:
    """Store summaries of the snapshots in ``raw`` that have none yet; earlier ones are neither read again nor changed."""
    stored = read_summaries(spark, table).select("snapshot").distinct()
    new = summarise_runs(raw.join(stored, "snapshot", "left_anti"))
    new.write.mode("append").parquet(table)


def shared_symbols(summaries: DataFrame) -> DataFrame:
    """For each two years: estimates of the symbols in either of them (total) and in both (shared)."""
    years = summaries.groupBy("year").agg(F.theta_union_agg("symbols", SKETCH_SIZE).alias("symbols"))
    later = years.select(F.col("year").alias("year_b"), F.col("symbols").alias("other"))
    return years.withColumnRenamed("year", "year_a").join(later, F.col("year_a") < F.col("year_b")).select(
        "year_a", "year_b",
        F.theta_sketch_estimate(F.theta_union("symbols", "other", SKETCH_SIZE)).alias("total"),
        F.theta_sketch_estimate(F.theta_intersection("symbols", "other")).alias("shared"),
    )
