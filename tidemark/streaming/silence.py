"""Alerts for symbols that stop arriving while others go on.

A symbol is silent while its newest date lies more than some days behind the
newest date of any symbol.  Each micro-batch goes through its snapshots in order
of arrival, starting from where the batch before left every symbol, so silence is
noticed without any new row of the symbol and the result doesn't depend on how
snapshots are grouped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.curate import clean_bars
from tidemark.sinks.versions import version_numbers
from tidemark.streaming.snapshots import run_until_caught_up

#: Each symbol's newest date, and the snapshot after which it fell silent, if it still is.
STATE_SCHEMA = "symbol string, last_date date, alert string"
OPENED_SCHEMA = "symbol string, snapshot string, fetched_at timestamp, last_date date"
CLOSED_SCHEMA = "symbol string, snapshot string, ended_by string"


def _latest(spark: SparkSession, folder: str, before: int) -> DataFrame:
    """The state as the last batch before ``before`` left it."""
    complete, _ = version_numbers(spark, folder)
    usable = [n for n in complete if n < before]
    if not usable:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(f"{folder}/{usable[-1]}")


def _arrivals(rows: DataFrame, came: DataFrame, newest: date | None) -> list[dict]:
    """The batch's snapshots in order of arrival, each with the newest date seen up to it."""
    first = rows.groupBy("snapshot").agg(F.min("fetched_at").alias("fetched_at"))
    dates = came.groupBy("snapshot").agg(F.max("last_date").alias("date"))
    found = []
    for r in first.join(dates, "snapshot", "left").orderBy("fetched_at", "snapshot").collect():
        newest = max((d for d in (newest, r["date"]) if d), default=None)
        found.append({"snapshot": r["snapshot"], "fetched_at": r["fetched_at"], "newest": newest})
    return found


def _follow(came: DataFrame, state: DataFrame, arrivals: list[dict], max_days: int) -> DataFrame:
    """Every stretch of the batch in which a symbol's newest date stays the same, with what it opens or ends.

    Silence takes up the end of a stretch: it starts when the newest date of all has moved on far enough.
    """
    steps = F.broadcast(came.sparkSession.createDataFrame(
        [(k, a["snapshot"], a["fetched_at"], a["newest"]) for k, a in enumerate(arrivals)],
        "at int, snapshot string, fetched_at timestamp, newest date",
    ))
    came = came.join(steps.select("snapshot", F.col("at").alias("start")), "snapshot")
    stretches = state.select("symbol", F.lit(-1).alias("start"), "last_date", "alert").unionByName(
        came.select("symbol", "start", "last_date", F.lit(None).cast("string").alias("alert"))
    )
    by_symbol = Window.partitionBy("symbol").orderBy("start")
    so_far = by_symbol.rowsBetween(Window.unboundedPreceding, 0)
    # The newest date of all never goes back, so each date has one step from which on it lies too far behind.
    behind = (
        stretches.select("last_date").distinct()
        .join(steps, F.datediff("newest", "last_date") > max_days)
        .groupBy("last_date").agg(F.min("at").alias("behind"))
    )
    return (
        stretches.withColumn("last_date", F.max("last_date").over(so_far))
        .withColumn("end", F.coalesce(F.lead("start").over(by_symbol), F.lit(len(arrivals))))
        .join(F.broadcast(behind), "last_date", "left")
        .withColumn("at", F.when(F.col("behind") < F.col("end"), F.greatest("start", "behind")))
        .join(F.broadcast(steps.select("at", F.struct("at", "snapshot", "fetched_at").alias("silent"))), "at", "left")
        .join(F.broadcast(steps.select(F.col("at").alias("start"), F.col("snapshot").alias("came_with"))), "start", "left")
        .withColumn("was_silent", F.coalesce(F.lag(F.col("silent").isNotNull() | F.col("alert").isNotNull()).over(by_symbol), F.lit(False)))
        .withColumn("goes_on", F.col("was_silent") & (F.col("silent.at") == F.col("start")))
        .withColumn("opened", F.col("silent").isNotNull() & F.col("alert").isNull() & ~F.coalesce("goes_on", F.lit(False)))
        .withColumn("alert", F.last(F.when(F.col("opened"), F.col("silent.snapshot")).otherwise(F.col("alert")), ignorenulls=True).over(so_far))
        .withColumn("ended", F.col("was_silent") & ~F.coalesce("goes_on", F.lit(False)))
        .withColumn("ended_alert", F.when(F.col("ended"), F.lag("alert").over(by_symbol)))
        .withColumn("ended_by", F.when(F.col("ended"), F.col("came_with")))
        .withColumn("is_last", F.lead("start").over(by_symbol).isNull())
    )


def silent_symbol_stream(spark: SparkSession, raw_root: str, arrivals: str, job_dir: str, max_days: int = 30) -> str:
    """Open an alert when a symbol falls silent and close it when the symbol returns; returns the alerts' folder.

    A batch writes its own folders of opened and closed alerts and of the state, so a replay changes nothing.
    """
    alerts, states = f"{job_dir}/alerts", f"{job_dir}/symbols"

    def handle(rows: DataFrame, batch_id: int) -> None:
        state = _latest(spark, states, batch_id)
        came = clean_bars(rows).groupBy("symbol", "snapshot").agg(F.max("date").alias("last_date")).checkpoint()
        order = _arrivals(rows, came, state.agg(F.max("last_date")).first()[0])
        followed = _follow(came, state, order, max_days).checkpoint()
        followed.where("opened").select("symbol", "silent.snapshot", "silent.fetched_at", "last_date").write.mode("overwrite").parquet(
            f"{alerts}/opened/batch={batch_id}"
        )
        followed.where("ended").select("symbol", F.col("ended_alert").alias("snapshot"), "ended_by").write.mode("overwrite").parquet(
            f"{alerts}/closed/batch={batch_id}"
        )
        still = F.when(F.col("silent").isNotNull(), F.col("alert"))
        followed.where("is_last").select("symbol", "last_date", still.alias("alert")).write.mode("overwrite").parquet(f"{states}/{batch_id}")

    run_until_caught_up(spark, raw_root, arrivals, f"{job_dir}/checkpoint", handle)
    return alerts


def silences(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts so far: symbol, snapshot, fetched_at, last_date, and ended_by if the symbol has returned."""
    opened = spark.read.schema(OPENED_SCHEMA).parquet(f"{alerts}/opened")
    closed = spark.read.schema(CLOSED_SCHEMA).parquet(f"{alerts}/closed")
    return opened.join(closed, ["symbol", "snapshot"], "left").select("symbol", "snapshot", "fetched_at", "last_date", "ended_by")
