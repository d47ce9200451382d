"""From the provider's batches to landed snapshots, as a stream.

Each announced batch of quotes becomes one CSV snapshot, which is then announced to the
streams that read snapshots (``streaming.snapshots``).  Names follow from the batch's
place in the stream, so a batch that is landed again after a stop
replaces its own snapshot and is not announced twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import categories
from tidemark.sinks.versions import path_exists
from tidemark.sources.raw import RAW_FIELDS
from tidemark.streaming.snapshots import ANNOUNCEMENTS_AT_ONCE, announce_once

QUOTES_SCHEMA = (
    "date timestamp, symbols array<string>, open array<double>, high array<double>, low array<double>, "
    "close array<double>, adj_close array<double>, volume array<double>, batch string"
)


def announce_quotes(spark: SparkSession, arrivals: str, batches: list[str], arrived: datetime) -> None:
    """Tell the collector that these provider batches (``batch=<id>`` folders of quotes) are complete."""
    stamp = arrived.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")
    announce_once(spark, arrivals, f"{stamp}-{min(batches)}", [{"batch": batch, "arrived": stamp} for batch in batches])


def land_quotes_stream(spark: SparkSession, quotes_root: str, announced: str, symbol_map: DataFrame,
                       raw_root: str, arrivals: str, job_dir: str) -> None:
    """Land every announced batch of quotes as a snapshot under ``raw_root`` and announce it in ``arrivals``.

    Quotes are reshaped and labelled as a collection run does.  Later batches get greater names; those that arrived
    together follow the order of their ids.  A batch without rows lands nothing.
    """

    def handle(announcement: DataFrame, batch_id: int) -> None:
        batches = sorted({(r["arrived"], r["batch"]) for r in announcement.collect()})
        names = [(batch, f"quotes_{arrived}_n{batch_id:08d}_{k:04d}.csv") for k, (arrived, batch) in enumerate(batches)]
        if not names:
            return
        quotes = (
            spark.read.schema(QUOTES_SCHEMA).option("basePath", quotes_root)
            .parquet(*[f"{quotes_root}/batch={batch}" for batch, _ in names])
            .join(F.broadcast(spark.createDataFrame(names, "batch string, snapshot string")), "batch")
        )
        rows = categories.lookup_category(categories.unpivot_quotes(quotes, keep=("snapshot",)), symbol_map)
        (
            rows.select(*RAW_FIELDS, "snapshot").repartition("snapshot").sortWithinPartitions("snapshot", "symbol", "date")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot")
            .options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(raw_root)
        )
        landed = [f"snapshot={name}" for _, name in names if path_exists(spark, f"{raw_root}/snapshot={name}")]
        announce_once(spark, arrivals, f"quotes-{batch_id:08d}", [{"entry": entry} for entry in landed])

    query = (
        spark.readStream.schema("batch string, arrived string").option("maxFilesPerTrigger", ANNOUNCEMENTS_AT_ONCE).json(announced)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
