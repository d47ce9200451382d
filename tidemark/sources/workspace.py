"""Where jobs keep the tables they write.

Jobs that write (curated tables, event windows, snapshots, streaming state)
put their output under the shared folder the cluster names in
``spark.checkpoint.dir``; every executor can reach it and it survives the
loss of any one machine.  A local session without that setting gets a fresh
folder of its own, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_local_roots: dict[int, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session may get its own.

    On a cluster the setting is required: a machine-local folder would vanish
    with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder (HDFS, S3, ...) before running jobs that write"
            )
        key = id(sc)
        if key not in _local_roots:
            _local_roots[key] = tempfile.mkdtemp(prefix="tidemark-")
        root = _local_roots[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    path = f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    local = path.removeprefix("file:")
    if local.startswith("/"):
        os.makedirs(local, exist_ok=True)
    return path


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed once and read back from compressed files, which take less space than a checkpoint."""
    path = f"{fresh_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
