"""Session helpers: a configured session for the command line, the shared
checkpoint folder, and persisting intermediate results reliably.

Intermediate results that later steps must see unchanged (document IDs, a
fitted vocabulary) are checkpointed to the folder the cluster names in
``spark.checkpoint.dir``: a shared, fault-tolerant location, so a lost
executor never takes the data with it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from the context or the configuration."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, applying ``spark.checkpoint.dir`` if needed.

    A local session that names none keeps checkpoints below its warehouse
    folder. On a cluster that folder may be one machine's own, so there a
    missing setting is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Use it where later steps must see exactly the same rows (for example
    generated IDs) and where recomputation would be costly.
    """
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever file system it names."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def build_session(app_name: str = "shelfrank", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: adaptive execution on,
    UTC session time, no web UI, and stream state on disk instead of in memory."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        .getOrCreate()
    )
