"""An idempotent upsert log as the sink of update-mode streaming queries.

Each micro-batch's changed rows are written to their own folder, named by
the batch ID and overwritten if the batch is replayed after a failure, so a
restart never double-writes. The current table is the latest row of every
key across batches, or what a merge of all its rows gives: a minimum needs no
running total, so its stream keeps no state.

Compaction keeps the log short. It writes the current table as a snapshot
named after the newest batch in it, then removes the batches that this makes
superfluous. Readers take the newest complete snapshot and the batches after
it, so they see the same rows before, between and after the two steps, and a
compaction that stopped half-way is finished by the next one.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import ROCKSDB, folder_exists

# State is kept on disk. Its rows aren't counted: for that metric, each write would look up its key once more.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Folders that this process has written. Compaction removes no others.
_written: set[str] = set()


def batch_writer(path: str, changes: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending a batch's rows, or the ``changes`` they make, to the log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id}"
        (changes(batch) if changes else batch).write.mode("overwrite").parquet(folder)
        _written.add(folder)

    return write


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _complete(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """The log's fully written folders of a kind, by number."""
    if not folder_exists(spark, path):
        return {}
    files, root = _file_system(spark, path)
    names = [x.getPath().getName() for x in files.listStatus(root)]
    found = {int(m[1]): f"{path}/{name}" for name in names if (m := re.fullmatch(rf"{kind}=(\d+)", name))}
    return {number: folder for number, folder in found.items() if folder_exists(spark, f"{folder}/_SUCCESS")}


def live_folders(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """(folders that make up the current table, oldest first; folders that a snapshot has replaced)."""
    snapshots, batches = _complete(spark, path, "snapshot"), _complete(spark, path, "batch_id")
    newest = max(snapshots, default=-1)
    live = [snapshots[newest]] if snapshots else []
    live += [batches[number] for number in sorted(batches) if number > newest]
    return live, [folder for folder in [*snapshots.values(), *batches.values()] if folder not in live]


def current_rows(spark: SparkSession, path: str, keys: list[str], schema: str, merge: str | None = None) -> DataFrame:
    """The latest row of each key in an upsert log, or the SQL aggregate ``merge`` of all its rows."""
    live, _ = live_folders(spark, path)
    if not live:
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).parquet(*live)
    values = [c for c in log.columns if c not in keys]
    if len(live) == 1:  # a batch or snapshot has each key once
        return log.select(*keys, *values)
    if merge:
        return log.groupBy(*keys).agg(F.expr(merge))
    number = F.regexp_extract(F.input_file_name(), r"/(?:snapshot|batch_id)=(\d+)/[^/]*$", 1).cast("long")
    latest = log.withColumn("_batch", number).groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def write_snapshot(spark: SparkSession, path: str, keys: list[str], schema: str, merge: str | None = None) -> None:
    """Store the current table as the snapshot of all batches so far.

    Not while the stream is running: a batch that comes in meanwhile would
    have a smaller number than the rows it brings.
    """
    live, _ = live_folders(spark, path)
    if live and "/batch_id=" in live[-1]:
        folder = f"{path}/snapshot={live[-1].rpartition('=')[2]}"
        current_rows(spark, path, keys, schema, merge).write.mode("overwrite").parquet(folder)
        _written.add(folder)


def remove_replaced(spark: SparkSession, path: str) -> list[str]:
    """Remove what the newest snapshot has replaced.

    Only folders written by this process are removed. Those of earlier runs,
    which are returned, are no longer read and can be deleted at any time.
    """
    _, replaced = live_folders(spark, path)
    for folder in sorted(_written.intersection(replaced)):
        files, at = _file_system(spark, folder)
        files.delete(at, True)
        _written.discard(folder)
    return [folder for folder in replaced if folder_exists(spark, folder)]


def compact(spark: SparkSession, path: str, keys: list[str], schema: str) -> list[str]:
    """Replace all batches so far by one snapshot; see ``write_snapshot`` and ``remove_replaced``."""
    write_snapshot(spark, path, keys, schema)
    return remove_replaced(spark, path)


def run_to_end(
    updates: DataFrame,
    sink: str,
    checkpoint: str,
    query_name: str | None = None,
    changes: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process all input available now, then stop.

    ``changes`` makes the rows to store of each batch of ``updates``.

    Progress is kept in ``checkpoint``: running again resumes after the last
    committed batch, so input is never counted twice.

    The stream's state is kept on disk, whatever the session is set to, since
    it grows with the keys seen. A stream begun with another store keeps that.
    Progress reports don't give the number of rows in state.
    """
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(batch_writer(sink, changes))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    conf = updates.sparkSession.conf
    session_settings = {name: conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        conf.set(name, value)
    try:
        query = writer.start()
    finally:
        for name, value in session_settings.items():
            conf.unset(name) if value is None else conf.set(name, value)
    query.awaitTermination()
