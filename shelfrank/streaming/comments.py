"""Comment statistics maintained as comments stream in.

A comment is identified by (platform, rowkey). Repeated deliveries of an
identity are dropped by streaming deduplication before counting; since
comments may arrive late by any amount, identities are remembered without a
watermark, in a state store on disk. First times are a plain min, which
repeats cannot change: each batch stores its own, and reading merges them, so
they need no state. Results therefore depend neither on arrival order nor
on batching, and progress checkpoints make restarts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.columns import platform_id, province_key, with_missing_time
from shelfrank.session import folder_exists
from shelfrank.sources.tables import SCHEMAS
from shelfrank.streaming import upserts


def read_comment_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Comment rows of the Parquet files under ``path`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS["comment_detail"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def comment_rows(stream: DataFrame) -> DataFrame:
    """Decoded comments that name a product."""
    pid = F.col("productID")
    return stream.where(pid.isNotNull() & (pid != "")).select(
        platform_id("platform").alias("platformID"),
        "rowkey",
        "productID",
        with_missing_time("creationTime").alias("creationTime"),
        province_key("userProvince").alias("province"),
    )


def first_time_updates(rows: DataFrame) -> DataFrame:
    """Per (platformID, productID): smallest creation time over all decoded comments.

    A min is unchanged by repeated rows, so no deduplication is needed.
    """
    return rows.groupBy("platformID", "productID").agg(F.min("creationTime").alias("first_comment_time"))


def identity_count_updates(stream: DataFrame, groups: tuple[str, ...] = ("platformID", "productID")) -> DataFrame:
    """Distinct comment identities per group.

    An identity is counted once per group it occurs in, whichever of its
    copies arrives first, so the count does not depend on arrival order.
    """
    rows = comment_rows(stream).dropDuplicates([*groups, "rowkey"])
    return rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("comments"))


FIRST_TIME_SCHEMA = "platformID int, productID string, first_comment_time string"
COUNT_SCHEMA = "platformID int, productID string, comments bigint"
PROVINCE_SCHEMA = "platformID int, productID string, province string, comments bigint"
# What comment_stream_first_time stores, and how the rows of several batches merge: first times only fall, counts only rise.
FIRST_TIME_LOGS = {
    "first_time": (FIRST_TIME_SCHEMA, "min(first_comment_time) AS first_comment_time"),
    "counts": (COUNT_SCHEMA, "max(comments) AS comments"),
}


def comment_stream_first_time(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Bring the first-time table under ``state_dir`` up to date and return it.

    Two streams keep it: one the first time per product, one the distinct
    identities per product; the table is their join on the product.
    """
    times = comment_rows(read_comment_stream(spark, source, files_per_batch)).select("platformID", "productID", "creationTime")
    log, progress = f"{state_dir}/first_time", f"{state_dir}/checkpoint_first_time"
    if folder_exists(spark, f"{progress}/state"):  # Spark resumes a stream that was begun with state only with its state
        upserts.run_to_end(first_time_updates(times), log, progress)
    else:
        upserts.run_to_end(times, log, progress, changes=first_time_updates)
    upserts.run_to_end(
        identity_count_updates(read_comment_stream(spark, source, files_per_batch)),
        f"{state_dir}/counts",
        f"{state_dir}/checkpoint_counts",
    )
    return stored_first_times(spark, state_dir)


def province_stream_counts(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Bring the province-count table under ``state_dir`` up to date and return it."""
    groups = ("platformID", "productID", "province")
    upserts.run_to_end(
        identity_count_updates(read_comment_stream(spark, source, files_per_batch), groups),
        f"{state_dir}/table",
        f"{state_dir}/checkpoint",
    )
    return upserts.current_rows(spark, f"{state_dir}/table", list(groups), PROVINCE_SCHEMA)


def compact_first_times(spark: SparkSession, state_dir: str, remove: bool = True) -> None:
    """Replace the stored changes of ``comment_stream_first_time`` by a snapshot.

    With ``remove`` off, the replaced changes stay until the next compaction;
    they are not read any more.
    """
    for name, (schema, merge) in FIRST_TIME_LOGS.items():
        upserts.write_snapshot(spark, f"{state_dir}/{name}", ["platformID", "productID"], schema, merge)
        if remove:
            upserts.remove_replaced(spark, f"{state_dir}/{name}")


def stored_first_times(spark: SparkSession, state_dir: str) -> DataFrame:
    """First comment time and distinct comments of every product, as stored under ``state_dir``."""
    keys = ["platformID", "productID"]
    first, counts = (
        upserts.current_rows(spark, f"{state_dir}/{name}", keys, schema, merge) for name, (schema, merge) in FIRST_TIME_LOGS.items()
    )
    return first.join(counts, on=keys, how="inner").select(*keys, "first_comment_time", "comments")
