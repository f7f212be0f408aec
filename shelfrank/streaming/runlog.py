"""Run status maintained as status events stream in, in any order.

The status of a run and platform is an aggregate of min, max and max_by
over its events (see ``shelfrank.operators.runlog``); each is insensitive
to arrival order and to repeated delivery, so the streaming result after
all events equals the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import runlog
from shelfrank.sources.tables import SCHEMAS
from shelfrank.streaming import upserts

STATUS_SCHEMA = (
    "sparkID string, platformID int, startTime timestamp, endTime timestamp, statusValue int, "
    "statusName string, mark string"
)


def read_event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Run-log events of the Parquet files under ``path`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS["run_events"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def status_updates(stream: DataFrame) -> DataFrame:
    """Per-run status aggregates of a stream of events."""
    agg = stream.groupBy(*runlog.RUN_KEY).agg(*runlog.run_status_aggregates())
    return runlog.finish_run_status(agg)


def run_status_stream(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Bring the run-status table under ``state_dir`` up to date and return it."""
    upserts.run_to_end(
        status_updates(read_event_stream(spark, source, files_per_batch)),
        f"{state_dir}/table",
        f"{state_dir}/checkpoint",
    )
    return upserts.current_rows(spark, f"{state_dir}/table", list(runlog.RUN_KEY), STATUS_SCHEMA)
