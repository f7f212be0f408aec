"""Run-log jobs over a folder holding the ``run_events`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import runlog
from shelfrank.sources.tables import read_table

# Moment the freshness of the last finished run is judged at.
STANDARD_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def events(spark: SparkSession, folder: str) -> DataFrame:
    """The run log table."""
    return read_table(spark, folder, "run_events")


def run_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every run and platform."""
    return runlog.run_status(events(spark, folder))


def pending_platforms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run and platform pairs still waiting to start."""
    return runlog.pending_platforms(runlog.run_status(events(spark, folder)))


def latest_submission_job(spark: SparkSession, folder: str) -> DataFrame:
    """Newest pending run per platform; older ones marked skipped."""
    return runlog.latest_submission(runlog.run_status(events(spark, folder)))


def last_success_job(spark: SparkSession, folder: str, as_of: dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """Latest finished event and whether it is at least an hour old."""
    return runlog.last_success(events(spark, folder), as_of)


def run_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown and missing platforms of every run."""
    return runlog.run_coverage(events(spark, folder), (1, 2, 3))
