"""Streaming jobs over a folder of crawl tables.

Each job reads its table as a stream, processes everything available, and
returns the maintained table. Progress and the maintained table live under
a fresh folder of the session's checkpoint location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.jobs import STANDARD_RUN
from shelfrank.session import require_checkpoint_dir
from shelfrank.streaming import comments, rankings, runlog


def stream_path(folder: str, name: str) -> str:
    """A file-stream source path for one table of the folder.

    File sources watch folders or globs; a one-alternative glob selects
    exactly the table's file (or folder of files).
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def _state_dir(spark: SparkSession, name: str) -> str:
    return f"{require_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def comment_stream_first_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """First comment time and distinct comments per product, kept by a stream."""
    return comments.comment_stream_first_time(
        spark, stream_path(folder, "comment_detail"), _state_dir(spark, "comment-first-time")
    )


def province_stream_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct comments per product and province, kept by a stream."""
    return comments.province_stream_counts(
        spark, stream_path(folder, "comment_detail"), _state_dir(spark, "province-counts")
    )


def run_status_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every run and platform, kept by a stream."""
    return runlog.run_status_stream(spark, stream_path(folder, "run_events"), _state_dir(spark, "run-status"))


def live_rankings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top products of every platform and category by their newest pages, kept by a stream."""
    return rankings.live_rankings(spark, stream_path(folder, "product_detail"), _state_dir(spark, "live-rankings"), STANDARD_RUN)
