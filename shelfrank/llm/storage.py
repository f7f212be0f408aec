"""Reading the document tables and keeping intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import require_checkpoint_dir
from shelfrank.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(table_path(folder, "documents"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    For wide intermediate results: compressed, and read again column by
    column. Narrow ones use ``shelfrank.session.stable``.
    """
    path = f"{require_checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """How many ways keyed work is dealt out: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def texts_as_bytes(docs: DataFrame, *keep: str) -> DataFrame:
    """The named columns and ``text`` as UTF-8 bytes, a null text as none."""
    return docs.select(*keep, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
