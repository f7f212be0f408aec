"""Review text files as a corpus of lines.

Large files are read in parts by several tasks. A line's number is its place
in its part plus the lines of all earlier parts, so no task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, text): one row per line of every file under ``path``.

    ``file_name`` is the ``file_name`` partition value when the files are
    stored in folders partitioned by file name, otherwise the file's path.
    Several files of one name count as one, in the order of their paths.
    Lines are split on LF; a final line break ends the last line rather than
    starting an empty one, and an empty file has no lines.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file_name") if "file_name" in raw.columns else F.col("_metadata.file_path")
    # One task reads a part from start to end, so places rise by one from line to line.
    lines = raw.select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
    )
    earlier = Window.partitionBy("file_name").orderBy("path", "start").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        lines.groupBy("file_name", "path", "start")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
        .select("path", "start", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    )
    number = F.col("place") - F.col("first") + F.col("before") + 1
    return lines.join(parts, ["path", "start"]).select("file_name", number.alias("line_no"), "text")
