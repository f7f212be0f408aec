"""Wide-column reads over a folder holding the ``wide_cells`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import cells
from shelfrank.sources.tables import read_table

# Lower bound of the crawl-time filter: 2026-12-01T00:00:00Z in epoch ms.
STANDARD_BOUND_MS = 1796083200000


def wide_table_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per row key with the newest value of each crawl-table cell.

    Two cells differ only in the case of their names. The result belongs to a
    session of its own in which column names are case-sensitive, so that it
    can be stored with both.
    """
    session = spark.newSession()
    for setting in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        session.conf.set(setting, spark.conf.get(setting))
    session.conf.set("spark.sql.caseSensitive", "true")
    return cells.wide_table_scan(read_table(session, folder, "wide_cells"))


def cell_filter_scan_job(spark: SparkSession, folder: str, bound: int = STANDARD_BOUND_MS) -> DataFrame:
    """Row keys whose newest binary crawl time is at least the bound."""
    return cells.cell_filter_scan(read_table(spark, folder, "wide_cells"), bound)


def filtered_row_count_job(spark: SparkSession, folder: str, bound: int = STANDARD_BOUND_MS) -> DataFrame:
    """Number of row keys passing the binary crawl-time bound."""
    return cells.filtered_row_count(read_table(spark, folder, "wide_cells"), bound)


def row_cell_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every row key's newest cell values as text, in family and qualifier order."""
    return cells.row_cell_values(read_table(spark, folder, "wide_cells"))
