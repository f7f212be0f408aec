"""Reading the crawled tables.

Each table is a Parquet dataset under one folder, named after the table. The
readers only describe the scan; Spark prunes columns and pushes filters down
to the Parquet reader once the plan is known.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.columns import platform_prefix

# Where reports read the shop tables: a folder, or a function that gives the
# rows of a table (by name) for some platforms.
Source = str | Callable[[str, tuple[int, ...]], DataFrame]

PRODUCT_COLUMNS: tuple[str, ...] = (
    "rowkey", "platform", "productID", "productName", "productBrand", "productSpec",
    "productPrice", "commentCount", "enshrineCount", "weeklySales", "monthlySales",
    "salesEvents", "category", "standardCategory", "downloadTime", "productHotSellID",
    "productArea", "fitPeople", "productCode", "categoryPath", "index", "isWorldWide",
    "groupBuying",
)


def _strings(*names: str) -> str:
    return ", ".join(f"`{n}` string" for n in names)


# Stored schemas of the crawl export: shop tables keep every field as the
# crawled text; the run log and the cell table carry typed columns.
SCHEMAS: dict[str, str] = {
    "product_detail": _strings(*PRODUCT_COLUMNS),
    "hot_shell": _strings(
        "rowkey", "platform", "productHotSellID", "productID", "productName", "productSpec", "productPrice",
        "productURL", "downloadTime", "productImage",
    ),
    "comment_detail": _strings("rowkey", "platform", "id", "creationTime", "productID", "userProvince"),
    "crawl_history": _strings("rowKey", "platform", "productID", "downloadTime"),
    "run_events": "eventID bigint, sparkID string, platformID int, eventTime timestamp, statusValue int, "
    "statusName string, mark string",
    "wide_cells": "rowkey string, family string, qualifier string, ts bigint, value binary",
    "corpus_lines": "file_name string, line_no bigint, text string",
}


def table_path(folder: str, name: str) -> str:
    """Path of a table's Parquet data in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the crawl export by name, read with its stored schema.

    A known schema spares the driver from reading file footers to infer one
    and pins the column types the operators rely on.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_platform_table(
    spark: SparkSession, folder: Source, name: str, platforms: int | tuple[int, ...] | None = None
) -> DataFrame:
    """A shop table, optionally limited to some platforms.

    The platform test is on the raw ``platform`` column so that it reaches
    the Parquet scan as a pushed filter; with storage partitioned by platform
    it prunes whole folders.
    """
    if callable(folder):
        return folder(name, platforms)
    df = read_table(spark, folder, name)
    if platforms is None:
        return df
    return df.where(F.col("platform").isin(platform_prefix(platforms)))
