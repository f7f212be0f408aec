"""Typed inputs of a report run, read from a folder of crawl tables or another source.

Each function describes a lazy plan; nothing is read until an action runs.
Platform filters are on the raw ``platform`` column so they reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.config import ReportConfig
from shelfrank.functions import columns as C
from shelfrank.operators.decode import (
    decode_comment_provinces,
    decode_comments,
    decode_history,
    decode_hot_sellers,
    decode_products,
)
from shelfrank.operators.filters import eligible_products, recent_scan
from shelfrank.operators.ranking import rank_by_policy
from shelfrank.sources.tables import Source, read_platform_table


def recent_products(spark: SparkSession, folder: Source, cfg: ReportConfig) -> DataFrame:
    """Raw product rows of the configured platforms inside the look-back."""
    raw = read_platform_table(spark, folder, "product_detail", cfg.platforms)
    return recent_scan(raw, cfg.as_of, cfg.look_back_days)


def eligible(spark: SparkSession, folder: Source, cfg: ReportConfig) -> DataFrame:
    """Decoded, recent and eligible products of the configured platforms."""
    return eligible_products(decode_products(recent_products(spark, folder, cfg), cfg.run_id), cfg.categories)


def ranked(spark: SparkSession, folder: Source, cfg: ReportConfig) -> DataFrame:
    """Eligible products with ``rank`` and ``metric``, top k per platform and category."""
    return rank_by_policy(eligible(spark, folder, cfg), cfg.top_k, cfg.policy)


def _side(spark: SparkSession, folder: Source, name: str, cfg: ReportConfig, platforms, time_column: str):
    raw = read_platform_table(spark, folder, name, platforms)
    if cfg.side_tables_recent:
        raw = recent_scan(raw, cfg.as_of, cfg.look_back_days, time_column)
    return raw


def hot_sellers(spark: SparkSession, folder: Source, cfg: ReportConfig, platforms=None) -> DataFrame:
    """Decoded hot sellers of the given (or configured) platforms."""
    raw = _side(spark, folder, "hot_shell", cfg, platforms or cfg.platforms, "downloadTime")
    return decode_hot_sellers(raw, cfg.run_id)


def comments(spark: SparkSession, folder: Source, cfg: ReportConfig, platforms=None) -> DataFrame:
    """Decoded comments of the given (or configured) platforms."""
    raw = _side(spark, folder, "comment_detail", cfg, platforms or cfg.platforms, "creationTime")
    return decode_comments(raw)


def comment_provinces(spark: SparkSession, folder: Source, cfg: ReportConfig, platforms=None) -> DataFrame:
    """Comment provinces of the given (or configured) platforms."""
    raw = _side(spark, folder, "comment_detail", cfg, platforms or cfg.platforms, "creationTime")
    return decode_comment_provinces(raw)


def comment_facts(spark: SparkSession, folder: Source, cfg: ReportConfig, platforms) -> DataFrame:
    """Comments with creation time, product ID and province, in one projection."""
    raw = _side(spark, folder, "comment_detail", cfg, platforms or cfg.platforms, "creationTime")
    return raw.selectExpr(
        f"{C.platform_id_sql()} AS platformID",
        "rowkey",
        f"{C.missing_time_sql(C.quoted('creationTime'))} AS creationTime",
        "productID",
        "userProvince AS areaName",
    )


def history(spark: SparkSession, folder: Source, cfg: ReportConfig, platforms=None) -> DataFrame:
    """Decoded crawl history of the given (or configured) platforms."""
    raw = _side(spark, folder, "crawl_history", cfg, platforms or cfg.platforms, "downloadTime")
    return decode_history(raw)
