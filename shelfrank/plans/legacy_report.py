"""The older single-platform report, kept for comparison with the live one.

It differs from the live report in every step: products are read whole and
must be crawled after an exact instant (no flag test); platforms 2 and 3
rank by index descending; each hot seller is repeated for every selected
product sharing its group key; listing times come from the first time per
ID and row-key prefix (only prefixes equal to the ID are used), comments
first and crawl history filling values still null; comment provinces are
counted over all row-key containment pairs, null and '' kept apart.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import LEGACY_POLICY, ReportConfig
from shelfrank.operators import aggregates, decode, filters, joins, ranking
from shelfrank.plans import inputs
from shelfrank.plans.report import ReportParts, ranking_bound
from shelfrank.session import stable
from shelfrank.sources.tables import read_platform_table


def legacy_parts(spark: SparkSession, folder: str, cfg: ReportConfig, platform: int) -> ReportParts:
    """The older eligibility and ranking of one platform, computed once."""
    cfg = replace(cfg, platforms=(platform,), policy=LEGACY_POLICY)
    raw = read_platform_table(spark, folder, "product_detail", cfg.platforms)
    cutoff = filters.legacy_cutoff_text(dt.datetime.combine(cfg.as_of, dt.time(0, 0)), cfg.look_back_days)
    eligible = filters.eligible_products_since(decode.decode_products(raw, cfg.run_id), cutoff, cfg.categories)
    ranked = stable(ranking.rank_by_policy(eligible, cfg.top_k, cfg.policy))
    return ReportParts(ranked, ranking_bound(cfg), cfg)


def _prefix_times(facts: DataFrame, parts: ReportParts, time_col: str, key_col: str) -> DataFrame:
    """First time per ID over facts whose row key starts with the ID."""
    ids = joins.ordered_selected_ids(parts.ranked, parts.cfg.categories)
    pairs = joins.rowkey_matches(facts.withColumnRenamed(key_col, "rowkey"), ids, first_only=False, ids_bound=parts.bound)
    pairs = pairs.withColumnRenamed(time_col, "creationTime")
    prefixed = aggregates.first_time_by_key_prefix(pairs, ["platformID"])
    return prefixed.where(F.col("prefix") == F.col("productID")).select("platformID", "productID", "first_time")


def legacy_platform_report(
    spark: SparkSession, folder: str, cfg: ReportConfig, platform: int
) -> tuple[DataFrame, DataFrame]:
    """(product rows, hot-seller rows) of the older report for one platform."""
    parts = legacy_parts(spark, folder, cfg, platform)
    keys = ["platformID", "productID"]
    cols = [c for c in parts.ranked.columns if c not in ("metric", "rank")]
    rows = parts.ranked.select(*cols, "rank", F.lit(None).cast("string").alias("productSalesTime"))

    if platform in cfg.comment_time_platforms:
        comments = inputs.comments(spark, folder, parts.cfg)
        rows = joins.overwrite_by_key(
            rows, _prefix_times(comments, parts, "creationTime", "rowkey"), keys, "productSalesTime", "first_time"
        )
    history = inputs.history(spark, folder, parts.cfg)
    crawl = _prefix_times(history.drop("productID"), parts, "downloadTime", "rowKey")
    upd = crawl.select(*keys, F.col("first_time").alias("_new"))
    rows = (
        rows.join(upd, on=keys, how="left")
        .withColumn("productSalesTime", F.coalesce(F.col("productSalesTime"), F.col("_new")))
        .drop("_new")
    )

    if platform in cfg.province_platforms:
        provinces = inputs.comment_provinces(spark, folder, parts.cfg).drop("productID")
        ids = joins.ordered_selected_ids(parts.ranked, parts.cfg.categories)
        pairs = joins.rowkey_matches(provinces, ids, first_only=False, ids_bound=parts.bound)
        counts = aggregates.province_counts_by_rowkey(pairs, ["platformID"]).withColumn(
            "province", F.coalesce(F.col("areaName"), F.lit("null"))
        )
        summary = aggregates.province_summary(counts, ["platformID"])
        rows = rows.join(summary, on=keys, how="left")
    else:
        rows = rows.withColumn("userProvince", F.lit(None).cast("string"))

    hot = joins.hot_sellers_per_product(inputs.hot_sellers(spark, folder, parts.cfg), parts.ranked, parts.bound)
    return rows.select(*cols, "rank", "productSalesTime", "userProvince"), hot


def legacy_platform_report_job(spark: SparkSession, folder: str, cfg: ReportConfig | None = None) -> DataFrame:
    """JD's product rows of the older report for the standard run."""
    from shelfrank.plans.jobs import REPORT_PLATFORM, STANDARD_RUN

    products, _ = legacy_platform_report(spark, folder, cfg or STANDARD_RUN, REPORT_PLATFORM)
    return products
