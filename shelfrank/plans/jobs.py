"""Report jobs over a folder of crawl tables.

Each function takes a Spark session and the folder holding the tables and
returns the lazy result of one query of the standard run: run ID
``run-20270101``, as-of date 2027-01-01, a 15-day look-back and the JD
platform (2) where a single platform is reported.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import CATEGORIES, LEGACY_POLICY, ReportConfig
from shelfrank.operators import aggregates, decode, filters, history, joins, market, ranking
from shelfrank.plans import inputs
from shelfrank.plans import report as rep
from shelfrank.session import require_checkpoint_dir
from shelfrank.sources.tables import read_platform_table, read_table

STANDARD_RUN = ReportConfig(run_id="run-20270101", as_of=dt.date(2027, 1, 1))
REPORT_PLATFORM = 2


def _single(platform: int = REPORT_PLATFORM, cfg: ReportConfig = STANDARD_RUN) -> ReportConfig:
    return replace(cfg, platforms=(platform,))


# --- decoding -------------------------------------------------------------

def decode_products_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Typed product rows of every platform; malformed rows left out."""
    return decode.decode_products(read_table(spark, folder, "product_detail"), cfg.run_id).select(
        *decode.DECODED_PRODUCT_COLUMNS
    )


def product_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows whose numeric fields cannot be decoded, one row per field."""
    return decode.product_quarantine(read_table(spark, folder, "product_detail"))


def decode_hot_sellers_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Typed hot-seller rows of every platform; malformed prices left out."""
    return decode.decode_hot_sellers(read_table(spark, folder, "hot_shell"), cfg.run_id)


def decode_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Comments with their creation times, missing times marked."""
    return decode.decode_comments(read_table(spark, folder, "comment_detail"))


def decode_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl sightings with their times, missing times marked."""
    return decode.decode_history(read_table(spark, folder, "crawl_history"))


def decode_comment_provinces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Comments projected to the commenter's province."""
    return decode.decode_comment_provinces(read_table(spark, folder, "comment_detail"))


# --- filters and rankings -------------------------------------------------

def recent_scan_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Raw product rows inside the look-back window (rows without a time pass)."""
    return filters.recent_scan(read_table(spark, folder, "product_detail"), cfg.as_of, cfg.look_back_days)


def eligible_products_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Recent products that can be ranked, on every platform."""
    return inputs.eligible(spark, folder, cfg)


def eligible_products_since_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Legacy eligibility over the whole table with an instant cutoff."""
    as_of = dt.datetime.combine(cfg.as_of, dt.time(0, 0))
    cutoff = filters.legacy_cutoff_text(as_of, cfg.look_back_days)
    decoded = decode.decode_products(read_table(spark, folder, "product_detail"), cfg.run_id)
    return filters.eligible_products_since(decoded, cutoff, cfg.categories)


def category_rankings_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Top products of every platform and category by the live policy."""
    return ranking.category_rankings(inputs.eligible(spark, folder, cfg), cfg.top_k, cfg.policy)


def category_top_k_job(
    spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN, platform: int = 2, category: str = CATEGORIES[0]
) -> DataFrame:
    """Top list of one platform and category (JD shampoo by default)."""
    cfg = _single(platform, cfg)
    top = ranking.category_top_k(inputs.eligible(spark, folder, cfg), platform, category, cfg.top_k, cfg.policy)
    return top.select("rank", "rowkey", "productID", "platformID", "standardCategory", "index")


def union_rankings_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """The 18 separately ranked lists of all platforms and categories, unioned.

    The eligible rows, narrowed to the ranking columns, are written once in
    folders by platform and category, so that each list reads only its own.
    """
    rows = inputs.eligible(spark, folder, cfg).select(
        "platformID", "standardCategory", "rowkey", "productID", "monthlySales", "index", "commentCount"
    )
    path = f"{require_checkpoint_dir(spark)}/eligible-{uuid.uuid4().hex}"
    groups = ("platformID", "standardCategory")
    rows.hint("rebalance", *groups).write.partitionBy(*groups).parquet(path)
    eligible = spark.read.schema(rows.schema).parquet(path)
    lists = ranking.per_category_lists(eligible, cfg.platforms, cfg.categories, cfg.top_k, cfg.policy)
    return ranking.union_rankings(
        [t.select("platformID", "standardCategory", "rank", "rowkey", "productID") for t in lists]
    )


def ranking_history_job(
    spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN, first: dt.date = dt.date(2026, 10, 16), step_days: int = 7
) -> DataFrame:
    """Weekly ranks of every product up to the run's report date, with the rank of the week before."""
    since = filters.recent_cutoff_text(first, cfg.look_back_days)
    raw = read_table(spark, folder, "product_detail").where(F.col("downloadTime").between(since, cfg.as_of.isoformat()))
    rows = filters.eligible_products(decode.decode_products(raw, cfg.run_id), cfg.categories)
    return history.ranking_history(rows, first, cfg.as_of, step_days, cfg.look_back_days, cfg.top_k, cfg.policy)


def price_history_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Periods of unchanged price of every product, over all its crawls."""
    return history.price_periods(decode_products_job(spark, folder, cfg))


def shop_price_comparison_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Current prices of the same article in the three shops."""
    return market.shop_price_comparison(decode_products_job(spark, folder, cfg))


def brand_market_share_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Monthly sales and market share of every brand, shop and category."""
    return market.brand_market_share(decode_products_job(spark, folder, cfg))


def recrawl_list_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Known products whose own page is missing or older than the look-back."""
    tables = (read_table(spark, folder, name) for name in ("product_detail", "hot_shell", "comment_detail", "crawl_history"))
    return market.recrawl_list(*tables, since=filters.recent_cutoff_text(cfg.as_of, cfg.look_back_days))


def brand_price_dense_rank_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Platform 1 products at each brand's ten highest distinct prices."""
    raw = read_platform_table(spark, folder, "product_detail", 1)
    return ranking.brand_price_dense_rank(decode.decode_products(raw, cfg.run_id), 10)


# --- joins and aggregates of one platform ---------------------------------

def _parts(spark: SparkSession, folder: str, platform: int = REPORT_PLATFORM, cfg: ReportConfig = STANDARD_RUN):
    return rep.report_parts(spark, folder, _single(platform, cfg))


def related_hot_sellers_job(spark: SparkSession, folder: str) -> DataFrame:
    """JD hot sellers related to the selected JD products, each once."""
    return rep.report_hot_sellers(spark, folder, _parts(spark, folder))


def hot_sellers_per_product_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each JD hot seller once per selected JD product sharing its group."""
    parts = _parts(spark, folder)
    hot = inputs.hot_sellers(spark, folder, parts.cfg)
    return joins.hot_sellers_per_product(hot, parts.ranked, parts.bound).select(
        "selected_rowkey", "selected_productID", "rowkey", "productHotSellID", "productID", "productPrice"
    )


def selected_product_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Comments of the selected JD products, matched on product ID."""
    parts = _parts(spark, folder)
    return rep.selected_comment_provinces(spark, folder, parts).select("rowkey", "productID", "areaName")


def rowkey_first_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each JD comment with the first selected ID its row key contains."""
    parts = _parts(spark, folder)
    return rep.matched_comments(spark, folder, parts, first_only=True).select("rowkey", "productID", "creationTime")


def rowkey_all_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each JD comment paired with every selected ID its row key contains."""
    parts = _parts(spark, folder)
    return rep.matched_comments(spark, folder, parts, first_only=False).select("productID", "rowkey", "creationTime")


def first_comment_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest matched comment time of each selected JD product."""
    parts = _parts(spark, folder)
    return rep.first_comment_times(spark, folder, parts).select("productID", "first_comment_time")


def first_crawl_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest crawl time of each selected JD product."""
    parts = _parts(spark, folder)
    return rep.first_crawl_times(spark, folder, parts).select("productID", "first_crawl_time")


def first_time_by_key_prefix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest time per selected ID and row-key prefix of its length."""
    parts = _parts(spark, folder)
    pairs = rep.matched_comments(spark, folder, parts, first_only=False)
    return aggregates.first_time_by_key_prefix(pairs).select("productID", "prefix", "first_time")


def province_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Comments per selected JD product and province."""
    parts = _parts(spark, folder)
    facts = rep.selected_comment_provinces(spark, folder, parts)
    return aggregates.province_histogram(facts).select("productID", "province", "comments")


def province_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each selected JD product's province counts as one text."""
    parts = _parts(spark, folder)
    return rep.province_summaries(spark, folder, parts).select("productID", "userProvince")


def province_counts_by_rowkey_job(spark: SparkSession, folder: str) -> DataFrame:
    """Comments per selected ID and raw province over row-key matches."""
    parts = _parts(spark, folder)
    provinces = inputs.comment_provinces(spark, folder, parts.cfg)
    ids = joins.ordered_selected_ids(parts.ranked, parts.cfg.categories)
    pairs = joins.rowkey_matches(provinces, ids, first_only=False, ids_bound=parts.bound)
    return aggregates.province_counts_by_rowkey(pairs).select("productID", "areaName", "comments")


def _ranked_rows_with_time(parts: rep.ReportParts) -> DataFrame:
    return parts.ranked.select(
        "platformID", "rowkey", "productID", F.lit(None).cast("string").alias("productSalesTime")
    )


def overwrite_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Selected JD rows with the first comment time as listing time."""
    parts = _parts(spark, folder)
    times = rep.first_comment_times(spark, folder, parts)
    out = joins.overwrite_by_key(
        _ranked_rows_with_time(parts), times, ["platformID", "productID"], "productSalesTime", "first_comment_time"
    )
    return out.select("rowkey", "productID", "productSalesTime")


def fill_missing_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing times still empty filled from the first crawl time."""
    parts = _parts(spark, folder)
    keys = ["platformID", "productID"]
    rows = joins.overwrite_by_key(
        _ranked_rows_with_time(parts), rep.first_comment_times(spark, folder, parts), keys,
        "productSalesTime", "first_comment_time",
    )
    out = joins.fill_missing_by_key(
        rows, rep.first_crawl_times(spark, folder, parts), keys, "productSalesTime", "first_crawl_time"
    )
    return out.select("rowkey", "productID", "productSalesTime")


# --- whole reports --------------------------------------------------------

def listing_time_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Estimated first-listed time of every selected product on every platform."""
    parts = rep.report_parts(spark, folder, cfg)
    return rep.listing_time(spark, folder, parts)


def platform_report_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """JD's product table of the standard run."""
    products, _ = rep.platform_report(spark, folder, cfg, REPORT_PLATFORM)
    return products


def all_platform_report_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """Product rows of the report of all platforms."""
    products, _ = rep.all_platform_report(spark, folder, cfg)
    return products


def report_hot_sellers_job(spark: SparkSession, folder: str, cfg: ReportConfig = STANDARD_RUN) -> DataFrame:
    """The hot-seller table of the all-platform run."""
    _, hot = rep.all_platform_report(spark, folder, cfg)
    return hot


def legacy_config(cfg: ReportConfig = STANDARD_RUN) -> ReportConfig:
    """The run settings with the older ranking policy."""
    return replace(cfg, policy=LEGACY_POLICY)
