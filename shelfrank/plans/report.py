"""The best-seller report: ranked products enriched with listing times and
comment provinces, plus the hot sellers related to them.

One plan covers any set of platforms: ``platformID`` is part of every join
and grouping key, so equal product IDs on two platforms never mix. The
ranking is the only intermediate result reused several times; it is bounded
by ``top_k x categories x platforms`` rows and is checkpointed, so nothing
stays cached after a run.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import ReportConfig
from shelfrank.operators import aggregates, joins
from shelfrank.functions.columns import province_key
from shelfrank.operators.decode import DECODED_PRODUCT_COLUMNS
from shelfrank.plans import inputs
from shelfrank.session import stable
from shelfrank.sources.tables import Source

REPORT_TAIL = ("rank", "productSalesTime", "userProvince")
# Columns of the product table, in order.
PRODUCT_REPORT_COLUMNS: tuple[str, ...] = tuple(
    c for c in DECODED_PRODUCT_COLUMNS if c not in ("isWorldWide", "groupBuying")
) + REPORT_TAIL


def ranking_bound(cfg: ReportConfig) -> int:
    """Most rows a ranking can hold: k per platform and category."""
    return cfg.top_k * len(cfg.categories) * len(cfg.platforms)


@dataclass
class ReportParts:
    """Lazy pieces of a report run, shared by the report and its sub-queries."""

    ranked: DataFrame
    bound: int
    cfg: ReportConfig


def report_parts(spark: SparkSession, folder: Source, cfg: ReportConfig) -> ReportParts:
    """The ranking of a run, computed once, and its row bound."""
    return ReportParts(stable(inputs.ranked(spark, folder, cfg)), ranking_bound(cfg), cfg)


def selected_ids(parts: ReportParts) -> DataFrame:
    """Distinct non-null (platformID, productID) of the ranking."""
    return parts.ranked.where(F.col("productID").isNotNull()).select("platformID", "productID").distinct()


def matched_comments(spark: SparkSession, folder: Source, parts: ReportParts, first_only: bool = True) -> DataFrame:
    """Comments of the comment-time platforms matched to selected IDs by row key."""
    platforms = tuple(p for p in parts.cfg.platforms if p in parts.cfg.comment_time_platforms)
    if not platforms:
        platforms = parts.cfg.platforms
    comments = inputs.comments(spark, folder, parts.cfg, platforms)
    ids = joins.ordered_selected_ids(parts.ranked, parts.cfg.categories)
    return joins.rowkey_matches(comments, ids, first_only=first_only, ids_bound=parts.bound)


def comment_statistics(spark: SparkSession, folder: Source, parts: ReportParts) -> DataFrame:
    """First comment times and province counts from one pass over comments.

    Each comment row gets its first containment-matched selected ID (on
    comment-time platforms) and, on province platforms, its own product ID
    when that is selected. The row then becomes up to two tagged facts that
    share one aggregation: ``kind`` 'time' keyed by product (min creation
    time) and 'province' keyed by product and province (count). Both report
    columns read this one result, so the comment table is scanned once and
    its shuffle is reused. A selection too large for the driver is joined
    instead.
    """
    cfg = parts.cfg
    if parts.bound > joins.LOOKUP_ID_LIMIT:
        return _joined_comment_statistics(spark, folder, parts)
    time_platforms = [p for p in cfg.platforms if p in cfg.comment_time_platforms]
    province_platforms = [p for p in cfg.platforms if p in cfg.province_platforms]
    selected = [
        (r.platformID, r.productID, r.standardCategory, r["rank"])
        for r in parts.ranked.where(F.col("productID").isNotNull())
        .select("platformID", "productID", "standardCategory", "rank")
        .collect()
    ]
    position = {c: i + 1 for i, c in enumerate(cfg.categories)}
    ordered = [
        (p, i, position.get(c, 0) * joins.RANK_SPAN + k) for p, i, c, k in selected if p in time_platforms and i != ""
    ]
    members = [(p, i) for p, i, _, _ in selected if p in province_platforms]
    comments = inputs.comment_facts(spark, folder, cfg, tuple(sorted(set(time_platforms) | set(province_platforms))))
    rows = joins.with_first_match(comments, ordered, "_match").select(
        "platformID",
        "creationTime",
        province_key("areaName").alias("province"),
        "_match",
        F.when(joins.id_membership(members), F.col("productID")).alias("_own"),
    )
    no_province = F.lit(None).cast("string")
    facts = F.filter(
        F.array(
            F.when(
                F.col("_match").isNotNull(),
                F.struct(F.lit("time").alias("kind"), F.col("_match").alias("productID"), no_province.alias("province")),
            ),
            F.when(
                F.col("_own").isNotNull(),
                F.struct(F.lit("province").alias("kind"), F.col("_own").alias("productID"), F.col("province").alias("province")),
            ),
        ),
        lambda x: x.isNotNull(),
    )
    tagged = rows.select("platformID", "creationTime", F.explode(facts).alias("f")).select(
        "f.kind", "platformID", "f.productID", "f.province", "creationTime"
    )
    return tagged.groupBy("kind", "platformID", "productID", "province").agg(
        F.min("creationTime").alias("first_comment_time"), F.count(F.lit(1)).alias("comments")
    )


def _joined_comment_statistics(spark: SparkSession, folder: Source, parts: ReportParts) -> DataFrame:
    """``comment_statistics`` by joins, with one pass over comments for each kind of fact."""
    key, cfg = ["platformID", "productID"], parts.cfg
    times = matched_comments(spark, folder, parts).where(F.col("platformID").isin(list(cfg.comment_time_platforms)))
    provinces = selected_comment_provinces(spark, folder, parts).where(F.col("platformID").isin(list(cfg.province_platforms)))
    times = times.groupBy(*key).agg(F.min("creationTime").alias("first_comment_time"), F.count("*").alias("comments"))
    counts = aggregates.province_histogram(provinces, ["platformID"])
    return times.withColumn("kind", F.lit("time")).unionByName(
        counts.withColumn("kind", F.lit("province")), allowMissingColumns=True
    )


def first_comment_times(spark: SparkSession, folder: Source, parts: ReportParts, stats: DataFrame | None = None) -> DataFrame:
    """First matched comment time per (platformID, productID)."""
    stats = stats if stats is not None else comment_statistics(spark, folder, parts)
    return stats.where(F.col("kind") == "time").select("platformID", "productID", "first_comment_time")


def first_crawl_times(spark: SparkSession, folder: Source, parts: ReportParts) -> DataFrame:
    """First crawl time per selected (platformID, productID)."""
    history = inputs.history(spark, folder, parts.cfg)
    selected = joins.selected_product_facts(history, parts.ranked, parts.bound)
    return aggregates.first_crawl_time(selected, ["platformID", "productID"])


def selected_comment_provinces(spark: SparkSession, folder: Source, parts: ReportParts) -> DataFrame:
    """Comment provinces of the selected products on province platforms."""
    platforms = tuple(p for p in parts.cfg.platforms if p in parts.cfg.province_platforms)
    provinces = inputs.comment_provinces(spark, folder, parts.cfg, platforms or parts.cfg.platforms)
    return joins.selected_product_facts(provinces, parts.ranked, parts.bound)


def province_summaries(spark: SparkSession, folder: Source, parts: ReportParts, stats: DataFrame | None = None) -> DataFrame:
    """Province count texts per selected (platformID, productID)."""
    stats = stats if stats is not None else comment_statistics(spark, folder, parts)
    histogram = stats.where(F.col("kind") == "province").select("platformID", "productID", "province", "comments")
    return aggregates.province_summary(histogram, ["platformID"])


def product_comments(stats: DataFrame) -> DataFrame:
    """(platformID, productID, first_comment_time, userProvince) from the comment statistics.

    One aggregation folds both kinds of facts into one row per product, so
    the report joins the comment results once and reads the comments once.
    The province list per product is bounded by its distinct provinces.
    """
    province_entries = F.collect_list(
        F.when(F.col("kind") == "province", F.struct("province", "comments"))
    )
    text = F.array_join(
        F.transform(F.array_sort(province_entries), lambda e: F.concat(e["province"], F.lit(":"), e["comments"].cast("string"))),
        ",",
    )
    has_provinces = F.max(F.when(F.col("kind") == "province", F.lit(1))).isNotNull()
    return stats.groupBy("platformID", "productID").agg(
        F.min(F.when(F.col("kind") == "time", F.col("first_comment_time"))).alias("first_comment_time"),
        F.when(has_provinces, text).alias("userProvince"),
    )


def enrichment(spark: SparkSession, folder: Source, parts: ReportParts) -> DataFrame:
    """(platformID, productID, productSalesTime, userProvince) per selected product.

    On comment-time platforms the listing time is the first comment time,
    else the first crawl time (a fallback, not the smaller of the two).
    Elsewhere it is the first crawl time. Null when neither exists.
    """
    cfg = parts.cfg
    comment_platforms = [p for p in cfg.platforms if p in cfg.comment_time_platforms]
    keys = ["platformID", "productID"]
    out = selected_ids(parts).join(first_crawl_times(spark, folder, parts), on=keys, how="left")
    if comment_platforms or any(p in cfg.province_platforms for p in cfg.platforms):
        out = out.join(product_comments(comment_statistics(spark, folder, parts)), on=keys, how="left")
    else:
        out = out.withColumn("first_comment_time", F.lit(None).cast("string")).withColumn(
            "userProvince", F.lit(None).cast("string")
        )
    prefers_comment = F.col("platformID").isin(comment_platforms) if comment_platforms else F.lit(False)
    time = F.when(prefers_comment, F.coalesce("first_comment_time", "first_crawl_time")).otherwise(
        F.col("first_crawl_time")
    )
    return out.select("platformID", "productID", time.alias("productSalesTime"), "userProvince")


def listing_time(spark: SparkSession, folder: Source, parts: ReportParts) -> DataFrame:
    """Estimated first-listed time per (platformID, productID)."""
    return enrichment(spark, folder, parts).select("platformID", "productID", "productSalesTime")


def report_products(spark: SparkSession, folder: Source, parts: ReportParts) -> DataFrame:
    """The product table of a run: ranked rows, listing time and provinces."""
    ranked = parts.ranked
    cols = [c for c in ranked.columns if c not in ("metric", "rank")]
    rows = ranked.select(*cols, "rank")
    out = rows.join(enrichment(spark, folder, parts), on=["platformID", "productID"], how="left")
    return out.select(*cols, *REPORT_TAIL)


def report_hot_sellers(spark: SparkSession, folder: Source, parts: ReportParts) -> DataFrame:
    """The hot-seller table of a run: related hot sellers, each once."""
    hot = inputs.hot_sellers(spark, folder, parts.cfg)
    return joins.related_hot_sellers(hot, parts.ranked, parts.bound)


def platform_report(spark: SparkSession, folder: Source, cfg: ReportConfig, platform: int) -> tuple[DataFrame, DataFrame]:
    """One platform's (product rows, hot-seller rows) for a run."""
    parts = report_parts(spark, folder, replace(cfg, platforms=(platform,)))
    return report_products(spark, folder, parts), report_hot_sellers(spark, folder, parts)


def all_platform_report(spark: SparkSession, folder: Source, cfg: ReportConfig) -> tuple[DataFrame, DataFrame]:
    """All configured platforms in one plan under one run ID."""
    parts = report_parts(spark, folder, cfg)
    return report_products(spark, folder, parts), report_hot_sellers(spark, folder, parts)
