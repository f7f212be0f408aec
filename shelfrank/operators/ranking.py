"""Top-k rankings of eligible products.

All rankings are window functions filtered on the rank. Spark plans a
``rank <= k`` filter over ``row_number``/``dense_rank`` as a
``WindowGroupLimit``: each task keeps only its local top k per group before
the shuffle, so the exchange carries at most k rows per group and task even
when one category holds most of the products.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.config import CATEGORIES, DEFAULT_METRIC, LIVE_POLICY

RANK_GROUP = ("platformID", "standardCategory")


def policy_metric(policy: dict[int, dict[str, tuple[str, str]]] = LIVE_POLICY) -> tuple[Column, Column]:
    """The (metric, ascending sort key) columns of a ranking policy.

    The sort key is the metric for ascending policies and its negation for
    descending ones, widened to bigint so negating the smallest int is safe.
    Both are one SQL CASE expression each.
    """
    metric_cases: list[str] = []
    key_cases: list[str] = []
    for pid, by_category in policy.items():
        entries = [(c, m) for c, m in by_category.items() if c != "*"]
        if "*" in by_category:
            entries.append(("*", by_category["*"]))
        for category, (name, direction) in entries:
            cond = f"platformID = {int(pid)}"
            if category != "*":
                cond += " AND standardCategory = '" + category.replace("'", "\\'") + "'"
            metric_cases.append(f"WHEN {cond} THEN `{name}`")
            key_cases.append(f"WHEN {cond} THEN {_signed_key(name, direction)}")
    name, direction = DEFAULT_METRIC
    metric = "CASE " + " ".join(metric_cases) + f" ELSE `{name}` END" if metric_cases else f"`{name}`"
    key = "CASE " + " ".join(key_cases) + f" ELSE {_signed_key(name, direction)} END" if key_cases else _signed_key(name, direction)
    return F.expr(metric), F.expr(key)


def _signed_key(name: str, direction: str) -> str:
    return f"CAST(`{name}` AS BIGINT)" if direction == "asc" else f"-CAST(`{name}` AS BIGINT)"


def rank_by_policy(
    eligible: DataFrame,
    top_k: int = 100,
    policy: dict[int, dict[str, tuple[str, str]]] = LIVE_POLICY,
    groups: tuple[str, ...] = RANK_GROUP,
) -> DataFrame:
    """Top ``top_k`` rows of every group, (platformID, standardCategory) by default.

    Ties on the metric are broken by productID (null first) and then row
    key, so the result does not depend on partitioning or input order. Adds
    ``metric`` (the value ordered on) and ``rank`` (1..k) to the input rows.
    """
    metric, sort_key = policy_metric(policy)
    w = Window.partitionBy(*groups).orderBy(
        F.col("_sort_key").asc(), F.col("productID").asc_nulls_first(), F.col("rowkey").asc()
    )
    return (
        eligible.withColumn("metric", metric)
        .withColumn("_sort_key", sort_key)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_k)
        .drop("_sort_key")
    )


def category_rankings(
    eligible: DataFrame,
    top_k: int = 100,
    policy: dict[int, dict[str, tuple[str, str]]] = LIVE_POLICY,
) -> DataFrame:
    """Ranked products of every platform and category, as (group, rank, product, metric)."""
    return rank_by_policy(eligible, top_k, policy).select(
        "platformID", "standardCategory", "rank", "rowkey", "productID", "metric"
    )


def category_top_k(
    eligible: DataFrame,
    platform_id: int,
    category: str,
    top_k: int = 100,
    policy: dict[int, dict[str, tuple[str, str]]] = LIVE_POLICY,
) -> DataFrame:
    """The first ``top_k`` eligible products of one platform and category.

    Equal to that group's rows of ``rank_by_policy``; the group filter is on
    unchanged columns and reaches the scan.
    """
    one_group = eligible.where(
        (F.col("platformID") == F.lit(platform_id)) & (F.col("standardCategory") == F.lit(category))
    )
    return rank_by_policy(one_group, top_k, policy)


def union_rankings(lists: list[DataFrame]) -> DataFrame:
    """UNION ALL of separately ranked lists; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), lists)


def per_category_lists(
    eligible: DataFrame,
    platforms: tuple[int, ...] = (1, 2, 3),
    categories: tuple[str, ...] = CATEGORIES,
    top_k: int = 100,
    policy: dict[int, dict[str, tuple[str, str]]] = LIVE_POLICY,
) -> list[DataFrame]:
    """One separately ranked top list per platform and category."""
    return [category_top_k(eligible, p, c, top_k, policy) for p in platforms for c in categories]


def brand_price_dense_rank(decoded: DataFrame, top: int = 10) -> DataFrame:
    """Products at each brand's ``top`` highest distinct prices, ties kept.

    Brands group exactly as written; null brands form one group. Sorted by
    brand and then price descending.
    """
    # Only distinct prices are ranked, so a large brand's rows never meet in one task.
    w = Window.partitionBy("brand").orderBy(F.col("price").desc())
    prices = (
        decoded.select(F.col("productBrand").alias("brand"), F.col("productPrice").alias("price")).distinct()
        .withColumn("price_rank", F.dense_rank().over(w))
        .where(F.col("price_rank") <= top)
    )
    return (
        decoded.join(prices, F.expr("productBrand <=> brand AND productPrice <=> price"))
        .select("productBrand", "productPrice", "price_rank", "rowkey", "productID")
        .orderBy(F.col("productBrand").asc_nulls_first(), F.col("productPrice").desc(), "rowkey")
    )
