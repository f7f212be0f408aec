"""Aggregations of the report: first-seen times and province counts.

Every aggregation runs after the facts have been narrowed to the selected
products, so partial aggregation on the map side leaves at most one row per
selected product (and province) per task before the shuffle. A product
holding a large share of all comments therefore costs one partial row per
task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.columns import province_key


def first_time(facts: DataFrame, keys: list[str], time_col: str, out: str) -> DataFrame:
    """Smallest time text per key, compared by code point (as text)."""
    return facts.groupBy(*keys).agg(F.min(time_col).alias(out))


def first_comment_time(matched_comments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Earliest creation time per product over containment-matched comments."""
    return first_time(matched_comments, keys or ["productID"], "creationTime", "first_comment_time")


def first_crawl_time(selected_history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Earliest crawl time per product over the selected products' history."""
    return first_time(selected_history, keys or ["productID"], "downloadTime", "first_crawl_time")


def first_time_by_key_prefix(all_matches: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Earliest time per ID and row-key prefix as long as the ID.

    The prefix equals the ID only when the row key starts with it; ID '12'
    in row key '5123_a' gives prefix '51'.
    """
    prefix = F.expr("substring(rowkey, 1, length(productID))")
    return (
        all_matches.withColumn("prefix", prefix)
        .groupBy(*(keys or []), "productID", "prefix")
        .agg(F.min("creationTime").alias("first_time"))
    )


def province_histogram(selected_comments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Comment rows per product and province; null and '' count as 'null'."""
    return (
        selected_comments.withColumn("province", province_key("areaName"))
        .groupBy(*(keys or []), "productID", "province")
        .agg(F.count(F.lit(1)).alias("comments"))
    )


def province_summary(histogram: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each product's province counts as 'province:count,...' by province.

    A product has one entry per distinct province text, so the collected
    list per product is bounded by the number of province spellings.
    """
    entries = F.array_sort(F.collect_list(F.struct("province", "comments")))
    text = F.array_join(
        F.transform(entries, lambda e: F.concat(e["province"], F.lit(":"), e["comments"].cast("string"))), ","
    )
    return histogram.groupBy(*(keys or []), "productID").agg(text.alias("userProvince"))


def province_counts_by_rowkey(matched: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Legacy counts of containment pairs per ID and raw province text.

    Null, '' and the text 'null' stay three separate groups.
    """
    return matched.groupBy(*(keys or []), "productID", "areaName").agg(F.count(F.lit(1)).alias("comments"))
