"""Shops compared with each other, brands with their market, and what to crawl next."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import DELISTED_MARKER, PLATFORM_IDS
from shelfrank.functions.columns import platform_id
from shelfrank.operators.history import PRODUCT, dated_products

# A crawl time that begins with a calendar month.
MONTH = r"\A[0-9]{4}-(0[1-9]|1[0-2])"


def newest_rows(rows: DataFrame, columns: list[str], keys: tuple[str, ...] = PRODUCT) -> DataFrame:
    """The newest row of each key: the largest crawl time as text, then the largest row key."""
    order = ["downloadTime", "rowkey"]
    newest = rows.groupBy(*keys).agg(F.max(F.struct(*order, *(name for name in columns if name not in order))).alias("row"))
    return newest.select(*keys, *(f"row.{name}" for name in columns))


def article(name: str = "productName") -> Column:
    """A product name as shops share it: without white space, ASCII letters in lower case."""
    bare = F.regexp_replace(F.col(name), r"\p{IsWhite_Space}", "")
    return F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)


def shop_price_comparison(decoded: DataFrame) -> DataFrame:
    """The current prices of each article that at least two shops offer, and the cheapest offer.

    A product's newest page decides whether it is on offer and at what price.
    """
    pages = newest_rows(dated_products(decoded), ["rowkey", "productName", "productSpec", "productPrice"])
    offers = pages.where((F.col("productPrice") > 0) & (F.col("productSpec") != DELISTED_MARKER)).withColumn("article", article())
    prices = {f"{prefix.lower()}_price": number for prefix, number in PLATFORM_IDS.items()}
    compared = offers.where("article <> ''").groupBy("article").agg(
        F.count("*").alias("offers"),
        *(F.min(F.when(F.col("platformID") == number, F.col("productPrice"))).alias(name) for name, number in prices.items()),
        F.min(F.struct("productPrice", "platformID", "rowkey")).alias("cheapest"),
    )
    shops = sum((F.col(name).isNotNull().cast("int") for name in prices), F.lit(0))
    return compared.where(shops >= 2).select(
        "article", "offers", *prices,
        F.col("cheapest.platformID").alias("cheapest_platform"), F.col("cheapest.rowkey").alias("cheapest_rowkey"),
    )


def brand_market_share(decoded: DataFrame) -> DataFrame:
    """Monthly sales, revenue and market share of each brand in each shop and category.

    Of each product the newest page of a month counts. Null brands are counted
    under ''. ``previous_share`` is the share in the calendar month before.
    """
    rows = dated_products(decoded).where((F.col("productPrice") > 0) & F.col("standardCategory").isNotNull())
    dated = rows.where(F.col("downloadTime").rlike(MONTH)).withColumn("month", F.substring("downloadTime", 1, 7))
    pages = newest_rows(dated, ["standardCategory", "productBrand", "productPrice", "monthlySales"], ("month", *PRODUCT))
    market = ["month", "platformID", "standardCategory"]
    brands = pages.groupBy(*market, F.coalesce("productBrand", F.lit("")).alias("productBrand")).agg(
        F.count("*").alias("products"),
        F.sum("monthlySales").alias("units"),
        F.sum(F.col("monthlySales") * F.col("productPrice")).alias("revenue"),
    )
    totals = brands.groupBy(*market).agg(F.sum("revenue").alias("total"))
    number = (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")).alias("number")
    shares = brands.join(totals, market).select(
        *brands.columns, F.when(F.col("total") != 0, F.col("revenue") / F.col("total")).alias("share"), number
    )
    key = ["number", *market[1:], "productBrand"]
    before = shares.select((F.col("number") + 1).alias("number"), *key[1:], F.col("share").alias("previous_share"))
    return shares.join(before, key, "left").select(*brands.columns, "share", "previous_share")


def recrawl_list(pages: DataFrame, hot_sellers: DataFrame, comments: DataFrame, history: DataFrame, since: str) -> DataFrame:
    """Products known from any of the raw tables whose own page was last crawled before ``since``, or never.

    ``last_page`` and ``last_seen`` are the largest crawl times of the
    product's pages and sightings. A product with many comments or in many
    hot-seller groups is worth more; both are counted without repeats.
    """
    time = F.when((F.col("downloadTime") != "") & (F.col("downloadTime") < "3000"), F.col("downloadTime"))
    facts = {
        "last_page": (pages, F.max(time)),
        "last_seen": (history, F.max(time)),
        "comments": (comments, F.count_distinct("rowkey")),
        "hot_seller_groups": (hot_sellers, F.count_distinct("productHotSellID")),
    }
    known = None
    for name, (table, fact) in facts.items():
        named = table.where("productID <> ''").withColumn("platformID", platform_id())
        found = named.groupBy(*PRODUCT).agg(fact.alias(name))
        known = found if known is None else known.unionByName(found, allowMissingColumns=True)
    merged = known.groupBy(*PRODUCT).agg(
        F.max("last_page").alias("last_page"),
        F.max("last_seen").alias("last_seen"),
        *(F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name) for name in ("comments", "hot_seller_groups")),
    )
    return merged.where(F.col("last_page").isNull() | (F.col("last_page") < since))
