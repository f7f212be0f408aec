"""Typed views of the raw crawled tables.

Decoding is one narrow projection per table: no shuffle, no Python, and every
rule is a built-in SQL expression (``shelfrank.functions.columns``). Product and hot-seller rows whose
numbers cannot be decoded are not silently zeroed; they are set aside with
the field and raw text (``product_quarantine``) and left out of the typed
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions import columns as C

# Numeric product fields and the rule each must satisfy to decode.
PRODUCT_INT_FIELDS: tuple[str, ...] = ("commentCount", "enshrineCount", "weeklySales", "index")
PRODUCT_DECIMAL_FIELDS: tuple[str, ...] = ("productPrice",)

DECODED_PRODUCT_COLUMNS: tuple[str, ...] = (
    "rowkey", "productID", "platformID", "productName", "productBrand", "productSpec",
    "productPrice", "commentCount", "enshrineCount", "weeklySales", "monthlySales",
    "salesEvents", "category", "standardCategory", "downloadTime", "productHotSellID",
    "productArea", "fitPeople", "productCode", "categoryPath", "index", "isWorldWide",
    "groupBuying", "sparkID",
)


def _product_problems() -> list[tuple[str, str]]:
    checks = [(f, C.malformed_decimal_sql(C.quoted(f))) for f in PRODUCT_DECIMAL_FIELDS]
    checks += [(f, C.malformed_int_sql(C.quoted(f))) for f in PRODUCT_INT_FIELDS]
    return checks


def product_is_decodable() -> Column:
    """True when every numeric field of a raw product row decodes."""
    return F.expr("NOT (" + " OR ".join(check for _, check in _product_problems()) + ")")


def product_quarantine(raw: DataFrame) -> DataFrame:
    """One row per raw product row and numeric field that cannot be decoded.

    Columns: platform, rowkey, field, value (the raw text). A row with two bad
    fields gives two rows. ``decode_products`` leaves out exactly these rows.
    """
    problems = ", ".join(
        f"CASE WHEN {check} THEN named_struct('field', '{name}', 'value', {C.quoted(name)}) END"
        for name, check in _product_problems()
    )
    return raw.selectExpr("platform", "rowkey", f"explode(filter(array({problems}), p -> p IS NOT NULL)) AS p").select(
        "platform", "rowkey", F.col("p.field").alias("field"), F.col("p.value").alias("value")
    )


# SQL text of each decoded product column, in output order.
def _decoded_product_exprs(run_id: str) -> list[str]:
    q = C.quoted
    rules = {
        "platformID": C.platform_id_sql(q("platform")),
        "productPrice": C.blank_to_zero_double_sql(q("productPrice")),
        "commentCount": C.blank_to_zero_int_sql(q("commentCount")),
        "enshrineCount": C.blank_to_zero_int_sql(q("enshrineCount")),
        "weeklySales": C.blank_to_zero_int_sql(q("weeklySales")),
        "monthlySales": C.digits_or_zero_sql(q("monthlySales")),
        "downloadTime": C.missing_time_sql(q("downloadTime")),
        "index": C.blank_to_zero_int_sql(q("index")),
        "sparkID": _run_literal(run_id),
    }
    return [f"{rules[c]} AS {q(c)}" if c in rules else q(c) for c in DECODED_PRODUCT_COLUMNS]


def decode_products(raw: DataFrame, run_id: str) -> DataFrame:
    """Typed product rows stamped with platform and run IDs.

    Blank-to-zero for price and counts, digits-or-zero for monthly sales, the
    missing-time text for absent crawl times; other fields pass unchanged.
    The projection is written as SQL text, one expression per column.
    """
    return raw.where(product_is_decodable()).selectExpr(*_decoded_product_exprs(run_id))


def _run_literal(run_id: str) -> str:
    return "'" + run_id.replace("\\", "\\\\").replace("'", "\\'") + "'"


def decode_hot_sellers(raw: DataFrame, run_id: str) -> DataFrame:
    """Typed hot-seller rows stamped with platform and run IDs.

    Rows whose price cannot be decoded are left out; rows repeating another
    row's fields under a new row key stay.
    """
    q = C.quoted
    return raw.where(F.expr("NOT " + C.malformed_decimal_sql(q("productPrice")))).selectExpr(
        "rowkey",
        "productHotSellID",
        "productID",
        "productName",
        "productSpec",
        f"{C.blank_to_zero_double_sql(q('productPrice'))} AS productPrice",
        "productURL",
        f"{C.missing_time_sql(q('downloadTime'))} AS downloadTime",
        "productImage",
        f"{C.platform_id_sql(q('platform'))} AS platformID",
        f"{_run_literal(run_id)} AS sparkID",
    )


def decode_comments(raw: DataFrame) -> DataFrame:
    """Comments as (platformID, rowkey, id, creationTime), missing times marked."""
    return raw.selectExpr(
        f"{C.platform_id_sql()} AS platformID",
        "rowkey",
        "id",
        f"{C.missing_time_sql(C.quoted('creationTime'))} AS creationTime",
    )


def decode_history(raw: DataFrame) -> DataFrame:
    """Crawl sightings as (platformID, rowKey, productID, downloadTime)."""
    return raw.selectExpr(
        f"{C.platform_id_sql()} AS platformID",
        "rowKey",
        "productID",
        f"{C.missing_time_sql(C.quoted('downloadTime'))} AS downloadTime",
    )


def decode_comment_provinces(raw: DataFrame) -> DataFrame:
    """Comments projected to the commenter's province, keyed by product ID.

    Values pass unchanged; province spelling is normalised only where counts
    are made, so every consumer chooses its own grouping.
    """
    return raw.selectExpr(f"{C.platform_id_sql()} AS platformID", "rowkey", "productID", "userProvince AS areaName")
