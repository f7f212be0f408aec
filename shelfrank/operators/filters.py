"""Row filters of the report: the recent scan and product eligibility.

Crawl times are compared as text, character by character, exactly as the
crawler wrote them. Formats and zone offsets are not interpreted; parsing
would drop the seventh fractional digit and reorder mixed offsets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import CATEGORIES, DELISTED_MARKER
from shelfrank.functions.columns import is_true_flag

# Fixed offset of the crawler's clock, used to state legacy cutoff instants.
CRAWL_ZONE = dt.timezone(dt.timedelta(hours=8))


def recent_cutoff_text(as_of: dt.date, look_back_days: int) -> str:
    """First day of the look-back window as ``yyyy-MM-dd``."""
    return (as_of - dt.timedelta(days=look_back_days)).isoformat()


def recent_scan(raw: DataFrame, as_of: dt.date, look_back_days: int, column: str = "downloadTime") -> DataFrame:
    """Raw rows crawled on or after the first day of the look-back window.

    Rows lacking a crawl time pass, as a store-side scan filter lets rows
    without the filtered cell through; '' fails and the text 'null' passes.
    The test is on the raw column, so it reaches the Parquet scan as
    ``IsNull OR GreaterThanOrEqual``.
    """
    cutoff = recent_cutoff_text(as_of, look_back_days)
    c = F.col(column)
    return raw.where(c.isNull() | (c >= F.lit(cutoff)))


def _listed_and_priced(categories: tuple[str, ...]):
    return (
        F.col("standardCategory").isin(list(categories))
        & (F.col("productPrice") > 0)
        & F.col("productSpec").isNotNull()
        & (F.col("productSpec") != F.lit(DELISTED_MARKER))
    )


def eligible_products(decoded: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Rankable products: a ranked category, priced, listed, crawled, no flags.

    Category names must match exactly (a trailing space fails). Null flags
    pass and so do 'TRUE' and 'True'; only the text 'true' excludes. The two
    flag columns are dropped from the output.
    """
    keep = (
        _listed_and_priced(categories)
        & (F.col("downloadTime") < F.lit("3000"))
        & ~is_true_flag("isWorldWide")
        & ~is_true_flag("groupBuying")
    )
    return decoded.where(keep).drop("isWorldWide", "groupBuying")


def legacy_cutoff_text(as_of: dt.datetime, look_back_days: int) -> str:
    """The instant ``look_back_days`` before ``as_of`` as crawler-style text.

    Naive ``as_of`` values are read on the crawler's +08:00 clock.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=CRAWL_ZONE)
    t = (as_of - dt.timedelta(days=look_back_days)).astimezone(CRAWL_ZONE)
    return t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}" + "+08:00"


def eligible_products_since(
    decoded: DataFrame, cutoff_text: str, categories: tuple[str, ...] = CATEGORIES
) -> DataFrame:
    """Legacy eligibility: category, price, listing and a crawl after an instant.

    No flag test and no sentinel test: the missing-time text and the text
    'null' both sort after any real cutoff and so pass. All columns stay.
    """
    return decoded.where(_listed_and_priced(categories) & (F.col("downloadTime") > F.lit(cutoff_text)))
