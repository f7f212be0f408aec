"""Best-seller lists maintained as crawled product pages stream in.

The stream keeps the newest page of every product: the largest crawl time,
then the largest row key, so neither order, repeats nor late pages of any age
matter. Lists are made from these pages. A product whose newest page can't be
ranked therefore leaves its list, whatever its older pages said.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import ReportConfig
from shelfrank.operators.decode import decode_products
from shelfrank.operators.filters import eligible_products, recent_scan
from shelfrank.operators.history import PRODUCT, dated_products
from shelfrank.operators.ranking import category_rankings
from shelfrank.sources.tables import SCHEMAS
from shelfrank.streaming import upserts

# What a list needs to know of a page.
PAGE = {
    "downloadTime": "string", "rowkey": "string", "standardCategory": "string", "productSpec": "string",
    "productPrice": "double", "monthlySales": "int", "index": "int", "commentCount": "int",
    "isWorldWide": "string", "groupBuying": "string",
}
PAGE_SCHEMA = "platformID int, productID string, " + ", ".join(f"`{name}` {kind}" for name, kind in PAGE.items())


def read_product_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Product rows of the Parquet files under ``path`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS["product_detail"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def newest_pages(raw: DataFrame) -> DataFrame:
    """The newest decodable page of each product, as (platformID, productID, page columns)."""
    pages = dated_products(decode_products(raw, "")).groupBy(*PRODUCT).agg(F.max(F.struct(*PAGE)).alias("page"))
    return pages.select(*PRODUCT, "page.*")


def live_rankings(
    spark: SparkSession, source: str, state_dir: str, cfg: ReportConfig, files_per_batch: int | None = None
) -> DataFrame:
    """Bring the newest pages under ``state_dir`` up to date and return the lists they give.

    The log of changed pages is compacted at the end, so the next call reads
    each product about once.
    """
    pages = f"{state_dir}/pages"
    upserts.run_to_end(newest_pages(read_product_stream(spark, source, files_per_batch)), pages, f"{state_dir}/checkpoint")
    upserts.compact(spark, pages, list(PRODUCT), PAGE_SCHEMA)
    current = upserts.current_rows(spark, pages, list(PRODUCT), PAGE_SCHEMA)
    recent = recent_scan(current, cfg.as_of, cfg.look_back_days)
    return category_rankings(eligible_products(recent, cfg.categories), cfg.top_k, cfg.policy)
