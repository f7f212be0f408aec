"""Products over time: periods of unchanged price, and rankings date by date.

Crawl times are compared as text, like everywhere else. The first ten
characters of a time, its day, keep that order, so a product's series can be
cut by day: a product that is crawled far more often than others is then
worked on in as many parts as it has days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.ranking import RANK_GROUP, rank_by_policy

PRODUCT = ("platformID", "productID")


def dated_products(decoded: DataFrame) -> DataFrame:
    """Decoded product rows that name a product and have a crawl time."""
    return decoded.where("productID <> '' AND downloadTime < '3000'")


def price_periods(decoded: DataFrame) -> DataFrame:
    """Each product's longest stretches of crawls with one price, numbered from 1.

    Crawls are in order of ``downloadTime``, then ``rowkey``. Stretches are
    found within each day first. A day's first stretch goes on with the last
    one of the product's previous day if both have the same price; the number
    of stretches that begin on earlier days gives the others their place.
    Rows without a positive price don't count.
    """
    day = [*PRODUCT, "day"]
    in_day = Window.partitionBy(*day).orderBy("downloadTime", "rowkey")
    rows = (
        dated_products(decoded)
        .where("productPrice > 0")
        .select(*PRODUCT, "productPrice", "downloadTime", "rowkey", F.substring("downloadTime", 1, 10).alias("day"))
    )
    begins = F.coalesce((F.col("productPrice") != F.lag("productPrice").over(in_day)).cast("int"), F.lit(1))
    stretches = (
        rows.withColumn("begins", begins)
        .withColumn("number", F.sum("begins").over(in_day))
        .groupBy(*day, "number", "productPrice")
        .agg(F.min("downloadTime").alias("first_seen"), F.max("downloadTime").alias("last_seen"), F.count("*").alias("crawls"))
    )
    by_day = Window.partitionBy(*PRODUCT).orderBy("day")
    days = stretches.groupBy(*day).agg(
        F.max("number").alias("stretches"),
        F.min_by("productPrice", "number").alias("opening"),
        F.max_by("productPrice", "number").alias("closing"),
    )
    goes_on = F.coalesce((F.col("opening") == F.lag("closing").over(by_day)).cast("int"), F.lit(0))
    earlier = (
        days.withColumn("goes_on", goes_on)
        .withColumn("before", F.sum(F.col("stretches") - F.col("goes_on")).over(by_day) - F.col("stretches"))
        .select(*day, "before")
    )
    periods = (
        stretches.join(earlier, day)
        .groupBy(*PRODUCT, (F.col("before") + F.col("number")).cast("int").alias("period"), "productPrice")
        .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("crawls").alias("crawls"))
    )
    previous = periods.select(*PRODUCT, (F.col("period") + 1).alias("period"), F.col("productPrice").alias("previous_price"))
    return periods.join(previous, [*PRODUCT, "period"], "left").select(
        *PRODUCT, "period", "productPrice", "previous_price", "first_seen", "last_seen", "crawls"
    )


def ranking_history(
    eligible: DataFrame, first: dt.date, last: dt.date, step_days: int, look_back_days: int, top_k: int, policy: dict
) -> DataFrame:
    """Each product's rank on every report date, and on the date before.

    ``eligible`` holds rankable rows of any age. A report date ranks those
    crawled in the ``look_back_days`` before it. Every row is read once and
    copied to the few dates it counts for. A product's rank is the best among
    its rows; it is null on the date after the product dropped out, and
    ``previous_rank`` is null for one that is new.
    """
    count = (last - first).days // step_days + 1
    dates = [first + dt.timedelta(days=step_days * k) for k in range(count)]
    spans = ", ".join(
        f"named_struct('at', DATE'{day}', 'since', '{day - dt.timedelta(days=look_back_days)}', 'until', '{day}')" for day in dates
    )
    counted = F.expr(f"transform(filter(array({spans}), d -> downloadTime >= d.since AND downloadTime < d.until), d -> d.at)")
    rows = eligible.select(
        *RANK_GROUP, "productID", "rowkey", "monthlySales", "index", "commentCount", F.explode(counted).alias("report_date")
    )
    key = ["report_date", *RANK_GROUP, "productID"]
    ranks = (
        rank_by_policy(rows, top_k, policy, groups=("report_date", *RANK_GROUP))
        .where("productID IS NOT NULL")
        .groupBy(*key)
        .agg(F.min("rank").alias("rank"))
    )
    before = ranks.withColumn("report_date", F.date_add("report_date", step_days)).withColumnRenamed("rank", "previous_rank")
    return ranks.join(before.where(F.col("report_date") <= F.lit(last)), key, "full_outer").select(*key, "rank", "previous_rank")
