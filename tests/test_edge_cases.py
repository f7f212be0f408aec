"""Edge cases of the report operators on small rows built here.

All shop rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfrank.config import ReportConfig
from shelfrank.operators import aggregates, decode, filters, joins, ranking
from shelfrank.sources.tables import PRODUCT_COLUMNS, SCHEMAS

AS_OF = dt.date(2027, 1, 1)
RUN = "run-test"


def product(**fields):
    base = {c: None for c in PRODUCT_COLUMNS}
    base.update(
        rowkey="r", platform="JD", productID="p", productName="n", productSpec="100ml", productPrice="10",
        commentCount="1", enshrineCount="1", weeklySales="1", monthlySales="1", standardCategory="洗发",
        downloadTime="2026-12-30T10:00:00.0000000+08:00", index="1", productHotSellID="H1",
    )
    base.update(fields)
    return tuple(base[c] for c in PRODUCT_COLUMNS)


def products(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["product_detail"])


def test_recent_scan_rules(spark):
    rows = [
        product(rowkey="absent", downloadTime=None),
        product(rowkey="empty", downloadTime=""),
        product(rowkey="text-null", downloadTime="null"),
        product(rowkey="at-cutoff", downloadTime="2026-12-17"),
        product(rowkey="before", downloadTime="2026-12-16T23:59:59+08:00"),
        product(rowkey="spaced", downloadTime="2026-12-17 01:00:00"),
    ]
    kept = {r.rowkey for r in filters.recent_scan(products(spark, rows), AS_OF, 15).collect()}
    assert kept == {"absent", "text-null", "at-cutoff", "spaced"}


def test_eligibility_flags_and_spec(spark):
    rows = [
        product(rowkey="null-spec", productSpec=None),
        product(rowkey="delisted", productSpec="此商品已下架"),
        product(rowkey="null-flag"),
        product(rowkey="upper-flag", isWorldWide="TRUE"),
        product(rowkey="true-flag", groupBuying="true"),
        product(rowkey="trailing-space", standardCategory="洗发 "),
        product(rowkey="free", productPrice="0"),
        product(rowkey="null-time-text", downloadTime="null"),
    ]
    decoded = decode.decode_products(filters.recent_scan(products(spark, rows), AS_OF, 15), RUN)
    kept = {r.rowkey for r in filters.eligible_products(decoded).collect()}
    assert kept == {"null-flag", "upper-flag"}


def test_decoding_numbers_and_quarantine(spark):
    rows = [
        product(rowkey="a", monthlySales="920", commentCount="null", index=""),
        product(rowkey="b", monthlySales="-5", productPrice=".5"),
        product(rowkey="c", monthlySales="1万+"),
        product(rowkey="d", monthlySales=None, productPrice="12.5-18.8"),
        product(rowkey="e", commentCount="abc", weeklySales=" 7"),
        product(rowkey="f", monthlySales="99999999999"),
    ]
    raw = products(spark, rows)
    got = {r.rowkey: r for r in decode.decode_products(raw, RUN).collect()}
    assert set(got) == {"a", "b", "c", "f"}
    assert [got[k].monthlySales for k in "abcf"] == [920, 0, 0, 0]
    assert got["a"].commentCount == 0 and got["a"]["index"] == 0 and got["b"].productPrice == 0.5
    bad = {(r.rowkey, r.field, r.value) for r in decode.product_quarantine(raw).collect()}
    assert bad == {("d", "productPrice", "12.5-18.8"), ("e", "commentCount", "abc"), ("e", "weeklySales", " 7")}


def test_missing_index_ranks_first_and_ties_by_id(spark):
    rows = [product(rowkey=f"k{i}", productID=f"p{i:03d}", index="5") for i in range(102)]
    rows.append(product(rowkey="missing", productID="zzz", index=None))
    decoded = decode.decode_products(products(spark, rows), RUN)
    top = ranking.rank_by_policy(filters.eligible_products(decoded), top_k=100).collect()
    by_rank = {r["rank"]: r.productID for r in top}
    assert len(top) == 100 and by_rank[1] == "zzz"
    assert by_rank[100] == "p098"


def test_brand_dense_rank_keeps_ties(spark):
    rows = [product(rowkey=f"b{i}", platform="TM", productBrand="X", productPrice=str(100 - i)) for i in range(10)]
    rows.append(product(rowkey="tie", platform="TM", productBrand="X", productPrice="91"))
    rows.append(product(rowkey="eleventh", platform="TM", productBrand="X", productPrice="90"))
    rows.append(product(rowkey="nobrand", platform="TM", productBrand=None, productPrice="5"))
    decoded = decode.decode_products(products(spark, rows), RUN)
    kept = {r.rowkey: r.price_rank for r in ranking.brand_price_dense_rank(decoded).collect()}
    assert kept["tie"] == 10 and kept["b9"] == 10 and "eleventh" not in kept and kept["nobrand"] == 1


def _ids(spark, rows):
    return spark.createDataFrame(rows, "platformID int, productID string, ordinal bigint")


def _facts(spark, rows):
    return spark.createDataFrame(rows, "platformID int, rowkey string, creationTime string")


@pytest.mark.parametrize("bound", [10, None])
def test_containment_first_all_and_prefix(spark, bound):
    ids = _ids(spark, [(2, "12", 1), (2, "123", 2), (2, None, 0), (2, "", 0), (1, "12", 5)])
    facts = _facts(spark, [(2, "5123_a", "t1"), (2, "zz", "t2"), (2, None, "t3"), (2, "5123_a", "t0")])
    first = sorted((r.rowkey, r.productID, r.creationTime) for r in joins.rowkey_matches(facts, ids, True, bound).collect())
    assert first == [("5123_a", "12", "t0"), ("5123_a", "12", "t1")]
    every = joins.rowkey_matches(facts, ids, False, bound)
    assert sorted((r.productID, r.creationTime) for r in every.collect()) == [
        ("12", "t0"), ("12", "t1"), ("123", "t0"), ("123", "t1")
    ]
    prefixes = {(r.productID, r.prefix) for r in aggregates.first_time_by_key_prefix(every).collect()}
    assert prefixes == {("12", "51"), ("123", "512")}


def test_ordinal_decides_between_contained_ids(spark):
    ids = _ids(spark, [(2, "123", 1), (2, "12", 2)])
    facts = _facts(spark, [(2, "5123_a", "t1")])
    assert [r.productID for r in joins.rowkey_matches(facts, ids, True, 10).collect()] == ["123"]
    assert [r.productID for r in joins.rowkey_matches(facts, ids, True, None).collect()] == ["123"]


def test_province_summary_order_and_nulls(spark):
    rows = [("1", p) for p in ["广州"] * 4 + ["深圳"] * 2 + ["茂名", "null", "null"]]
    rows += [("2", None), ("2", ""), ("2", "null"), ("2", "a")]
    df = spark.createDataFrame(rows, "productID string, areaName string")
    got = {r.productID: r.userProvince for r in aggregates.province_summary(aggregates.province_histogram(df)).collect()}
    assert got == {"1": "null:2,广州:4,深圳:2,茂名:1", "2": "a:1,null:3"}


def test_hot_sellers_shared_key(spark):
    selected = spark.createDataFrame(
        [(2, "s1", "p1", "H1"), (2, "s2", "p2", "H1"), (2, "s3", "p3", None)],
        "platformID int, rowkey string, productID string, productHotSellID string",
    )
    hot = spark.createDataFrame(
        [(2, "h1", "H1"), (2, "h2", None), (1, "h3", "H1")], "platformID int, rowkey string, productHotSellID string"
    )
    once = joins.related_hot_sellers(hot, selected, 10).collect()
    assert [r.rowkey for r in once] == ["h1"]
    per = joins.hot_sellers_per_product(hot, selected, 10).collect()
    assert sorted(r.selected_rowkey for r in per) == ["s1", "s2"]


def test_fill_only_empty_values(spark):
    rows = spark.createDataFrame(
        [(1, "a", None), (1, "b", ""), (1, "c", "set")], "platformID int, productID string, t string"
    )
    upd = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (1, "c", "z")], "platformID int, productID string, v string")
    filled = {r.productID: r.t for r in joins.fill_missing_by_key(rows, upd, ["platformID", "productID"], "t", "v").collect()}
    assert filled == {"a": "x", "b": "y", "c": "set"}
    over = {r.productID: r.t for r in joins.overwrite_by_key(rows, upd, ["platformID", "productID"], "t", "v").collect()}
    assert over == {"a": "x", "b": "y", "c": "z"}


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["run_events"])


def t(minutes):
    return dt.datetime(2026, 12, 31, 12, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def test_listing_time_fallback_per_platform(spark, scratch_dir):
    from shelfrank.plans import jobs

    cfg = ReportConfig(run_id=RUN, as_of=AS_OF)
    rows = [product(rowkey=f"{p}-x", platform=p, productID="777") for p in ("TM", "JD", "FS")]
    products(spark, rows).write.parquet(f"{scratch_dir}/product_detail.parquet")
    spark.createDataFrame(
        [(f"777_{p}", p, "c", "2026-06-01T00:00:00+08:00", "777", "a") for p in ("TM", "JD", "FS")],
        SCHEMAS["comment_detail"],
    ).write.parquet(f"{scratch_dir}/comment_detail.parquet")
    spark.createDataFrame(
        [(f"777_{p}_h", p, "777", "2026-01-01T00:00:00+08:00") for p in ("TM", "JD", "FS")],
        SCHEMAS["crawl_history"],
    ).write.parquet(f"{scratch_dir}/crawl_history.parquet")
    got = {r.platformID: r.productSalesTime for r in jobs.listing_time_job(spark, scratch_dir, cfg).collect()}
    assert got == {1: "2026-06-01T00:00:00+08:00", 2: "2026-06-01T00:00:00+08:00", 3: "2026-01-01T00:00:00+08:00"}
