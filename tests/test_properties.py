"""Properties across queries: unions, totals and independence of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfrank.operators import decode, filters, ranking
from shelfrank.plans import jobs
from shelfrank.sources.tables import read_table
from tests.conftest import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_union_of_lists_equals_rankings(spark):
    folder = data_dir("odd")
    union = jobs.union_rankings_job(spark, folder)
    ranked = jobs.category_rankings_job(spark, folder).drop("metric")
    assert rows(union) == rows(ranked)


def test_province_counts_add_up_to_selected_comments(spark):
    folder = data_dir("odd")
    hist = jobs.province_histogram_job(spark, folder)
    facts = jobs.selected_product_facts_job(spark, folder)
    per_product = {r.productID: r.n for r in hist.groupBy("productID").agg(F.sum("comments").alias("n")).collect()}
    expected = {r.productID: r["count"] for r in facts.groupBy("productID").count().collect()}
    assert per_product == expected


def test_rankings_do_not_depend_on_partitioning(spark):
    raw = read_table(spark, data_dir("odd"), "product_detail")
    eligible = filters.eligible_products(decode.decode_products(raw, "run-x"))
    one = ranking.category_rankings(eligible.coalesce(1))
    many = ranking.category_rankings(eligible.repartition(7, "rowkey"))
    assert rows(one) == rows(many)
