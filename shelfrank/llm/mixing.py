"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

A source's target is first met with complete epochs. The rest is a weighted
sample without replacement: a document of weight w gets the exponential key
-ln(u) / w, and documents are taken in key order up to the token budget. The
running sums behind that order are taken within narrow ranges of keys, whose
totals are summed first, so that no source is sorted in one piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.storage import read_documents
from shelfrank.session import stable

WORD = r"[^\\x20\\x09-\\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
SEED = 17
# Ranges of keys within a source.
RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """(source, source_size, target, place) of each source.

    The sources, by code point and null last, weigh ``weights`` in turn and
    share ``share`` times all words. A target stops at ``most`` times its
    source's size, and the others share the excess by weight.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.expr("limit / weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.expr(f"cast((place - 1) % {len(weights)} + 1 as int)")))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("total", F.sum("source_size").over(everything) * share)
        .withColumn("weights", F.sum("weight").over(everything))
        # What a unit of weight gets if all sources with a lower limit are at theirs.
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(by_limit), F.lit(0.0)))
                    / (F.col("weights") - F.coalesce(F.sum("weight").over(by_limit), F.lit(0))))
        .withColumn("open", F.expr("limit / weight > level"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.expr("limit / weight"), "place", "level"))).over(everything)["level"])
    )
    target = F.when(F.col("open"), F.least(F.col("level") * F.col("weight"), "limit")).otherwise(F.col("limit"))
    return sources.select("source", "source_size", target.alias("target"), "place")


def taken_words(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, text_key, size, source_size, target, taken) of every document.

    ``size`` is the number of words, ``taken`` how many of them the mix takes,
    repeats counted; the document that crosses the budget is taken up to it.
    A document weighs less the more of its words hold runs of symbols. A text
    without words, or a null one, has nothing to take. Rows with the same
    doc_id have the same key. The result depends on the rows and ``seed``
    only.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = stable(
        docs.select(
            F.col("doc_id").cast("long"), "source", F.xxhash64(text).alias("text_key"),
            F.expr(f"cast(regexp_count(coalesce(text, ''), '{WORD}') as long)").alias("size"),
            F.expr("regexp_count(coalesce(text, ''), '[#$%&*|!]+')").alias("symbols"),
        )
    )
    targets = stable(source_targets(sizes))
    unit = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rest = F.round(F.col("target") - F.floor(F.expr("target / source_size")) * F.col("source_size"))
    keyed = (
        sizes.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("weight", 1 / (1 + F.expr("10 * symbols / greatest(size, 1)")))
        .withColumn("key", -F.log(unit) / F.col("weight"))
        .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES))
    )
    totals = keyed.groupBy("place", "range").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("place").orderBy("range")) - F.col("words")
    starts = totals.select("place", "range", before.alias("start"))
    within = Window.partitionBy("place", "range").orderBy("key", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    sampled = F.greatest(F.lit(0), F.least(F.col("size"), rest - ahead))
    epochs = F.coalesce(F.floor(F.expr("target / nullif(source_size, 0)")), F.lit(0))
    return keyed.join(starts, ["place", "range"]).select(
        "doc_id", "text_key", "size", "source_size", "target",
        (epochs * F.col("size") + F.coalesce(sampled, F.lit(0))).cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with all its columns, each row as often as the mix takes it.

    The document at the edge of a source's budget comes whole or not at all,
    whichever is nearer.
    """
    taken = taken_words(docs, seed).select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.expr("cast(round(taken / size) as int)").alias("times")
    )
    taken = taken.where("times > 0").groupBy("id", "key").agg(F.max("times").alias("times"))
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    matched = docs.join(taken, docs["doc_id"].cast("long").eqNullSafe(taken["id"]) & (key == taken["key"]))
    copies = matched.select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), taken["times"])).alias("copy_of_row"))
    return copies.select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every row of ``documents``."""
    return taken_words(read_documents(spark, folder)).drop("text_key")
