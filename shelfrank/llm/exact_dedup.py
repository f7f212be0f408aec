"""Exact duplicate documents, found by exchanging compressed fingerprints.

Each block of rows sends its sorted 48-bit text fingerprints, Golomb-coded,
to the owners of the fingerprint ranges. An owner answers each block with a
bitmap of those that occur more than once. Only texts behind a set bit are
shuffled, and grouped by their bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import partitions, read_documents
from shelfrank.session import stable

SHIFT = np.uint64(16)


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted numbers as (bits of a remainder, unary quotients, remainders) of their gaps."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(np.log2(max(1.0, float(gaps.mean())))))
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rest = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return width, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(count: int, width: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The sorted numbers behind ``golomb_encode``'s parts."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    bits = np.unpackbits(np.frombuffer(rest, np.uint8))[: count * width].reshape(count, width).astype(np.uint64)
    return np.cumsum(gaps + (bits << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64), dtype=np.uint64)


def _by_owner(keys: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner and value of each key, and the order by owner and value."""
    prints = keys.astype(np.int64).view(np.uint64) >> SHIFT
    owner, value = (prints % np.uint64(owners)).astype(np.int64), prints // np.uint64(owners)
    return owner, value, np.lexsort((value, owner))


def _suspects(rows: DataFrame, owners: int) -> DataFrame:
    """The (doc_id, text_key, text_sha256, row) whose fingerprint occurs more than once."""

    def send(block: pd.DataFrame) -> pd.DataFrame:
        owner, value, order = _by_owner(block["text_key"].to_numpy(), owners)
        sent = []
        for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            sent.append((block["block"].iloc[0], owner[part[0]], len(part), *golomb_encode(value[part])))
        return pd.DataFrame(sent, columns=["block", "owner", "count", "width", "unary", "rest"])

    def answer(held: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb_decode(*x) for x in zip(held["count"], held["width"], held["unary"], held["rest"])]
        values = np.concatenate(lists)
        _, at, times = np.unique(values, return_inverse=True, return_counts=True)
        repeated = np.split((times > 1)[at], np.cumsum([len(x) for x in lists])[:-1])
        return held[["block", "owner"]].assign(bitmap=[np.packbits(x).tobytes() for x in repeated])

    def mark(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        owner, _, order = _by_owner(block["text_key"].to_numpy(), owners)
        bitmaps = dict(zip(answers["owner"], answers["bitmap"]))
        marked = []
        for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            bits = np.unpackbits(np.frombuffer(bitmaps[owner[part[0]]], np.uint8))[: len(part)]
            marked.append(part[bits == 1])
        return block.iloc[np.concatenate(marked)][["row"]]

    keys = rows.select("block", "text_key", "row")
    sent = keys.groupBy("block").applyInPandas(
        send, "block int, owner int, count int, width int, unary binary, rest binary"
    )
    answers = sent.groupBy("owner").applyInPandas(answer, "block int, owner int, bitmap binary")
    marked = keys.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(mark, "row long")
    return rows.join(marked, "row", "left_semi")


def same_row(a: DataFrame, b: DataFrame) -> Column:
    """Join condition on doc_id and text_key, a null doc_id matching a null one."""
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256, text_key) of every document.

    Documents with byte-identical texts are a group; a null text equals an
    empty one. The row with the largest doc_id is kept, and one row only if
    several have that doc_id. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text")
    )
    rows = stable(
        texts.select(
            "doc_id", "text_key", F.sha2("text", 256).alias("text_sha256"),
            F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("row"),
        )
    )
    suspects = stable(_suspects(rows, partitions(docs.sparkSession)))
    wanted = suspects.select("doc_id", "text_key").distinct()
    groups = (
        texts.join(wanted, same_row(texts, wanted), "left_semi")
        .groupBy("text_key", "text")
        .agg(F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "group_size")
    )
    last = suspects.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("last"))
    return rows.join(groups.join(last, "text_sha256"), "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("last").isNull() | (F.col("row") == F.col("last.row"))).alias("kept"),
        "text_sha256",
        "text_key",
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and one row of each group of equal texts."""
    found = (
        exact_duplicates(docs)
        .where("group_size > 1")
        .groupBy("doc_id", "text_key")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("copies"))
    )
    found = stable(found.where("not kept or copies > 1").withColumnRenamed("doc_id", "id").withColumnRenamed("text_key", "key"))
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    match = docs["doc_id"].cast("long").eqNullSafe(found["id"]) & (key == found["key"])
    rest = docs.join(found, match, "left_anti")
    repeated = found.where("kept")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated, match, "left_semi").dropDuplicates(["doc_id", "text"]))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every row of ``documents``."""
    return exact_duplicates(read_documents(spark, folder)).drop("text_key")
