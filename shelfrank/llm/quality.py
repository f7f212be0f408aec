"""Quality classifier: logistic regression on hashed word n-grams.

A document's features are its words, pairs of words, immediate repeats, and
runs of one to three word shapes (``Aa,`` for a capitalised word with a
comma), which carry over to words that training has not seen. They are hashed into a fixed number of weights. The
weights follow the regularised leader (FTRL-proximal), one labelled document
after the other; a score is a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import read_documents, texts_as_bytes
from shelfrank.llm.words import WordHashes, ngram_hashes
from shelfrank.sources.tables import table_path

BITS = 18
THRESHOLD = 0.7
# Most labelled documents that training reads.
SAMPLE = 12_000
EPOCHS = 4
# The feature of a word that repeats the word before it.
REPEAT = np.uint64(1 << 63)

SHAPES = [(re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[0-9]+"), b"0"),
          (re.compile(rb"([^Aa0])\1+"), rb"\1\1")]


class ShapeHashes(WordHashes):
    """Hash of each word's shape."""

    def __missing__(self, word: bytes) -> int:
        shape = word
        for pattern, sign in SHAPES:
            shape = pattern.sub(sign, shape)
        value = xxhash.xxh3_64_intdigest(shape, seed=1)
        if len(word) <= 64:
            self[word] = value
        return value


def features(text: bytes | None, words: WordHashes, shapes: ShapeHashes) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's features; the vector has length one.

    A text without words has only the constant feature 0.
    """
    found = text.split() if text else []
    hashes = words.of(found)
    parts = [hashes, ngram_hashes(hashes, 2), np.full(np.count_nonzero(hashes[1:] == hashes[:-1]), REPEAT)]
    of_shapes = shapes.of(found)
    parts += [ngram_hashes(of_shapes, n) for n in (1, 2, 3)]
    index, counts = np.unique(np.concatenate(parts) >> np.uint64(64 - BITS), return_counts=True)
    values = np.sqrt(counts).astype(np.float32)
    if len(values):
        values /= np.sqrt((values**2).sum())
    return np.append(index.astype(np.uint32), np.uint32(0)), np.append(values, np.float32(0.3))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 0.05, l2: float = 0.05) -> np.ndarray:
    """Weights that follow the regularised leader over the examples."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    weights = lambda i: np.where(np.abs(z[i]) <= l1, 0, -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))
    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(examples)):
            index, values, label = examples[k]
            w = weights(index)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            z[index] += gradient - (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / alpha * w
            n[index] += gradient**2
    return weights(np.arange(1 << BITS)).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights learnt from at most ``sample`` labelled documents.

    ``labels`` has (doc_id, quality); the sample is chosen by a hash of the
    doc_id. Without any label the weights are zero.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, shapes = WordHashes(), ShapeHashes()
        for batch in batches:
            rows = [features(text, words, shapes) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "index": [x.tobytes() for x, _ in rows], "value": [x.tobytes() for _, x in rows]})

    def learn(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values(["doc_id", "index"])
        examples = [(np.frombuffer(i, np.uint32), np.frombuffer(v, np.float32), int(y))
                    for i, v, y in zip(held["index"], held["value"], held["quality"])]
        return pd.DataFrame({"weights": [train(examples).tobytes()]})

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (
        texts_as_bytes(labelled, "doc_id", "quality")
        .mapInPandas(read, "doc_id long, quality int, index binary, value binary")
        .groupBy(F.lit(0).alias("all")).applyInPandas(lambda held: learn(held), "weights binary")
        .collect()
    )
    return np.frombuffer(rows[0]["weights"], np.float32) if rows else np.zeros(1 << BITS, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, text_key, score) of every document, 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shapes = WordHashes(), ShapeHashes()
        for batch in batches:
            sums = []
            for text in batch.column("text"):
                index, values = features(text.as_py(), words, shapes)
                sums.append(float(shared.value[index] @ values))
            scores = 1 / (1 + np.exp(-np.array(sums)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(scores, pa.float64())],
                names=["doc_id", "text_key", "score"],
            )

    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    return texts_as_bytes(keyed, "doc_id", "text_key").mapInArrow(run, "doc_id long, text_key long, score double")


def held_out() -> Column:
    """Whether a row is kept from training, by its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def trained_weights(spark: SparkSession, docs: DataFrame, folder: str) -> np.ndarray:
    """Weights from the folder's labels, but for those held out."""
    return fit(docs, spark.read.parquet(table_path(folder, "labels")).where(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every row of ``documents``."""
    docs = read_documents(spark, folder)
    return score(docs, trained_weights(spark, docs, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def good_documents(spark: SparkSession, docs: DataFrame, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with all its columns, without those scored below the threshold.

    Raises ValueError if the labels teach nothing, since all scores would be the same.
    """
    weights = trained_weights(spark, docs, folder)
    if not weights.any() and not docs.isEmpty():
        raise ValueError(f"nothing could be learnt from the labels in {folder}: no labelled document, or too few")
    poor = score(docs, weights).where(F.col("score") < threshold)
    poor = poor.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(poor, docs["doc_id"].cast("long").eqNullSafe(poor["id"]) & (key == poor["key"]), "left_anti")
