"""The topic-model job end to end.

Reads a corpus of lines, persists it with stable document IDs, prepares
tokens and the vocabulary, fits LDA and reports each topic's top terms,
the corpus figures, the average log-likelihood and the time spent preparing
and training. Everything it persists goes under one output folder.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import corpus, topics
from shelfrank.plans import corpus_jobs
from shelfrank.session import stable


@dataclass
class TopicReport:
    """The topic job's top terms and its summary figures."""
    terms: DataFrame
    summary: dict


def corpus_topic_report(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    algorithm: str = "em",
    vocab_size: int = corpus.VOCAB_SIZE,
    checkpoint_dir: str | None = None,
    k: int = topics.TOPICS,
    iterations: int = topics.ITERATIONS,
    checkpoint_interval: int = topics.CHECKPOINT_INTERVAL,
    partitions: int = corpus_jobs.TRAINING_PARTITIONS,
) -> TopicReport:
    """Run the topic job on ``lines`` (file_name, line_no, text).

    Writes ``corpus`` (lines with their document IDs), ``vocabulary``,
    ``model`` and ``summary.json`` under ``out_dir``. ``checkpoint_dir``,
    when given, becomes the folder training checkpoints go to. Training works
    in ``partitions`` parts; a larger corpus needs more.
    """
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    started = time.perf_counter()
    corpus.number_documents(lines).write.mode("overwrite").parquet(f"{out_dir}/corpus")
    documents = spark.read.parquet(f"{out_dir}/corpus")
    prepared = corpus_jobs.prepare(documents.select("file_name", "line_no", "text"), vocab_size)
    prepared.vocabulary.write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    vocabulary = spark.read.parquet(f"{out_dir}/vocabulary")
    vectorizer = corpus.count_vector_model(vocabulary)
    vectors = stable(corpus_jobs.spread(corpus.count_vectors(prepared.tokens, vectorizer), partitions))
    counts = corpus.term_count_rows(prepared.tokens, vocabulary, vocab_size)
    figures = corpus.corpus_summary(documents, vocabulary, counts).collect()[0].asDict()
    prepared_at = time.perf_counter()
    model = topics.fit_topics(
        vectors, algorithm, k, iterations, checkpoint_interval=checkpoint_interval, documents=figures["documents"]
    )
    trained_at = time.perf_counter()
    model.write().overwrite().save(f"{out_dir}/model")
    summary = dict(figures)
    if algorithm.lower() == "em":
        summary["avg_log_likelihood"] = topics.avg_log_likelihood(model, figures["documents"])
    summary["preparation_seconds"] = round(prepared_at - started, 3)
    summary["training_seconds"] = round(trained_at - prepared_at, 3)
    spark.createDataFrame([(json.dumps(summary),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/summary"
    )
    terms = topics.topic_terms(topics.topic_term_weights(model, vocabulary))
    return TopicReport(terms.select("topic", "position", "term", F.col("weight")), summary)
