"""Choosing the number of topics on documents held out of training.

Each setting is fitted to the same training documents and scored by the
variational bound for the likelihood of the held-out term counts, given the
fitted topics.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import corpus, topics
from shelfrank.plans import corpus_jobs
from shelfrank.session import require_checkpoint_dir, stable

RESULT = (
    "topics int, vocabulary_size int, training_documents bigint, heldout_tokens bigint, log_perplexity double, best boolean"
)


@dataclass(frozen=True)
class Settings:
    """What the models differ in, and what they have in common."""

    topic_counts: tuple[int, ...] = (5, 9, 18)
    algorithm: str = "em"
    iterations: int = topics.ITERATIONS
    vocab_size: int = corpus.VOCAB_SIZE
    checkpoint_dir: str | None = None
    checkpoint_interval: int = topics.CHECKPOINT_INTERVAL
    partitions: int = corpus_jobs.TRAINING_PARTITIONS


def select_topic_count(lines: DataFrame, held_out: Column, model_dir: str, settings: Settings = Settings()) -> DataFrame:
    """One row for each topic count, the best one marked; its model and vocabulary go to ``model_dir``.

    The vocabulary comes from the training documents alone. ``log_perplexity``
    is the negative log-likelihood of a held-out token. Equal values go to
    fewer topics. Without held-out tokens nothing is fitted or saved.
    """
    spark = lines.sparkSession
    if settings.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(settings.checkpoint_dir)
    require_checkpoint_dir(spark)
    training = corpus_jobs.prepare(lines.where(~held_out), settings.vocab_size)
    vocabulary = stable(training.vocabulary)
    size, documents = vocabulary.count(), training.documents.count()
    tested = corpus_jobs.prepare(lines.where(held_out)).tokens
    tokens = corpus.term_count_rows(tested, vocabulary, settings.vocab_size).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    scores: dict[int, float | None] = dict.fromkeys(sorted(settings.topic_counts))
    best = None
    if tokens:
        vectorizer = corpus.count_vector_model(vocabulary)
        spread = lambda rows: stable(corpus_jobs.spread(corpus.count_vectors(rows, vectorizer), settings.partitions))
        vectors, unseen = spread(training.tokens), spread(tested)
        for k in scores:
            model = topics.fit_topics(
                vectors, settings.algorithm, k, settings.iterations,
                checkpoint_interval=settings.checkpoint_interval, documents=documents,
            )
            scores[k] = -topics.held_out_log_likelihood(model, unseen) / tokens
            if best is None or scores[k] < scores[best]:
                best = k
                corpus_jobs.save(corpus_jobs.FittedTopics(model, vocabulary, vectors, documents), model_dir)
    rows = [(k, size, documents, tokens, score, k == best) for k, score in scores.items()]
    return spark.createDataFrame(rows, RESULT)


def topic_count_selection_job(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Topic counts compared on every fifth line, with the best model stored."""
    model_dir = model_dir or f"{require_checkpoint_dir(spark)}/best-topics-{uuid.uuid4().hex}"
    return select_topic_count(corpus_jobs.corpus_lines(spark, folder), F.col("line_no") % 5 == 0, model_dir)
