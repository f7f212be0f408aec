"""Text and topic jobs over a folder holding the ``corpus_lines`` table.

``corpus_lines`` holds review text files as rows ``(file_name, line_no,
text)``: one document per line. Preparation is lazy; model fitting is an
action and runs when a topic job is called.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.clustering import DistributedLDAModel
from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import corpus, topics
from shelfrank.session import require_checkpoint_dir, stable
from shelfrank.sources.tables import read_table

# Partitions of a topic model's training data; more for a larger corpus.
TRAINING_PARTITIONS = 16


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The review lines table."""
    return read_table(spark, folder, "corpus_lines")


@dataclass
class PreparedCorpus:
    """Documents, their prepared tokens and the vocabulary over them."""
    documents: DataFrame
    tokens: DataFrame
    vocabulary: DataFrame


def prepare(lines: DataFrame, vocab_size: int = corpus.VOCAB_SIZE) -> PreparedCorpus:
    """Clean, tokenise and filter every line; count the vocabulary."""
    tokens = corpus.remove_stop_words(corpus.tokenize_corpus(corpus.clean_corpus(lines)))
    return PreparedCorpus(lines, tokens, corpus.corpus_vocabulary(tokens, vocab_size))


def text_corpus_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line as a document with a unique ID, persisted so the IDs hold."""
    return stable(corpus.number_documents(corpus_lines(spark, folder)))


def clean_corpus_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with numbering, bare numbers and short tokens removed."""
    return corpus.clean_corpus(corpus_lines(spark, folder))


def tokenize_corpus_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned line lower-cased and split into tokens."""
    return corpus.tokenize_corpus(corpus.clean_corpus(corpus_lines(spark, folder)))


def remove_stop_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's tokens without stop words."""
    return prepare(corpus_lines(spark, folder)).tokens


def corpus_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent terms of the prepared corpus, numbered."""
    return prepare(corpus_lines(spark, folder)).vocabulary


def term_count_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary-term counts per line, one row per (line, term)."""
    prepared = prepare(corpus_lines(spark, folder))
    return corpus.term_count_rows(prepared.tokens, prepared.vocabulary).select(
        "file_name", "line_no", "term_index", "count"
    )


def corpus_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, vocabulary size and token figures of the corpus."""
    prepared = prepare(corpus_lines(spark, folder))
    vocabulary = stable(prepared.vocabulary)
    counts = corpus.term_count_rows(prepared.tokens, vocabulary)
    return corpus.corpus_summary(prepared.documents, vocabulary, counts)


def spread(df: DataFrame, partitions: int = TRAINING_PARTITIONS, keys: tuple[str, ...] = corpus.DOC_KEY) -> DataFrame:
    """Deal documents out by key, in key order, before iterative training.

    Training depends on the partitions and on the row order in them. Both
    follow from the documents and ``partitions`` only, not from the machine.
    """
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


@dataclass
class FittedTopics:
    """A fitted topic model with the vocabulary and vectors it was fitted on."""
    model: object
    vocabulary: DataFrame
    vectors: DataFrame
    documents: int


def fit(
    lines: DataFrame,
    algorithm: str = "em",
    vocab_size: int = corpus.VOCAB_SIZE,
    partitions: int = TRAINING_PARTITIONS,
) -> FittedTopics:
    """Prepare the corpus and fit a topic model on it, in ``partitions`` parts.

    Training checkpoints to the session's checkpoint folder (set one first
    to choose where), every ``topics.CHECKPOINT_INTERVAL`` iterations.

    The vocabulary and the count vectors are persisted first: the vocabulary
    is read twice (vectoriser and term names) and training passes over the
    vectors once per iteration.
    """
    require_checkpoint_dir(lines.sparkSession)
    prepared = prepare(lines, vocab_size)
    vocabulary = stable(prepared.vocabulary)
    model = corpus.count_vector_model(vocabulary)
    vectors = stable(spread(corpus.count_vectors(prepared.tokens, model), partitions))
    documents = vectors.count()
    fitted = topics.fit_topics(vectors, algorithm, documents=documents)
    return FittedTopics(fitted, vocabulary, vectors, documents)


def save(fitted: FittedTopics, model_dir: str) -> None:
    """Store an EM-fitted model with its vocabulary, for ``load``."""
    fitted.model.write().overwrite().save(model_dir)
    fitted.vocabulary.write.mode("overwrite").parquet(f"{model_dir}/vocabulary")


def load(lines: DataFrame, model_dir: str) -> FittedTopics:
    """A model stored by ``save``, with the vectors of ``lines``, the corpus it was fitted on."""
    vocabulary = lines.sparkSession.read.parquet(f"{model_dir}/vocabulary")
    vectors = corpus.count_vectors(prepare(lines).tokens, corpus.count_vector_model(vocabulary))
    return FittedTopics(DistributedLDAModel.load(model_dir), vocabulary, vectors, lines.count())


def em_topics(spark: SparkSession, folder: str, model_dir: str | None) -> FittedTopics:
    """The EM-fitted model stored in ``model_dir``; without one, a new fit."""
    lines = corpus_lines(spark, folder)
    return load(lines, model_dir) if model_dir else fit(lines, "em")


def lda_em_job(
    spark: SparkSession, folder: str, model_dir: str | None = None, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """Topic-term weights of an EM-fitted model, saved for later scoring.

    The model goes to ``model_dir``, by default a new folder in the shared
    checkpoint location, where training also checkpoints. The jobs below read
    it from there when they are given the folder, and don't train again.
    """
    fitted = fit(corpus_lines(spark, folder), "em", partitions=partitions)
    save(fitted, model_dir or f"{require_checkpoint_dir(spark)}/lda-em-{uuid.uuid4().hex}")
    return topics.topic_term_weights(fitted.model, fitted.vocabulary)


def lda_online_job(spark: SparkSession, folder: str, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Topic-term weights of an LDA model fitted by online variational inference."""
    fitted = fit(corpus_lines(spark, folder), "online", partitions=partitions)
    return topics.topic_term_weights(fitted.model, fitted.vocabulary)


def lda_avg_log_likelihood_job(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Training log-likelihood per document of the EM-fitted model."""
    fitted = em_topics(spark, folder, model_dir)
    value = topics.avg_log_likelihood(fitted.model, fitted.documents)
    return spark.createDataFrame([(value,)], "avg_log_likelihood double")


def topic_terms_job(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Each topic's heaviest terms with their weights."""
    fitted = em_topics(spark, folder, model_dir)
    return topics.topic_terms(topics.topic_term_weights(fitted.model, fitted.vocabulary))


def topic_term_set_job(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """The distinct terms of all topics' top lists."""
    return topics.topic_term_set(topic_terms_job(spark, folder, model_dir))


def document_topics_job(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Every line's topic mixture under the EM-fitted model."""
    fitted = em_topics(spark, folder, model_dir)
    return topics.document_topics(fitted.model, fitted.vectors)
