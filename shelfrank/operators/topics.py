"""Topic models of a prepared corpus with Spark ML's LDA.

Training runs on Spark ML (EM or online variational inference). The fitted
model's topic-term matrix is ``k x vocabulary`` numbers, bounded by the
configured topic count and vocabulary size; everything read from it is
turned back into DataFrames so reports join and sort on the cluster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import LDA, DistributedLDAModel, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.joins import maybe_broadcast

TOPICS = 9
ITERATIONS = 10
SEED = 20270101
CHECKPOINT_INTERVAL = 10
TOP_TERMS = 1000

ALGORITHMS = ("em", "online")


def online_batch_fraction(documents: int) -> float:
    """Mini-batch share for online inference: 0.05 + 1/D, at most 1."""
    return min(1.0, 0.05 + 1.0 / max(documents, 1))


def fit_topics(
    vectors: DataFrame,
    algorithm: str = "em",
    k: int = TOPICS,
    iterations: int = ITERATIONS,
    seed: int = SEED,
    checkpoint_interval: int = CHECKPOINT_INTERVAL,
    documents: int | None = None,
) -> LDAModel:
    """Fit LDA on a ``features`` column of term-count vectors.

    ``algorithm`` is 'em' or 'online' in any case. Priors are left to Spark's
    automatic choice; EM checkpoints every ``checkpoint_interval`` iterations
    to the session's checkpoint folder when one is set.
    """
    name = algorithm.lower()
    if name not in ALGORITHMS:
        raise ValueError(f"unknown LDA algorithm {algorithm!r}; expected one of {ALGORITHMS}")
    lda = LDA(
        k=k,
        maxIter=iterations,
        seed=seed,
        optimizer=name,
        checkpointInterval=checkpoint_interval,
        featuresCol="features",
    )
    if name == "online":
        n = documents if documents is not None else vectors.count()
        lda.setSubsamplingRate(online_batch_fraction(n)).setOptimizeDocConcentration(False)
    return lda.fit(vectors)


def topic_term_weights(model: LDAModel, vocabulary: DataFrame) -> DataFrame:
    """(topic, term_index, term, weight) over the whole vocabulary.

    Weights are each topic's normalised term distribution.
    """
    size = model.vocabSize()
    described = model.describeTopics(maxTermsPerTopic=size)
    rows = described.select(
        "topic", F.explode(F.arrays_zip("termIndices", "termWeights")).alias("t")
    ).select(
        F.col("topic").cast("int").alias("topic"),
        F.col("t.termIndices").cast("int").alias("term_index"),
        F.col("t.termWeights").alias("weight"),
    )
    vocab = maybe_broadcast(vocabulary.select("term_index", "term"), size)
    return rows.join(vocab, on="term_index", how="inner").select("topic", "term_index", "term", "weight")


def topic_terms(weights: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Each topic's ``top`` heaviest terms, ties by term index, as positions 1..top."""
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term_index").asc())
    return (
        weights.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= top)
        .select("topic", "position", "term", "weight")
    )


def topic_term_set(terms: DataFrame) -> DataFrame:
    """Distinct terms of all topics' top lists."""
    return terms.select("term").distinct()


def document_topics(model: LDAModel, vectors: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """(document, topic, weight): each document's inferred topic mixture.

    A document without vocabulary terms has no evidence, so it gets the
    uniform mixture its symmetric prior implies instead of all zeros.
    """
    k = model.getK()
    mixed = model.transform(vectors).select(*keys, vector_to_array("topicDistribution").alias("_w"))
    total = F.aggregate("_w", F.lit(0.0), lambda acc, x: acc + x)
    uniform = F.array_repeat(F.lit(1.0 / k), k)
    fixed = mixed.withColumn("_w", F.when(total > 0, F.col("_w")).otherwise(uniform))
    return fixed.select(*keys, F.posexplode("_w").alias("topic", "weight")).select(
        *keys, F.col("topic").cast("int").alias("topic"), "weight"
    )


def avg_log_likelihood(model: LDAModel, documents: int) -> float:
    """Training log-likelihood per document of an EM-fitted model."""
    if not isinstance(model, DistributedLDAModel):
        raise ValueError("the training log-likelihood exists only for EM-fitted models")
    return model.trainingLogLikelihood() / max(documents, 1)


_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def _digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of log gamma for positive ``x``, by its series at ``x + 6``."""
    y = x + 6
    z = 1 / (y * y)
    series = z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z * (1 / 240 - z / 132))))
    return np.log(y) - 0.5 / y - series - sum(1 / (x + i) for i in range(6))


def _expected_log(weights: np.ndarray) -> np.ndarray:
    """Expected logarithms of Dirichlet distributions, one in each row."""
    return _digamma(weights) - _digamma(weights.sum(axis=1, keepdims=True))


def held_out_log_likelihood(model: LDAModel, vectors: DataFrame) -> float:
    """Lower bound of the log-likelihood of term counts, given the model's topics.

    It is the bound of ``LDAModel.logLikelihood`` without the part that depends
    on the topics alone. That method goes through the whole vocabulary for each
    document; here a document costs only the terms that it has.
    """
    local = model.toLocal() if isinstance(model, DistributedLDAModel) else model
    prior = local.estimatedDocConcentration().toArray()
    term_logs = _expected_log(local.topicsMatrix().toArray().T).T

    @F.pandas_udf("double")
    def bound(terms: pd.Series, counts: pd.Series, mixtures: pd.Series) -> pd.Series:
        sizes = terms.map(len).to_numpy()
        starts = np.cumsum(sizes) - sizes
        count = np.concatenate(counts.to_numpy())
        # A mixture is the document's Dirichlet weights, which add up to the prior's and its tokens, scaled to 1.
        weights = np.stack(mixtures.to_numpy()) * (prior.sum() + np.add.reduceat(count, starts))[:, None]
        logs = _expected_log(weights)
        by_term = np.repeat(logs, sizes, axis=0) + term_logs[np.concatenate(terms.to_numpy())]
        tokens = np.add.reduceat(count * np.logaddexp.reduce(by_term, axis=1), starts)
        mixture = ((prior - weights) * logs + _log_gamma(weights) - _log_gamma(prior)).sum(axis=1)
        return pd.Series(tokens + mixture + math.lgamma(prior.sum()) - _log_gamma(weights.sum(axis=1)))

    # Documents without terms have nothing to score.
    counted = local.transform(vectors).select(
        F.unwrap_udt("features").alias("f"), vector_to_array("topicDistribution").alias("mixture")
    ).where(F.size("f.indices") > 0)
    return counted.select(bound("f.indices", "f.values", "mixture").alias("bound")).agg(F.coalesce(F.sum("bound"), F.lit(0.0))).first()[0]
