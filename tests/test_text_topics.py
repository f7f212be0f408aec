"""Text preparation against reference SQL, and laws of the topic models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import corpus, topics
from shelfrank.plans import corpus_jobs, topic_selection
from shelfrank.plans import sql as reference
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

SQL_QUERIES = {
    "clean_corpus": corpus_jobs.clean_corpus_job,
    "tokenize_corpus": corpus_jobs.tokenize_corpus_job,
    "remove_stop_words": corpus_jobs.remove_stop_words_job,
    "corpus_vocabulary": corpus_jobs.corpus_vocabulary_job,
    "term_count_vectors": corpus_jobs.term_count_vectors_job,
    "corpus_summary": corpus_jobs.corpus_summary_job,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_QUERIES))
def test_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    assert_same_rows(SQL_QUERIES[name](spark, folder), folder, reference.load(name))


def _lines(spark, texts):
    rows = [("f.txt", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, text string")


def test_cleaning_glues_neighbours(spark):
    out = corpus.clean_corpus(_lines(spark, ["this is a test", "1. Spark is fast", "price 12.5 yuan", "\tx2\t"]))
    got = [r.clean_text for r in out.orderBy("line_no").collect()]
    assert got == ["thisa test", "Sparkfast", "priceyuan", "\tx2\t"]


def test_tokens_and_stop_words(spark):
    texts = ["The  Cat's\tHAT — isn't   here", "", "   ", "洗发水 😀 ok"]
    toks = corpus.tokenize_corpus(corpus.clean_corpus(_lines(spark, texts)))
    got = {r.line_no: r.tokens for r in toks.collect()}
    assert got[1] == ["the", "cat's", "hat", "—", "isn't", "here"]
    assert got[2] == [] and got[3] == []
    kept = {r.line_no: r.tokens for r in corpus.remove_stop_words(toks).collect()}
    assert kept[1] == ["cat's", "hat"]
    assert kept[4] == ["洗发水", "😀", "ok"]


def test_lower_case_is_the_full_mapping(spark, scratch_dir):
    texts = ["İstanbul", "ΟΔΟΣ ΣΟΦΟΣ, Σ", "ΑΣ.ΣΑ"]
    _lines(spark, texts).write.parquet(f"{scratch_dir}/corpus_lines.parquet")
    tokens = corpus_jobs.tokenize_corpus_job(spark, scratch_dir)
    found = [x.tokens for x in tokens.orderBy("line_no").collect()]
    assert found[0] == ["i\u0307stanbul"] and found[1] == ["οδος", "σοφος,", "σ"]
    _, expected = duckdb_rows(f"{scratch_dir}", reference.load("tokenize_corpus").replace(
        "FROM corpus_lines", f"FROM '{scratch_dir}/corpus_lines.parquet/*.parquet'"))
    assert [row[2] for row in sorted(expected)][:2] == found[:2]


def test_summary_of_one_document(spark):
    lines = _lines(spark, ["spark spark data"])
    prepared = corpus_jobs.prepare(lines)
    counts = corpus.term_count_rows(prepared.tokens, prepared.vocabulary)
    row = corpus.corpus_summary(lines, prepared.vocabulary, counts).collect()[0]
    assert (row.documents, row.vocab_size, row.tokens, row.token_total) == (1, 2, 2, 3)


def test_text_corpus_scan_ids_unique_and_stable(spark):
    folder = data_dir("odd")
    docs = corpus_jobs.text_corpus_scan_job(spark, folder)
    first = sorted((r.file_name, r.line_no, r.doc_id) for r in docs.collect())
    again = sorted((r.file_name, r.line_no, r.doc_id) for r in docs.collect())
    assert first == again
    ids = [d for _, _, d in first]
    assert len(ids) == len(set(ids)) == spark.read.parquet(f"{folder}/corpus_lines.parquet").count()


@pytest.fixture(scope="module")
def fitted_em(spark):
    return corpus_jobs.fit(corpus_jobs.corpus_lines(spark, data_dir("sf0.01")), "em")


def _check_topic_laws(weights, vocabulary, k=topics.TOPICS):
    rows = weights.collect()
    vocab = {r.term_index: r.term for r in vocabulary.collect()}
    assert {r.topic for r in rows} == set(range(k))
    sums = {}
    for r in rows:
        assert r.weight >= 0
        assert vocab[r.term_index] == r.term
        sums[r.topic] = sums.get(r.topic, 0.0) + r.weight
    for s in sums.values():
        assert abs(s - 1.0) < 1e-6
    assert len(rows) == k * len(vocab)


def test_lda_em_laws(fitted_em):
    weights = topics.topic_term_weights(fitted_em.model, fitted_em.vocabulary)
    _check_topic_laws(weights, fitted_em.vocabulary)
    ll = topics.avg_log_likelihood(fitted_em.model, fitted_em.documents)
    assert math.isfinite(ll) and ll < 0


def test_lda_online_laws(spark):
    fitted = corpus_jobs.fit(corpus_jobs.corpus_lines(spark, data_dir("sf0.01")), "ONLINE")
    _check_topic_laws(topics.topic_term_weights(fitted.model, fitted.vocabulary), fitted.vocabulary)


def test_unknown_algorithm_is_an_error(spark):
    lines = _lines(spark, ["spark data"])
    with pytest.raises(ValueError):
        corpus_jobs.fit(lines, "gibbs")
    assert topics.online_batch_fraction(1) == 1.0


def test_topic_terms_ordered(fitted_em):
    weights = topics.topic_term_weights(fitted_em.model, fitted_em.vocabulary)
    terms = topics.topic_terms(weights, 1000).collect()
    by_topic = {}
    for r in terms:
        by_topic.setdefault(r.topic, []).append((r.position, r.weight, r.term))
    vocab_size = fitted_em.vocabulary.count()
    for items in by_topic.values():
        items.sort()
        assert [p for p, _, _ in items] == list(range(1, min(1000, vocab_size) + 1))
        ws = [w for _, w, _ in items]
        assert all(a >= b for a, b in zip(ws, ws[1:]))
        assert len({t for _, _, t in items}) == len(items)
    distinct = topics.topic_term_set(topics.topic_terms(weights, 1000)).count()
    assert min(1000, vocab_size) <= distinct <= min(9000, vocab_size)


def test_document_topics_laws(fitted_em):
    mixtures = topics.document_topics(fitted_em.model, fitted_em.vectors)
    per_doc = mixtures.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("s"), F.min("weight").alias("lo")
    ).collect()
    assert len(per_doc) == fitted_em.documents
    for r in per_doc:
        assert r.n == topics.TOPICS and abs(r.s - 1.0) < 1e-6 and r.lo >= 0


def test_em_model_is_saved_and_not_trained_again(spark, scratch_dir, monkeypatch):
    from pyspark.ml.clustering import DistributedLDAModel

    target = f"{scratch_dir}/model"
    folder = data_dir("sf0.001")
    weights = corpus_jobs.lda_em_job(spark, folder, model_dir=target)
    assert weights.count() > 0
    loaded = DistributedLDAModel.load(target)
    assert loaded.getK() == topics.TOPICS

    def no_training(*args, **kwargs):
        raise AssertionError("trained again")

    monkeypatch.setattr(topics, "fit_topics", no_training)
    terms = {(r.topic, r.term): r.weight for r in corpus_jobs.topic_terms_job(spark, folder, target).collect()}
    first = {(r.topic, r.term): r.weight for r in topics.topic_terms(weights).collect()}
    assert terms.keys() == first.keys() and all(abs(terms[k] - first[k]) < 1e-9 for k in terms)
    assert corpus_jobs.topic_term_set_job(spark, folder, target).count() == len({term for _, term in terms})
    assert corpus_jobs.lda_avg_log_likelihood_job(spark, folder, target).first()[0] < 0
    documents = corpus_jobs.corpus_lines(spark, folder).count()
    assert corpus_jobs.document_topics_job(spark, folder, target).count() == topics.TOPICS * documents


def test_topic_counts_are_compared_on_unseen_documents(spark, scratch_dir):
    lines = corpus_jobs.corpus_lines(spark, data_dir("sf0.001"))
    settings = topic_selection.Settings(topic_counts=(7, 2, 4), iterations=5, partitions=4)
    held_out = F.col("line_no") % 5 == 0

    def run(name):
        found = topic_selection.select_topic_count(lines, held_out, f"{scratch_dir}/{name}", settings)
        return sorted(found.collect())

    found = run("first")
    assert [x.topics for x in found] == [2, 4, 7]
    assert len({x[1:4] for x in found}) == 1
    assert all(math.isfinite(x.log_perplexity) and x.log_perplexity > 0 for x in found)
    assert [x.best for x in found] == [x.log_perplexity == min(y.log_perplexity for y in found) for x in found]
    assert [x.best for x in run("second")] == [x.best for x in found]

    kept = corpus_jobs.prepare(lines).tokens
    terms = {x.term for x in kept.where(~held_out).select(F.explode("tokens").alias("term")).distinct().collect()}
    unseen = [t for x in kept.where(held_out).collect() for t in x.tokens if t in terms]
    assert found[0].heldout_tokens == len(unseen) and found[0].vocabulary_size == len(terms) < corpus.VOCAB_SIZE
    stored = corpus_jobs.load(lines, f"{scratch_dir}/first")
    assert stored.model.getK() == next(x.topics for x in found if x.best)
    assert stored.vocabulary.count() == len(terms)


@pytest.mark.parametrize("algorithm", ["em", "online"])
def test_held_out_bound_is_sparks_without_the_topics_part(spark, monkeypatch, algorithm):
    lines = _lines(spark, ["red apple pie", "green apple tree apple", "", "tall tree", "red paint green paint"] * 5)
    fitted = corpus_jobs.fit(lines, algorithm, partitions=2)
    local = fitted.model.toLocal() if algorithm == "em" else fitted.model
    expected = local.logLikelihood(fitted.vectors) - local.logLikelihood(fitted.vectors.limit(0))

    def whole_vocabulary(*args):
        raise AssertionError("the whole vocabulary is gone through for each document")

    monkeypatch.setattr(type(local), "logLikelihood", whole_vocabulary)
    assert topics.held_out_log_likelihood(fitted.model, fitted.vectors) == pytest.approx(expected, rel=1e-4)
    assert topics.held_out_log_likelihood(fitted.model, fitted.vectors.limit(0)) == 0


def test_no_choice_without_held_out_tokens(spark, scratch_dir):
    found = topic_selection.select_topic_count(_lines(spark, ["spark data", "more data"]), F.lit(False), f"{scratch_dir}/m").collect()
    assert [(x.heldout_tokens, x.log_perplexity, x.best) for x in found] == [(0, None, False)] * 3
