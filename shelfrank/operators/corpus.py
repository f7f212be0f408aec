"""Preparing review text for topic models.

Documents are lines of text. Cleaning and tokenising are per-row column
expressions; stop words go through Spark ML's ``StopWordsRemover``; the
vocabulary is a word count with map-side combining, so even the most common
words cost one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.joins import maybe_broadcast

DOC_KEY = ("file_name", "line_no")

# What the cleaning pass deletes, in one left-to-right pass: list numbering
# ("3. "), space-delimited numbers (" 12 ", " 2.5 ") and space-delimited
# alphanumeric tokens of one or two characters (" a ", " x2 "). The spaces
# go with the match, so neighbouring words are glued together.
CLEANING_PATTERN = r"(\d+\.[ ])|([ ]((\d+\.)?)\d+[ ])|([ ][a-zA-Z0-9]{1,2}[ ])"

# White space that separates tokens: space, tab, LF, VT, FF and CR.
TOKEN_SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"

# Punctuation-like tokens removed along with the English stop words.
EXTRA_STOP_TOKENS: tuple[str, ...] = (
    "<", "'s", "—", "c", "–", "/", "=", "+", ">", "-", ",", ".", ":", ";", "?", "(", ")", "[", "]",
    "!", "@", "#", "%", "$", "*", "~",
)

VOCAB_SIZE = 10_000


def number_documents(lines: DataFrame) -> DataFrame:
    """Give every line a unique 64-bit ``doc_id``.

    The IDs are unique but not consecutive and depend on partitioning, so
    callers persist the numbered corpus (``checkpoint`` or a written table)
    before any later step relies on them.
    """
    return lines.select("file_name", "line_no", F.monotonically_increasing_id().alias("doc_id"), "text")


def clean_corpus(docs: DataFrame, pattern: str = CLEANING_PATTERN, replacement: str = "") -> DataFrame:
    """Delete list numbering, bare numbers and one- or two-character tokens."""
    return docs.select(*DOC_KEY, F.regexp_replace("text", pattern, replacement).alias("clean_text"))


def tokenize_corpus(cleaned: DataFrame) -> DataFrame:
    """Lower-case and split on runs of white space; empty tokens dropped.

    Lower case is Unicode's full mapping: a capital I with a dot keeps it as
    a character of its own, and a sigma at the end of a word is a final one.
    """
    pieces = F.split(F.lower("clean_text"), TOKEN_SEPARATORS)
    return cleaned.select(*DOC_KEY, F.filter(pieces, lambda t: t != F.lit("")).alias("tokens"))


def stop_words(extra: tuple[str, ...] = EXTRA_STOP_TOKENS) -> list[str]:
    """Spark's English stop words plus ``extra`` tokens."""
    return StopWordsRemover.loadDefaultStopWords("english") + list(extra)


def remove_stop_words(tokens: DataFrame, extra: tuple[str, ...] = EXTRA_STOP_TOKENS) -> DataFrame:
    """Drop every occurrence of a stop word, ignoring case; other repeats stay."""
    remover = StopWordsRemover(
        inputCol="tokens", outputCol="_kept", stopWords=stop_words(extra), caseSensitive=False, locale="en_US"
    )
    return remover.transform(tokens).select(*DOC_KEY, F.col("_kept").alias("tokens"))


def corpus_vocabulary(tokens: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """The ``vocab_size`` most frequent terms, numbered by frequency.

    Ties are broken by term (code point order). The ranking after the limit
    sees at most ``vocab_size`` rows.
    """
    counts = tokens.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))
    top = counts.orderBy(F.col("frequency").desc(), F.col("term").asc()).limit(vocab_size)
    order = Window.orderBy(F.col("frequency").desc(), F.col("term").asc())
    return top.select((F.row_number().over(order) - 1).cast("int").alias("term_index"), "term", "frequency")


def term_count_rows(tokens: DataFrame, vocabulary: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Vocabulary-term counts per document, one row per (document, term).

    The vocabulary is broadcast if its greatest size, ``vocab_size``, allows. The
    counts are combined map-side, so the shuffle carries one row per output
    row; documents are never gathered whole.
    """
    vocab = maybe_broadcast(vocabulary.select("term", "term_index"), vocab_size)
    terms = tokens.select(*DOC_KEY, F.explode("tokens").alias("term"))
    return (
        terms.join(vocab, on="term", how="inner")
        .groupBy(*DOC_KEY, "term_index")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def count_vector_model(vocabulary: DataFrame) -> CountVectorizerModel:
    """A ``CountVectorizerModel`` over the vocabulary in term-index order.

    The vocabulary is model data bounded by its configured size, which is why
    collecting it to the driver is safe.
    """
    terms = [r.term for r in vocabulary.orderBy("term_index").select("term").collect()]
    return CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")


def count_vectors(tokens: DataFrame, model: CountVectorizerModel) -> DataFrame:
    """Sparse term-count vectors per document, computed row by row."""
    return model.transform(tokens).select(*DOC_KEY, "features")


def corpus_summary(documents: DataFrame, vocabulary: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Documents, vocabulary size, distinct-term total and true token total.

    ``tokens`` is the sum over documents of distinct vocabulary terms
    present (the usual "tokens" figure of such reports); ``token_total`` is the sum
    of all vocabulary-term counts.
    """
    vocab_size = vocabulary.agg(F.count(F.lit(1)).cast("int")).scalar()
    total = F.coalesce(F.sum("count"), F.lit(0)).cast("bigint")
    figures = term_counts.agg(F.struct(F.count(F.lit(1)).alias("tokens"), total.alias("token_total"))).scalar()
    return documents.agg(F.count(F.lit(1)).alias("documents")).select(
        "documents", vocab_size.alias("vocab_size"), figures.alias("figures")
    ).select("documents", "vocab_size", "figures.tokens", "figures.token_total")
