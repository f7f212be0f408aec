"""Removing lines that follow a recurring template.

Lines go down a tree of fixed depth: by their number of tokens, then by their
leading tokens, where a token with a digit counts as variable. In a leaf that
many documents reach, a line's most common tokens at their places are constant
and the others variable, which gives the line its template. Tokens are
compared with those of their own line, so a template stays the same however
many documents have it. Lines whose template occurs in enough documents are
dropped, and so are lines of any length that recur in enough documents with
the same words, whatever their numbers, or without words and with the same
numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import read_documents, stored
from shelfrank.session import stable

# Documents that make a template recurring.
DOCUMENTS = 10
# Leading tokens that the tree looks at.
DEPTH = 3
# Share of constant tokens that a template with variable words needs beyond the leading ones.
CONSTANT = 0.6

VARIABLE = "<*>"
# A line with <*> in place of each token with a digit.
MASKED = rf"if(line rlike '[0-9]', regexp_replace(line, '(?<![^ ])[^ 0-9]*+[0-9][^ ]*', '{VARIABLE}'), line)"
# What makes two lines the same: the masked line, or the line itself if nothing else is left of it.
KEPT = f"if(translate(replace(masked, '{VARIABLE}'), ' \\t\\r', '') = '', line, masked)"


def _lines(docs: DataFrame, depth: int) -> DataFrame:
    """Every line that isn't blank, masked, with its leaf and a key of what it keeps."""
    return (
        docs.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(r"line rlike '\\S'")
        .select("doc_id", "text_key", "line_no", "line", F.expr(MASKED).alias("masked"))
        .select(
            "doc_id", "text_key", "line_no", "masked", F.xxhash64(F.expr(KEPT)).alias("line_key"),
            F.xxhash64(F.expr("length(masked) - length(replace(masked, ' ')) + 1"), F.xxhash64(F.substring_index("masked", " ", depth))).alias("leaf"),
        )
    )


def recurring_lines(lines: DataFrame, found: DataFrame, documents: int, depth: int, constant: float) -> DataFrame:
    """The line_key of all lines that recur or have a recurring template.

    ``lines`` as from ``_lines``; ``found`` is the same without ``masked``.
    """
    placed = found.select("leaf", "line_key", "doc_id").distinct()
    leaves = stored(placed.groupBy("leaf").agg(F.countDistinct("doc_id").alias("n")).where(F.col("n") >= documents).select("leaf"))
    kinds = stable(lines.join(leaves, "leaf", "left_semi").groupBy("leaf", "line_key", "masked").agg(F.count("*").alias("n")))
    tokens = kinds.select("leaf", "line_key", "n", F.posexplode(F.split("masked", " ")).alias("place", "token")).where("token <> ''")
    frequent = (
        tokens.where(F.col("token") != VARIABLE)
        .groupBy("leaf", "place", "token").agg(F.sum("n").alias("n")).where(F.col("n") >= documents)
        .withColumnRenamed("n", "common")
    )
    # The constant tokens are as common as the rarest of those that make up the least share.
    # All lines of a leaf have the same leading tokens, which therefore say nothing.
    later = F.filter("tokens", lambda x: x["place"] >= depth)
    needed = F.greatest(F.lit(1), F.ceil(F.round(constant * F.size(later), 6))).cast("int")
    least = F.get(F.sort_array(F.transform(later, lambda x: x["common"]), asc=False), needed - 1)
    fixed = F.filter(F.array_sort("tokens"), lambda x: x["common"] >= F.col("least"))
    templates = (
        tokens.drop("n").join(frequent, ["leaf", "place", "token"], "left")
        .groupBy("leaf", "line_key").agg(F.collect_list(F.struct("place", "token", "common")).alias("tokens"))
        .withColumn("least", least).where("least is not null")
        .withColumn("template", F.xxhash64(F.transform(fixed, lambda x: F.struct(x["place"], x["token"]))))
    )
    templates = stable(templates.select("leaf", "line_key", "template"))
    recurring = (
        placed.join(templates, ["leaf", "line_key"])
        .groupBy("leaf", "template").agg(F.countDistinct("doc_id").alias("n")).where(F.col("n") >= documents)
    )
    same = placed.groupBy("line_key").agg(F.countDistinct("doc_id").alias("n")).where(F.col("n") >= documents)
    return stored(templates.join(recurring, ["leaf", "template"]).select("line_key").union(same.select("line_key")).distinct())


def drop_template_lines(
    docs: DataFrame, documents: int = DOCUMENTS, depth: int = DEPTH, constant: float = CONSTANT
) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every document, without its template lines.

    The other lines stay as they are, in order. Lines end at line feeds, and
    spaces separate their tokens. A
    null text becomes an empty one. Rows with the same doc_id count as one
    document where documents are counted, and each comes back.

    ``documents`` is the number of documents that make a line or template
    recurring. In a larger corpus more ordinary sentences reach it by chance,
    so raise it with the corpus: to what a site's own boilerplate surpasses.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    lines = _lines(docs, depth)
    found = stable(lines.drop("masked"))
    dropped = found.join(recurring_lines(lines, found, documents, depth, constant), "line_key", "left_semi")
    marked = dropped.groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("numbers"))
    marked = marked.withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    # The kept lines are those between one dropped line and the next.
    kept = F.expr(
        """flatten(zip_with(array_insert(array_sort(numbers), 1, -1), array_append(array_sort(numbers), size(lines)),
            (a, b) -> slice(lines, a + 2, b - a - 1)))"""
    )
    return (
        docs.join(marked, docs["doc_id"].eqNullSafe(marked["id"]) & (docs["text_key"] == marked["key"]), "left")
        .withColumn("lines", F.split("text", "\n"))
        .select(
            "doc_id",
            F.when(F.col("numbers").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("numbers"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def template_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` without lines of a recurring template."""
    return drop_template_lines(read_documents(spark, folder))
