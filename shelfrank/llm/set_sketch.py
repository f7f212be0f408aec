"""Document fingerprints that tell which paragraphs changed.

A text's paragraphs end at line feeds; a long line is cut after some of its
sentences, which the text itself decides. Paragraphs are hashed, and each hash
is entered in three cells of an invertible Bloom lookup table: a cell holds
the number of its entries and the XOR of their hashes and check sums. Tables
of two versions are subtracted cell by cell, and what both have cancels out.
Peeling then recovers the rest: a cell with one entry gives its hash, which is
taken out of its other cells. If that gets stuck, larger tables are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.storage import partitions, read_documents

CELLS = 24
# Entries that a table of ``CELLS`` cells is given when tables grow.
LOAD = 8


# Characters from which on a line is cut, after sentences that end in a letter up to m.
LONG_LINE = 60
CUT = r"(?<=[a-m][.!?]) "


def paragraph_hashes(text: str) -> str:
    """SQL for the distinct hashes of a text's paragraphs."""
    lines = f"split({text}, '\\n')"
    parts = f"flatten(transform({lines}, x -> if(char_length(x) < {LONG_LINE}, array(x), split(x, '{CUT}'))))"
    return f"array_distinct(transform(filter({parts}, x -> x <> ''), x -> xxhash64(x)))"


def _in_cell(key: str, cell: str) -> str:
    """Whether a hash is entered in a cell: one of eight in each third of the table."""
    return f"((shiftright({key}, 32 + 3 * cast({cell} div 8 as int)) & 7) = {cell} % 8)"


def table(hashes: str) -> str:
    """SQL for the table of some hashes."""
    return f"""transform(sequence(0, {CELLS - 1}), c -> aggregate(filter({hashes}, h -> {_in_cell('h', 'c')}),
        named_struct('n', 0, 'keys', 0L, 'sums', 0L),
        (s, h) -> named_struct('n', s.n + 1, 'keys', s.keys ^ h, 'sums', s.sums ^ xxhash64(h))))"""


NOTHING = "named_struct('left', cast(array() as array<bigint>), 'right', cast(array() as array<bigint>))"


def peeled(left: str, right: str) -> str:
    """SQL for the hashes that only one of two tables has, as (left, right); null if peeling gets stuck."""
    less = lambda x, y: f"named_struct('n', {x}.n - {y}.n, 'keys', {x}.keys ^ {y}.keys, 'sums', {x}.sums ^ {y}.sums)"
    return f"""aggregate(sequence(1, {CELLS + 1}),
        named_struct('cells', zip_with({left}, {right}, (x, y) -> {less('x', 'y')}), 'found', {NOTHING}, 'open', true),
        (s, i) -> if(not s.open, s, transform(
            array(get(filter(s.cells, x -> abs(x.n) = 1 and xxhash64(x.keys) = x.sums), 0)),
            p -> if(p is null, named_struct('cells', s.cells, 'found', s.found, 'open', false),
                named_struct('cells', transform(s.cells, (x, c) -> if({_in_cell('p.keys', 'c')}, {less('x', 'p')}, x)),
                    'found', named_struct('left', if(p.n > 0, array_append(s.found.left, p.keys), s.found.left),
                        'right', if(p.n < 0, array_append(s.found.right, p.keys), s.found.right)), 'open', true)))[0]),
        s -> if(exists(s.cells, x -> x.n <> 0 or x.keys <> 0 or x.sums <> 0), null, s.found))"""


def difference(left: str, right: str, left_table: str, right_table: str) -> str:
    """SQL for the hashes that only one of two texts has, as (left, right).

    Their fixed-size tables come first, then tables with room for all hashes,
    twice and four times as many. Hashes are compared as sets if all get
    stuck.
    """
    added = lambda total, part: f"""if({total} is null, null, transform(array({part}), z -> if(z is null, null,
        named_struct('left', concat({total}.left, z.left), 'right', concat({total}.right, z.right))))[0])"""

    def larger(factor: int) -> str:
        # Hashes are dealt out twice, so that a long text isn't searched once for each table.
        side = f"greatest(2, cast(ceil(sqrt({factor} * (size({left}) + size({right})) / {LOAD})) as int))"
        dealt = lambda x, y, share: f"array(named_struct('l', filter({x}, h -> {share}), 'r', filter({y}, h -> {share})))"
        one = f"if(size(y.l) + size(y.r) = 0, {NOTHING}, {peeled(table('y.l'), table('y.r'))})"
        cell = f"transform({dealt('x.l', 'x.r', 'pmod(h div side, side) = j')}, y -> {one})[0]"
        row = f"aggregate(sequence(0, side - 1), {NOTHING}, (n, j) -> {added('n', cell)})"
        all_rows = f"transform({dealt(left, right, 'pmod(h, side) = i')}, x -> {row})[0]"
        return f"transform(array({side}), side -> aggregate(sequence(0, side - 1), {NOTHING}, (m, i) -> {added('m', all_rows)}))[0]"

    exact = f"named_struct('left', array_except({left}, {right}), 'right', array_except({right}, {left}))"
    return f"coalesce({peeled(left_table, right_table)}, {larger(1)}, {larger(2)}, {larger(4)}, {exact})"


def likeness(left: str, right: str, left_table: str, right_table: str) -> Column:
    """Jaccard similarity of two texts' paragraphs, by what their tables differ in; 1 for two empty ones."""
    both, apart = F.expr(f"size({left}) + size({right})"), F.expr(difference(left, right, left_table, right_table))
    alone = lambda x: F.size(x["left"]) + F.size(x["right"])
    return F.when(both == 0, 1.0).otherwise(F.transform(F.array(apart), lambda x: (both - alone(x)) / (both + alone(x)))[0])


def written(cells: str) -> Column:
    """A table as text: each cell's number of entries, hashes and check sums."""
    return F.expr(f"array_join(transform({cells}, x -> concat_ws(':', x.n, lower(hex(x.keys)), lower(hex(x.sums)))), ' ')")


def changed_paragraphs(versions: DataFrame) -> DataFrame:
    """``versions`` with the hashes of the paragraphs that only ``old_text`` or only ``new_text`` has.

    They are recovered from the texts' tables, as ``removed`` and ``added``.
    A null text counts as an empty one.
    """
    sides = ("old_text", "new_text")
    hashed = versions.select("*", *(F.expr(paragraph_hashes(f"coalesce({x}, '')")).alias(f"_{x}") for x in sides))
    tables = hashed.select("*", *(F.expr(table(f"_{x}")).alias(f"_{x}_table") for x in sides))
    found = tables.withColumn("_found", F.expr(difference("_old_text", "_new_text", "_old_text_table", "_new_text_table")))
    return found.select(*versions.columns, F.col("_found.left").alias("removed"), F.col("_found.right").alias("added"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, text_key) with next_text, by descending doc_id.

    The last document is followed by the first. Rows with the same doc_id
    come by text_key, and those without one last. Rows are dealt into ranges
    of doc_ids, and only each range's first text crosses over.
    """
    count = partitions(docs.sparkSession)
    shares = [k / count for k in range(1, count)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares or [0.5], 10_000)).first()[0] or []
    bounds = F.array(*(F.lit(x).cast("long") for x in sorted(set(bounds))))
    ranged = docs.withColumn("range", F.size(F.filter(bounds, lambda x: x <= F.col("doc_id"))))
    order = F.struct("doc_id", F.bitwise_not("text_key"))
    heads = ranged.groupBy("range").agg(F.max_by("text", order).alias("head"))
    ranges = Window.orderBy(F.desc("range"))
    whole = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("range", F.coalesce(F.lead("head").over(ranges), F.first("head").over(whole)).alias("head"))
    following = F.lead("text").over(Window.partitionBy("range").orderBy(F.desc("doc_id"), "text_key"))
    return ranged.withColumn("next_text", following).join(heads, "range").select(
        *docs.columns, F.coalesce("next_text", "head").alias("next_text")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edited text has its last half replaced by as much of the start of the
    next document. A null text counts as an empty one, whose table is empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    half = "cast(char_length(text) div 2 as int)"
    edited = F.expr(f"concat(left(text, char_length(text) - {half}), left(next_text, {half}))")
    return (
        with_next_text(docs)
        .withColumn("edited", edited)
        .select(
            "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
            *(F.expr(paragraph_hashes(x)).alias(f"{x}_hashes") for x in ("text", "edited", "next_text")),
        )
        .select("*", *(F.expr(table(f"{x}_hashes")).alias(f"{x}_table") for x in ("text", "edited", "next_text")))
        .select(
            "doc_id", "n_chars", "edited_sha256",
            written("text_table").alias("fingerprint"), written("edited_table").alias("edited_fingerprint"),
            likeness("text_hashes", "edited_hashes", "text_table", "edited_table").alias("near_edited"),
            likeness("text_hashes", "next_text_hashes", "text_table", "next_text_table").alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every row of ``documents`` and of its edited text."""
    return edited_fingerprints(read_documents(spark, folder))
