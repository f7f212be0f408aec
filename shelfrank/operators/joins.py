"""Joins of the report: semi joins to the selected products, row-key
containment matches and keyed enrichment.

The selected products are a top-k ranking, so their number is bounded by
``top_k x categories x platforms`` whatever the size of the crawl. Joins
against them broadcast that side only when the bound is below
``BROADCAST_ROW_LIMIT``; above it they are left to a shuffle join.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.config import CATEGORIES

# Largest number of rows a bounded side may have for a broadcast hint.
BROADCAST_ROW_LIMIT = 200_000

# Largest number of selected IDs matched by an in-expression lookup table;
# beyond it, containment uses an explode and a hash join instead.
LOOKUP_ID_LIMIT = 20_000


def maybe_broadcast(df: DataFrame, row_bound: int | None) -> DataFrame:
    """Broadcast ``df`` when its proven row bound is small enough."""
    if row_bound is not None and row_bound <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df)
    return df


def semi_join(
    facts: DataFrame, keys: DataFrame, on: list[str], keys_bound: int | None = None
) -> DataFrame:
    """Rows of ``facts`` whose key occurs in ``keys``; each fact row once.

    Null keys never match ('' matches ''), because equality with null is
    never true.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on])
    distinct_keys = keys.select(*on).where(not_null).distinct()
    joined = facts.join(maybe_broadcast(distinct_keys, keys_bound), on=on, how="left_semi")
    return joined.select(*facts.columns)


def related_hot_sellers(hot: DataFrame, selected: DataFrame, selected_bound: int | None = None) -> DataFrame:
    """Hot sellers whose group key belongs to a selected product, each once."""
    return semi_join(hot, selected, ["platformID", "productHotSellID"], selected_bound)


def hot_sellers_per_product(hot: DataFrame, selected: DataFrame, selected_bound: int | None = None) -> DataFrame:
    """Each hot seller once for every selected row sharing its group key."""
    sel = selected.where(F.col("productHotSellID").isNotNull()).select(
        "platformID",
        "productHotSellID",
        F.col("rowkey").alias("selected_rowkey"),
        F.col("productID").alias("selected_productID"),
    )
    return hot.join(maybe_broadcast(sel, selected_bound), on=["platformID", "productHotSellID"], how="inner")


def selected_product_facts(facts: DataFrame, selected: DataFrame, selected_bound: int | None = None) -> DataFrame:
    """Fact rows (comments, history) of the selected product IDs, each once."""
    return semi_join(facts, selected, ["platformID", "productID"], selected_bound)


# More than any rank, a 32-bit number: position * RANK_SPAN + rank orders by the pair.
RANK_SPAN = 1 << 32


def ordered_selected_ids(ranked: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Selected IDs in report order: category position, then rank.

    Returns (platformID, productID, ordinal), one row per distinct ID and
    platform with its first position; null and '' IDs are skipped.
    """
    position = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col("standardCategory"))
    return (
        ranked.where(F.col("productID").isNotNull() & (F.col("productID") != ""))
        .select("platformID", "productID", (position * F.lit(RANK_SPAN) + F.col("rank")).alias("ordinal"))
        .groupBy("platformID", "productID")
        .agg(F.min("ordinal").alias("ordinal"))
    )


def _window_starts(length: Column, width: int) -> Column:
    """Start positions 1..length-width+1, or none when the text is too short."""
    return F.when(length >= width, F.sequence(F.lit(1), length - F.lit(width - 1))).otherwise(
        F.array().cast("array<int>")
    )


def _cut(key: Column, width: int):
    """Function of a start position giving the key's substring of ``width``."""
    return lambda i: F.substring(key, i, width)


def sql_text_literal(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _lookup_matches(ids: list[tuple[int, str, int]]) -> tuple[Column, Column]:
    """(hits, ordinal) for the selected IDs contained in each row key.

    ``hits`` reads a ``_subs`` column holding the key's substrings of every
    ID length (see ``_substrings``). Each substring is tested against the
    row's platform's ID set, written as a SQL ``IN`` list that Spark
    evaluates as a hash-set probe: a row costs time linear in its key
    length, not in the number of IDs. ``ordinal`` maps a hit to its report
    position. Each set and table enters the plan as one literal, so even
    thousands of IDs cost one call to build.
    """
    by_platform: dict[int, dict[str, int]] = {}
    for pid, product_id, ordinal in ids:
        table = by_platform.setdefault(pid, {})
        table[product_id] = min(ordinal, table.get(product_id, ordinal))
    cases = []
    ordinal = None
    for pid, table in sorted(by_platform.items()):
        member_list = ", ".join(sql_text_literal(k) for k in sorted(table))
        cases.append(f"WHEN platformID = {int(pid)} THEN filter(_subs, c -> c IN ({member_list}))")
        cond = F.col("platformID") == F.lit(pid)
        m = F.from_json(F.lit(json.dumps(table)), "map<string,bigint>")
        ordinal = F.when(cond, m) if ordinal is None else ordinal.when(cond, m)
    hits = F.expr("CASE " + " ".join(cases) + " ELSE array() END")
    return hits, ordinal


def _substrings(key: Column, widths: list[int]) -> Column:
    length = F.length(key)
    parts = [F.transform(_window_starts(length, w), _cut(key, w)) for w in widths]
    return F.array_distinct(F.concat(*parts))


def with_first_match(
    facts: DataFrame, ids: list[tuple[int, str, int]], out: str, key_col: str = "rowkey"
) -> DataFrame:
    """``facts`` plus ``out``: the first selected ID its row key contains, or null.

    ``ids`` are (platformID, productID, ordinal) rows already on the driver
    (a bounded selection). Same probing as ``rowkey_matches``, but every row
    is kept, for one-pass jobs that also need the unmatched rows. The hits
    are computed once, in their own projection, and then read.
    """
    clean = [(p, i, o) for p, i, o in ids if i]
    if not clean:
        return facts.withColumn(out, F.lit(None).cast("string"))
    widths = sorted({len(i) for _, i, _ in clean})
    hits, ordinal = _lookup_matches(clean)
    with_hits = facts.withColumn("_subs", _substrings(F.col(key_col), widths)).withColumn("_hits", hits).drop("_subs")
    ranked = F.array_min(F.transform("_hits", lambda h: F.struct(ordinal[h].alias("o"), h.alias("h"))))["h"]
    first = F.when(F.size("_hits") == 1, F.col("_hits")[0]).when(F.size("_hits") > 1, ranked)
    return with_hits.withColumn(out, first).drop("_hits")


def id_membership(ids: list[tuple[int, str]], id_col: str = "productID") -> Column:
    """True where (platformID, ``id_col``) is one of ``ids``, as one hash-set test per platform."""
    by_platform: dict[int, set[str]] = {}
    for pid, product_id in ids:
        if product_id is not None:
            by_platform.setdefault(pid, set()).add(product_id)
    if not by_platform:
        return F.lit(False)
    cases = " ".join(
        f"WHEN platformID = {int(pid)} THEN `{id_col}` IN ({', '.join(sql_text_literal(i) for i in sorted(members))})"
        for pid, members in sorted(by_platform.items())
    )
    return F.expr(f"coalesce(CASE {cases} ELSE false END, false)")


def rowkey_matches(
    facts: DataFrame,
    ids: DataFrame,
    first_only: bool,
    ids_bound: int | None = None,
    key_col: str = "rowkey",
) -> DataFrame:
    """Pair fact rows with the selected IDs contained in their row key.

    ``ids`` is (platformID, productID, ordinal). With ``first_only`` each fact
    row keeps the ID of smallest ordinal and rows matching none are dropped;
    otherwise a row gives one output row per distinct contained ID. Repeated
    fact rows stay repeated. Adds ``productID`` to the fact columns (any
    existing ``productID`` column is replaced).
    """
    base = facts.drop("productID") if "productID" in facts.columns else facts
    clean_ids = ids.where(F.col("productID").isNotNull() & (F.col("productID") != ""))
    if ids_bound is not None and ids_bound <= LOOKUP_ID_LIMIT:
        rows = [(r.platformID, r.productID, r.ordinal) for r in clean_ids.collect()]
        if not rows:
            return base.withColumn("productID", F.lit(None).cast("string")).limit(0)
        widths = sorted({len(i) for _, i, _ in rows})
        hits, ordinal = _lookup_matches(rows)
        # One projection computes the hits; explode then drops rows without
        # any, so the lookup runs once per row (a filter on the hits would be
        # pushed below the projection and evaluate them twice).
        found = (
            base.withColumn("_subs", _substrings(F.col(key_col), widths))
            .withColumn("_hits", hits)
            .drop("_subs")
        )
        if first_only:
            ranked = F.array_min(F.transform("_hits", lambda h: F.struct(ordinal[h].alias("o"), h.alias("h"))))["h"]
            first = F.when(F.size("_hits") == 1, F.col("_hits")[0]).otherwise(ranked)
            pick = F.when(F.size("_hits") > 0, F.array(first)).otherwise(F.array().cast("array<string>"))
            return found.withColumn("productID", F.explode(pick)).drop("_hits")
        return found.withColumn("productID", F.explode("_hits")).drop("_hits")
    return _rowkey_matches_by_join(base, clean_ids, first_only, key_col)


def _rowkey_matches_by_join(base: DataFrame, ids: DataFrame, first_only: bool, key_col: str) -> DataFrame:
    """Containment by exploding row-key substrings and an equi-join to the IDs.

    Used when the selected IDs are too many for a lookup literal. Only the
    distinct ID lengths (a handful of small numbers) reach the driver. Fact
    columns travel with each probe, so the facts are read once; for the
    first match only the rows with a hit are shuffled, by row number.
    """
    widths = sorted(r[0] for r in ids.select(F.length("productID").alias("w")).distinct().collect())
    if not widths:
        return base.withColumn("productID", F.lit(None).cast("string")).limit(0)
    cols = base.columns
    probes = base.select(*cols, F.explode(_substrings(F.col(key_col), widths)).alias("productID"))
    if not first_only:
        return probes.join(ids.select("platformID", "productID").distinct(), on=["platformID", "productID"]).select(
            *cols, "productID"
        )
    numbered = base.withColumn("_row", F.monotonically_increasing_id())
    probes = numbered.select("_row", *cols, F.explode(_substrings(F.col(key_col), widths)).alias("productID"))
    hits = probes.join(ids, on=["platformID", "productID"], how="inner")
    best = hits.groupBy("_row").agg(F.min(F.struct("ordinal", "productID", *cols)).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols], F.col("_best.productID").alias("productID"))


def overwrite_by_key(rows: DataFrame, updates: DataFrame, keys: list[str], column: str, value: str) -> DataFrame:
    """Left enrichment: ``value`` of a matching update replaces ``column``.

    Rows without a matching update keep their value; no row is added or
    removed. ``updates`` must hold at most one row per key.
    """
    upd = updates.select(*keys, F.col(value).alias("_new"))
    return (
        rows.join(upd, on=keys, how="left")
        .withColumn(column, F.coalesce(F.col("_new"), F.col(column)))
        .drop("_new")
    )


def fill_missing_by_key(rows: DataFrame, updates: DataFrame, keys: list[str], column: str, value: str) -> DataFrame:
    """Left enrichment only where ``column`` is null or ''; set values stay."""
    upd = updates.select(*keys, F.col(value).alias("_new"))
    current = F.col(column)
    empty = current.isNull() | (current == "")
    return (
        rows.join(upd, on=keys, how="left")
        .withColumn(column, F.when(empty & F.col("_new").isNotNull(), F.col("_new")).otherwise(current))
        .drop("_new")
    )
