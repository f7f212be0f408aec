"""Jaccard similarity join of documents on word shingles.

The documents and their shingles form a sparse incidence matrix. Its columns
are dealt out in blocks, and each block keeps only the columns that several
documents share: the others add nothing to any product. Two sets with a
Jaccard similarity of s overlap in at least s times the size of either, which
drops every document with fewer shared shingles, and leaves the rarest
``size - s * size + 1`` shingles of the others as the only columns in which a
pair must meet. The overlaps of the pairs that meet are counted in full.

Documents with the same shingle set are one node of the join. The members of a
column are compared with one pivot first, which joins most groups of copies at
the cost of one comparison a member. Members that meet in a column and are
still in different components are then multiplied block by block, inside
tasks that return only the links needed to connect what is similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import partitions, read_documents, texts_as_bytes
from shelfrank.llm.words import WordHashes, shingle_set
from shelfrank.operators.graph import connected_components
from shelfrank.session import stable

WIDTH = 5
PERCENT = 80

# Shingle hashes kept in memory before they are dealt out.
CHUNK = 1_000_000
# Bytes of a shingle hash that travel.
HASH_BYTES = 6
# Nodes in a block of the product, and columns multiplied at a time.
BLOCK = 512
RUN = 4096


def _node(shingles: np.ndarray) -> int:
    """Identity of a shingle set, as a signed 64-bit number."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)))


def _least_overlap(size, percent: int):
    """Smallest overlap with which a set of this size can reach the similarity."""
    return -(-size * percent // 100)


def shingle_nodes(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, text_key, n_shingles, node) of every document.

    ``node`` identifies the shingle set (null for an empty one) and
    ``text_key`` the text, which tells rows with the same doc_id apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, nodes = [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), hashes, width)
                sizes.append(len(shingles))
                nodes.append(_node(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                names=["doc_id", "text_key", "n_shingles", "node"],
            )

    key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")
    keyed = docs.select(F.col("doc_id").cast("long"), "text", key)
    return texts_as_bytes(keyed, "doc_id", "text_key").mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, node long"
    )


def _dealt(nodes: list[int], sets: list[np.ndarray], blocks: int) -> Iterator[dict]:
    """The incidence entries of some nodes, one row for each block of columns."""
    sizes = np.array([len(s) for s in sets])
    hashes = np.concatenate(sets) >> np.uint64(8 * (8 - HASH_BYTES))
    row = np.repeat(np.arange(len(sets)), sizes)
    block = (hashes % np.uint64(blocks)).astype(np.uint32)
    order = np.argsort(block, kind="stable")
    hashes, row, block = hashes[order], row[order], block[order]
    ids = np.array(nodes, np.int64)
    for part in np.split(np.arange(len(block)), np.flatnonzero(np.diff(block)) + 1):
        present, counts = np.unique(row[part], return_counts=True)
        yield {
            "block": int(block[part[0]]),
            "nodes": ids[present].tobytes(),
            "sizes": sizes[present].astype(np.uint32).tobytes(),
            "counts": counts.astype(np.uint32).tobytes(),
            "hashes": hashes[part].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes(),
        }


def _incidence(docs: DataFrame, width: int, blocks: int) -> DataFrame:
    """Incidence entries in packed rows, each shingle set once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        nodes, sets, held = [], [], 0
        for batch in batches:
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), hashes, width)
                if not len(shingles) or (node := _node(shingles)) in seen:
                    continue
                if len(seen) > WordHashes.LIMIT:
                    seen.clear()
                seen.add(node)
                nodes.append(node)
                sets.append(shingles)
                held += len(shingles)
                if held >= CHUNK:
                    for x in _dealt(nodes, sets, blocks):
                        yield pa.RecordBatch.from_pylist([x], schema)
                    nodes, sets, held = [], [], 0
        if nodes:
            for x in _dealt(nodes, sets, blocks):
                yield pa.RecordBatch.from_pylist([x], schema)

    schema = pa.schema(
        [("block", pa.int32()), *((name, pa.binary()) for name in ("nodes", "sizes", "counts", "hashes"))]
    )
    return texts_as_bytes(docs).mapInArrow(
        run, "block int, nodes binary, sizes binary, counts binary, hashes binary"
    )


def _shared_columns(block: pa.Table, homes: int) -> pa.Table:
    """A block's columns with two nodes or more, dealt out by node to ``homes``.

    A column's ``df`` is the number of nodes that it holds.
    """
    joined = lambda name, kind: np.frombuffer(b"".join(block.column(name).to_pylist()), kind)
    counts = joined("counts", np.uint32)
    packed = joined("hashes", np.uint8).reshape(-1, HASH_BYTES)
    hashes = np.zeros((len(packed), 8), np.uint8)
    hashes[:, :HASH_BYTES] = packed
    hashes = hashes.view(np.uint64).ravel()
    order = np.argsort(hashes)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
    order = order[same[1:] | same[:-1]]
    entry_of = np.repeat(np.arange(len(counts), dtype=np.uint32), counts)[order]
    nodes, sizes, hashes = joined("nodes", np.int64)[entry_of], joined("sizes", np.uint32)[entry_of], hashes[order]
    # A set that several tasks have sent counts once.
    order = np.lexsort((nodes, hashes))
    nodes, sizes, hashes = nodes[order], sizes[order], hashes[order]
    first = np.ones(len(order), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (nodes[1:] != nodes[:-1])
    nodes, sizes, hashes = nodes[first], sizes[first], hashes[first]
    _, column, df = np.unique(hashes, return_inverse=True, return_counts=True)
    df = df[column] if len(column) else df
    keep = df > 1
    nodes, sizes, hashes, df = nodes[keep], sizes[keep], hashes[keep], df[keep]
    home = nodes.view(np.uint64) % np.uint64(homes)
    order = np.argsort(home, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(home[order])) + 1) if len(order) else []
    packed = lambda values, kind: pa.array([values[x].astype(kind).tobytes() for x in parts], pa.binary())
    return pa.table(
        {
            "home": pa.array([int(home[x[0]]) for x in parts], pa.int32()),
            "nodes": packed(nodes, np.int64),
            "sizes": packed(sizes, np.uint32),
            "hashes": packed(hashes, np.uint64),
            "df": packed(df, np.uint32),
        }
    )


def _sets(home: pa.Table, percent: int) -> pa.Table:
    """The sets of a home's nodes that share enough shingles to have a partner."""
    joined = lambda name, kind: np.frombuffer(b"".join(home.column(name).to_pylist()), kind)
    nodes, sizes, hashes, df = (joined(*x) for x in (("nodes", np.int64), ("sizes", np.uint32), ("hashes", np.uint64), ("df", np.uint32)))
    order = np.argsort(nodes, kind="stable")
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(nodes[order])) + 1):
        size = int(sizes[part[0]])
        if len(part) >= _least_overlap(size, percent):
            own = hashes[part]
            reach = len(part) - _least_overlap(size, percent) + 1
            prefix = own[np.lexsort((own, df[part]))[:reach]].astype(np.int64)
            rows.append({"node": int(nodes[part[0]]), "size": size, "hashes": np.sort(own).tobytes(), "prefix": prefix.tolist()})
    return pa.Table.from_pylist(
        rows, pa.schema([("node", pa.int64()), ("size", pa.int64()), ("hashes", pa.binary()), ("prefix", pa.list_(pa.int64()))])
    )


def candidate_sets(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(node, size, hashes, prefix) of the nodes that can have a partner.

    ``hashes`` are the node's shared shingles, sorted, and ``prefix`` those
    of its rarest shingles in which it must meet any partner.
    """
    blocks = partitions(docs.sparkSession)
    return (
        _incidence(docs, width, blocks)
        .groupBy("block")
        .applyInArrow(lambda x: _shared_columns(x, blocks), "home int, nodes binary, sizes binary, hashes binary, df binary")
        .groupBy("home")
        .applyInArrow(lambda x: _sets(x, percent), "node long, size long, hashes binary, prefix array<long>")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by their full overlap."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            overlap = np.array(
                [
                    len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                    for x, y in zip(batch["hashes_a"], batch["hashes_b"])
                ],
                np.int64,
            )
            union = batch["size_a"].to_numpy() + batch["size_b"].to_numpy() - overlap
            yield batch.loc[100 * overlap >= percent * union, ["a", "b"]]

    side = lambda x: sets.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("hashes").alias(f"hashes_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(run, "a long, b long")


def _families(open_entries: DataFrame) -> DataFrame:
    """(node, family): nodes that meet in a column are in one family."""
    columns = open_entries.groupBy("shingle").agg(F.min("node").alias("first"))
    return connected_components(open_entries.join(columns, "shingle").select("node", "first").distinct(), "node", "first")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Overlap of every left set with every right set, summed over runs of columns."""
    stacked = [np.concatenate(side) for side in (left, right)]
    columns = np.intersect1d(*stacked)
    entries = []
    for side, hashes in zip((left, right), stacked):
        rows = np.repeat(np.arange(len(side)), [len(x) for x in side])
        at = np.minimum(np.searchsorted(columns, hashes), max(0, len(columns) - 1))
        found = columns[at] == hashes if len(columns) else np.zeros(len(hashes), bool)
        order = np.argsort(at[found], kind="stable")
        entries.append((rows[found][order], at[found][order]))
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(columns), RUN):
        parts = []
        for (rows, at), side in zip(entries, (left, right)):
            a, b = np.searchsorted(at, [start, start + RUN])
            part = np.zeros((len(side), RUN), np.float32)
            part[rows[a:b], at[a:b] - start] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total.astype(np.int64)


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that connect all that the matrix links."""
    rows_left, columns_left, links = linked.any(axis=1), linked.any(axis=0), []
    while rows_left.any():
        todo = [(0, int(np.argmax(rows_left)))]
        rows_left[todo[0][1]] = False
        while todo:
            side, at = todo.pop()
            near = (linked[at] & columns_left) if side == 0 else (linked[:, at] & rows_left)
            (columns_left if side == 0 else rows_left)[near] = False
            for other in np.flatnonzero(near).tolist():
                links.append((at, other) if side == 0 else (other, at))
                todo.append((1 - side, other))
    return links


def _family_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar within each family.

    ``nodes`` has (node, size, hashes, family). A family is cut into blocks
    of about ``BLOCK`` nodes of like size, and each pair of blocks whose
    sizes allow a link is multiplied in a task of its own.
    """

    def run(task: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in task["hashes"]]
        ids, sizes, side = task["node"].to_numpy(), task["size"].to_numpy(), task["side"].to_numpy()
        left = np.flatnonzero(side == 0)
        right = np.flatnonzero(side == 1) if (side == 1).any() else left
        if task["apart"].iloc[0] and right is left or not len(left):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        overlap = _overlaps([sets[i] for i in left], [sets[i] for i in right])
        union = sizes[left][:, None] + sizes[right][None, :] - overlap
        links = _spanning(100 * overlap >= percent * union)
        links = [(ids[left[a]], ids[right[b]]) for a, b in links if ids[left[a]] != ids[right[b]]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    level = F.floor(F.log("size") / -np.log(percent / 100)).cast("int")
    nodes = nodes.withColumn("level", level)
    counts = nodes.groupBy("family", "level").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    near = lambda step, name: counts.select("family", (F.col("level") + step).alias("level"), F.col("blocks").alias(name))
    placed = (
        nodes.join(counts, ["family", "level"])
        .join(near(-1, "above"), ["family", "level"], "left")
        .join(near(1, "below"), ["family", "level"], "left")
        .withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    )
    tasks = F.expr(
        """concat(
            transform(sequence(0, blocks - 1), x -> struct(level as base, 0 as step, least(x, block) as i,
                greatest(x, block) as j, if(x < block, 1, 0) as side, x <> block as apart)),
            if(above is null, array(), transform(sequence(0, above - 1), x ->
                struct(level as base, 1 as step, block as i, x as j, 0 as side, true as apart))),
            if(below is null, array(), transform(sequence(0, below - 1), x ->
                struct(level - 1 as base, 1 as step, x as i, block as j, 1 as side, true as apart))))"""
    )
    return (
        placed.select("family", "node", "size", "hashes", F.explode(tasks).alias("task"))
        .select("family", "task.*", "node", "size", "hashes")
        .groupBy("family", "base", "step", "i", "j")
        .applyInPandas(run, "a long, b long")
    )


def similar_nodes(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(node, component) of all nodes with a link.

    ``sets`` as from ``candidate_sets``, checkpointed. Every column's members
    are compared with one pivot, the first in an order of all nodes, so that
    similar nodes mostly have the same one. What is then still in different components
    though it meets in a column is multiplied block by block.
    """
    entries = stable(sets.select("node", "size", F.explode("prefix").alias("shingle")))
    pivots = entries.groupBy("shingle").agg(
        F.count("*").alias("members"), F.min_by(F.struct("node", "size"), F.xxhash64("node")).alias("pivot")
    )
    pairs = (
        entries.join(pivots.where("members > 1"), "shingle")
        .where("node != pivot.node")
        .where(F.least("size", "pivot.size") * 100 >= F.greatest("size", "pivot.size") * percent)
        .select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b"))
        .distinct()
    )
    links = stable(_verified(pairs, sets, percent))
    labelled = entries.join(connected_components(links, "a", "b"), "node", "left").withColumn(
        "label", F.coalesce("component", "node")
    )
    apart = labelled.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    families = _families(stable(entries.join(apart, "shingle", "left_semi")))
    links = links.unionByName(stable(_family_links(sets.drop("prefix").join(families.withColumnRenamed("component", "family"), "node"), percent)))
    return connected_components(links, "a", "b")


def near_duplicate_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id) of every document.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. ``component_id`` is the
    smallest doc_id that can be reached over links, the document's own
    included. A text without words has no shingles and no links. Repeated
    rows come back as often as they occur; an empty table gives no rows. A
    null doc_id is never a component_id unless no member has another.
    """
    members = stable(shingle_nodes(docs, width))
    sets = stable(candidate_sets(docs, width, percent))
    components = similar_nodes(sets, percent)
    smallest = members.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    labelled = smallest.join(components, "node", "left").withColumn("label", F.coalesce("component", "node"))
    reached = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    by_node = labelled.join(reached, "label").select("node", "component_id")
    return members.join(by_node, "node", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every row of ``documents``."""
    return near_duplicate_components(read_documents(spark, folder)).drop("text_key")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and, of each component, the document with the smallest doc_id."""
    found = near_duplicate_components(docs)
    later = found.where("doc_id <> component_id").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    later = later.distinct()
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(later, (docs["doc_id"].cast("long") == later["id"]) & (key == later["key"]), "left_anti")
