"""Mining hard negatives: rows of another label that score nearly as high as an
anchor's positives.

A positive's negatives lie in a window that ends at its own score. The windows
of one anchor overlap, so its positives' scores cut the scores into disjoint
slots instead. Every task keeps the best rows of each slot among the rows it
sees; merging the slots from the lowest up then gives, at each slot, the best
rows up to its limit, which is where the window of that positive begins.

Anchors and rows meet block by block: each task multiplies a bounded number of
anchors with a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.storage import partitions, stored
from shelfrank.llm.vectors import grid_vectors, matrix

STEPS = 256
POSITIVES = 5
NEGATIVES = 5
# Least score of a negative, in hundredths of the positive's.
PERCENT = 80
# Most anchors, and most rows, that one task compares.
BLOCK = 8192
# Anchors whose scores are in memory at a time.
RUN = 512

FOUND = "anchor_id long, slot int, other_id long, score long"


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer rows of two matrices."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def best(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` places ``among`` those given that score highest, ties going to the first."""
    own = scores[among]
    if len(own) > k:
        among = among[own >= np.partition(own, len(own) - k)[len(own) - k]]
    return among[np.argsort(-scores[among], kind="stable")[:k]]


def _compared(anchors: DataFrame, rows: DataFrame, pick: Callable, blocks: tuple[int, int]) -> DataFrame:
    """What ``pick`` finds for each anchor in each block of rows.

    ``pick(anchor, scores, ids, labels)`` gets an anchor's scores with a
    block's rows, which are in order of their IDs, and yields (slot, place).
    Rows are told apart by ``vec_id``; of several with one ID, a block holds
    the smallest by label and vector.
    """
    columns = ["vec_id", "label", "x", "limits"]

    def distinct(table: pa.Table) -> pd.DataFrame:
        held: dict[int, tuple] = {}
        for row in sorted(zip(*(table.column(name).to_pylist() for name in columns)), key=lambda row: row[:3]):
            held.setdefault(row[0], row)
        return pd.DataFrame(list(held.values()), columns=columns)

    def run(task: pa.Table) -> pa.Table:
        side = task.column("anchor")
        queries, others = distinct(task.filter(side)), distinct(task.filter(pc.invert(side)))
        found: list[tuple] = []
        if len(queries) and len(others):
            ids, labels, x = others["vec_id"].to_numpy(), others["label"].to_numpy(), matrix(others["x"].tolist())
            for start in range(0, len(queries), RUN):
                part = queries.iloc[start : start + RUN]
                for anchor, scores in zip(part.itertuples(), products(matrix(part["x"].tolist()), x)):
                    found += [(anchor.vec_id, slot, ids[at], scores[at]) for slot, at in pick(anchor, scores, ids, labels)]
        arrays = zip(*found) if found else ([], [], [], [])
        return pa.table([pa.array(a, t) for a, t in zip(arrays, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                        names=["anchor_id", "slot", "other_id", "score"])

    blocks_of = lambda count: F.sequence(F.lit(0), F.lit(count - 1))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    left = anchors.select(*columns, F.lit(True).alias("anchor"), dealt(blocks[0]).alias("i"), F.explode(blocks_of(blocks[1])).alias("j"))
    limits = F.lit(None).cast("array<long>").alias("limits")
    right = rows.select(
        "vec_id", "label", "x", limits, F.lit(False).alias("anchor"), F.explode(blocks_of(blocks[0])).alias("i"), dealt(blocks[1]).alias("j")
    )
    return left.unionByName(right).groupBy("i", "j").applyInArrow(run, FOUND)


def _top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each anchor and slot, from all tasks."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def windows(positives: list[tuple[int, int]], slots: dict[int, list[tuple[int, int]]], k: int, percent: int) -> list[tuple]:
    """(positive_id, rank, negative_id, positive_score, negative_score) of one anchor.

    ``positives`` are (score, id) from the highest score down; slot i ends at
    the i-th distinct score and holds its best rows in the same order.
    """
    limits = sorted({score for score, _ in positives}, reverse=True)
    up_to: dict[int, list[tuple[int, int]]] = {}
    below: list[tuple[int, int]] = []
    for slot in reversed(range(len(limits))):
        below = up_to[limits[slot]] = (slots.get(slot, []) + below)[:k]
    return [
        (positive, rank, negative, limit, score)
        for limit, positive in positives
        for rank, (score, negative) in enumerate((x for x in up_to[limit] if 100 * x[0] >= percent * limit), 1)
    ]


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: int = PERCENT,
    steps: int = STEPS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label, and ``anchors`` is the
    condition that makes a row an anchor. A score is the inner product of two
    vectors on a grid of ``steps`` points a unit; higher scores come first,
    ties by the smaller vec_id. An anchor's positives are its first rows of
    the same label, itself left out. Each positive gets the first rows of
    other labels that score at most as high and at least ``percent``
    hundredths of it; one without such rows is not in the result.

    Rows without an ID, a label or a usable vector take no part. Repeated rows
    count once; of different rows with one vec_id, the smallest by label and
    vector takes part. An empty table gives no rows.
    """
    named = vectors.where("vec_id is not null and label is not null")
    rows = stored(grid_vectors(named.select("vec_id", "label", "embedding"), steps, keep=("vec_id", "label")))
    queries = rows.where(anchors)
    total, asked = rows.count(), queries.count()
    blocks = max(1, -(-asked // BLOCK)), max(partitions(vectors.sparkSession), -(-total // BLOCK))

    def same_label(anchor, scores, ids, labels):
        return [(0, at) for at in best(scores, np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id)), positives)]

    def by_slot(anchor, scores, ids, labels):
        other = np.flatnonzero((labels != anchor.label) & (scores <= anchor.limits[0]))
        for slot, limit in enumerate(anchor.limits):
            lower = anchor.limits[slot + 1] if slot + 1 < len(anchor.limits) else None
            own = other[(scores[other] <= limit) & (100 * scores[other] >= percent * limit)]
            if lower is not None:
                own = own[scores[own] > lower]
            yield from ((slot, at) for at in best(scores, own, negatives))

    no_limits = queries.withColumn("limits", F.lit(None).cast("array<long>"))
    near = _top(_compared(no_limits, rows, same_label, blocks), positives).groupBy("anchor_id")
    near = stored(near.agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "other_id"))).alias("positives")))
    limits = F.transform(F.array_distinct("positives.down"), lambda x: -x).alias("limits")
    limited = queries.join(near.select(F.col("anchor_id").alias("vec_id"), limits), "vec_id")
    kept = _top(_compared(limited, rows, by_slot, blocks), negatives).groupBy("anchor_id")
    kept = kept.agg(F.sort_array(F.collect_list(F.struct("slot", (-F.col("score")).alias("down"), "other_id"))).alias("kept"))

    def merged(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                slots: dict[int, list[tuple[int, int]]] = {}
                for x in row["kept"]:
                    slots.setdefault(x["slot"], []).append((-x["down"], x["other_id"]))
                own = [(-x["down"], x["other_id"]) for x in row["positives"]]
                out += [(row["anchor_id"], *found) for found in windows(own, slots, negatives, percent)]
            arrays = zip(*out) if out else ([],) * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(a, t) for a, t in zip(arrays, schema.types)], schema=schema)

    schema = pa.schema(
        [(name, pa.int32() if name == "rank" else pa.int64())
         for name in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")]
    )
    return near.join(kept, "anchor_id").mapInArrow(
        merged, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
