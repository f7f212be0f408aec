"""Packing token sequences into as few bins as possible with a grouping genetic algorithm.

Documents longer than a sequence are cut; what is shorter stays whole. The
pieces are dealt into groups, and best-fit decreasing packs each. Where that
needs more bins than the group's tokens do, several islands evolve packings of
the same pieces: a child takes whole well-filled bins from one parent, keeps
those of the other parent that hold none of their pieces, and best-fits the
displaced pieces. After each round an island passes its best packing on to the
next island. At the end the emptiest bins of all groups are packed again
together, so that cutting the work into groups hardly costs any space.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.packing import LENGTH, TOKENIZER, token_pieces
from shelfrank.llm.storage import read_documents, stored

END = 1
# Pieces in a group, about.
GROUP = 20_000
ISLANDS = 4
POPULATION = 6
ROUNDS = 4
# Children that an island makes in a round.
CHILDREN = 60

STATE = "group long, ids binary, sizes binary, bins binary, used int, least int"


def best_fit(sizes: np.ndarray, order: np.ndarray, length: int, free: np.ndarray) -> tuple[np.ndarray, int]:
    """Bin of each piece in ``order`` when each takes the fullest bin that has room.

    ``free`` is the space left in the bins 0, 1, ... that there are already.
    Also returns the number of bins afterwards.
    """
    bins_with: list[list[int]] = [[] for _ in range(length + 1)]
    for k, space in enumerate(free.tolist()):
        bins_with[space].append(k)
    spaces = sum(1 << space for space in range(1, length + 1) if bins_with[space])
    placed, count = [], len(free)
    for size in sizes[order].tolist():
        if fitting := spaces >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = bins_with[space].pop()
            if not bins_with[space]:
                spaces ^= 1 << space
        else:
            space, chosen, count = length, count, count + 1
        placed.append(chosen)
        if space := space - size:
            bins_with[space].append(chosen)
            spaces |= 1 << space
    return np.array(placed, np.int32), count


def decreasing(sizes: np.ndarray, length: int, draw: np.random.Generator | None = None) -> np.ndarray:
    """Best-fit packing of all pieces from the longest down, or with ``draw`` roughly in that order."""
    noise = draw.uniform(0.4, 1.6, len(sizes)) if draw else 1.0
    order, bins = np.argsort(-sizes * noise, kind="stable"), np.zeros(len(sizes), np.int32)
    bins[order], _ = best_fit(sizes, order, length, np.zeros(0, int))
    return bins


def cost(sizes: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Number of bins, then how evenly they are filled: full ones beside empty ones are better."""
    fill = np.bincount(bins, sizes)
    return len(fill), -float((fill**2).sum())


def child(sizes: np.ndarray, giver: np.ndarray, taker: np.ndarray, length: int, draw: np.random.Generator) -> np.ndarray:
    """``taker`` with some of the well-filled bins of ``giver``, the displaced pieces best-fitted, about from the longest down."""
    fill = np.bincount(giver, sizes)
    injected = ((fill >= np.median(fill)) & (draw.random(len(fill)) < 0.7))[giver]
    kept_fill = np.bincount(taker, sizes)
    broken = np.zeros(len(kept_fill), bool)
    broken[taker[injected]] = True
    # Up to a fifth of the bins go too, the emptiest first, so that their pieces can be packed better.
    broken[np.argsort(kept_fill)[: 1 + int(len(kept_fill) * draw.uniform(0, 0.2))]] = True
    loose = broken[taker] & ~injected
    bins = np.where(injected, giver + len(kept_fill), taker)
    _, bins[~loose] = np.unique(bins[~loose], return_inverse=True)
    used = np.bincount(bins[~loose], sizes[~loose]).astype(int)
    order = np.flatnonzero(loose)
    order = order[np.argsort(-sizes[order] * draw.uniform(0.8, 1.2, len(order)), kind="stable")]
    bins[order], _ = best_fit(sizes, order, length, length - used)
    return bins.astype(np.int32)


def evolve(sizes: np.ndarray, packings: list[np.ndarray], length: int, least: int, draw: np.random.Generator) -> list[np.ndarray]:
    """The packings, best first, after ``CHILDREN`` children have replaced worse ones.

    Some children have a new packing as their second parent, which keeps the
    population varied. Evolution ends once ``least`` bins are reached.
    """
    ranked = sorted(((cost(sizes, x), k, x) for k, x in enumerate(packings)), key=lambda x: x[:2])
    for number in range(CHILDREN):
        if ranked[0][0][0] <= least:
            break
        first, second = (min(draw.integers(0, len(ranked), 2)) for _ in range(2))
        taker = decreasing(sizes, length, draw) if draw.random() < 0.3 else ranked[second][2]
        made = child(sizes, ranked[first][2], taker, length, draw)
        if (value := cost(sizes, made)) not in [x[0] for x in ranked]:
            ranked = sorted([*ranked, (value, len(packings) + number, made)], key=lambda x: x[:2])[: len(ranked)]
    return [x for _, _, x in ranked]


def _numbers(packed: bytes, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(packed, kind)


def _first_packings(items: DataFrame, length: int) -> DataFrame:
    """One row for each group: its pieces and their best-fit decreasing packing."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece_id")
        sizes = group["length"].to_numpy(np.int32)
        bins = decreasing(sizes, length)
        row = (group["group"].iloc[0], group["piece_id"].to_numpy(np.int64).tobytes(), sizes.tobytes(), bins.tobytes(),
               bins.max() + 1, -(-int(sizes.sum(dtype=np.int64)) // length))
        return pd.DataFrame([row], columns=["group", "ids", "sizes", "bins", "used", "least"])

    return items.groupBy("group").applyInPandas(run, STATE)


def _evolved(groups: DataFrame, length: int) -> DataFrame:
    """``groups`` after several rounds on islands, each with the best packing found."""

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                draw, sizes = np.random.default_rng((row.group, row.island)), _numbers(row.sizes)
                noisy = [decreasing(sizes, length, draw) for _ in range(POPULATION - 1)]
                rows.append([x.tobytes() for x in (_numbers(row.bins), *noisy)])
            yield batch.assign(packings=rows)

    def live(round_number: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows, used = [], []
                for row in batch.itertuples(index=False):
                    draw = np.random.default_rng((row.group, row.island, round_number))
                    packings = evolve(_numbers(row.sizes), [_numbers(x) for x in (*row.packings, row.migrant)], length, row.least, draw)
                    used.append(int(packings[0].max()) + 1)
                    rows.append([x.tobytes() for x in packings[:POPULATION]])
                yield batch.assign(packings=rows, used=used).drop(columns="migrant")
        return run

    columns = f"{STATE}, island int, packings array<binary>"
    islands = groups.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))).repartition("group", "island")
    islands = stored(islands.mapInPandas(settle, columns))
    for number in range(ROUNDS):
        best = islands.select("group", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("packings")[0].alias("migrant"))
        islands = stored(islands.join(best, ["group", "island"]).select(*islands.columns, "migrant").mapInPandas(live(number), columns))
        if not islands.groupBy("group").agg(F.min("used").alias("used"), F.first("least").alias("least")).where("used > least").head(1):
            break
    fewest = islands.groupBy("group").agg(F.min(F.struct("used", "island")).alias("best"))
    found = islands.join(fewest, "group").where("island = best.island")
    return found.select("group", "ids", "sizes", F.col("packings")[0].alias("bins"), "used", "least")


def _places(groups: DataFrame, level: int, give_up: bool) -> DataFrame:
    """(piece_id, length, sequence_id, offset) of the pieces of packed groups.

    With ``give_up``, the pieces in each group's emptiest bin have no sequence.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                sizes, bins = _numbers(row.sizes).astype(np.int64), _numbers(row.bins)
                order = np.argsort(bins, kind="stable")
                ends = np.cumsum(sizes[order])
                fill = np.bincount(bins, sizes).astype(np.int64)
                offset = ends - sizes[order] - (np.cumsum(fill) - fill)[bins[order]]
                number = pd.array(((level << 24) + row.group << 32) + bins[order].astype(np.int64), "Int64")
                if give_up:
                    number[bins[order] == fill.argmin()] = pd.NA
                yield pd.DataFrame({"piece_id": _numbers(row.ids, np.int64)[order], "length": sizes[order], "sequence_id": number, "offset": offset})

    return groups.mapInPandas(run, "piece_id long, length long, sequence_id long, offset long")


def fewest_bins(items: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """(piece_id, sequence_id, offset) of every row of ``items`` (piece_id, length).

    Piece IDs are unique and lengths from 1 to ``length``. Offsets in a
    sequence leave no gap. An empty table gives no rows.
    """
    done, level, before = None, 0, math.inf
    while True:
        left = items.count()
        # Packed together again only while that leaves ever fewer pieces.
        last = left <= group or left > before / 2
        count, before = max(1, -(-left // group)), left
        dealt = items.select("piece_id", "length", F.pmod(F.xxhash64("piece_id"), F.lit(count)).alias("group"))
        groups = stored(_first_packings(dealt, length))
        if groups.where("used > least").head(1):
            groups = groups.where("used <= least").unionByName(_evolved(groups.where("used > least"), length))
        placed = stored(_places(groups, level, not last))
        settled = placed.where("sequence_id is not null").drop("length")
        done = settled if done is None else done.unionByName(settled)
        if last:
            return done
        items, level = placed.where("sequence_id is null").select("piece_id", "length"), level + 1


def packed_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end: int = END, group: int = GROUP) -> DataFrame:
    """Every document's pieces with their token ids and their places in the packed sequences.

    (doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset), where
    ``ids`` holds little-endian unsigned 32-bit numbers. A document's tokens
    are those of its text and the ``end`` id, so an empty or null text has
    one. Only documents longer than ``length`` are cut. Repeated rows are
    packed as often as they occur; an empty table gives no rows.
    """
    pieces = token_pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), length, end)
    pieces = stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()))
    places = fewest_bins(pieces.where(F.col("length") < length).select("piece_id", "length"), length, group)
    # A full piece is a sequence of its own.
    return pieces.join(places, "piece_id", "left").select(
        "doc_id",
        (F.col("start") / length).cast("int").alias("piece"),
        "start",
        "length",
        "ids_crc32",
        "ids",
        F.coalesce("sequence_id", -1 - F.col("piece_id")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"),
    )


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of ``documents`` in as few sequences as possible, with a check sum of its token ids."""
    return packed_pieces(read_documents(spark, folder)).drop("ids")
