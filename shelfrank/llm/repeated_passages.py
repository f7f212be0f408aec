"""Removing passages that an earlier document has, after prefix-free parsing.

A rolling hash picks a trigger in every ``LENGTH`` bytes, the same wherever
those bytes stand, and so cuts all texts into phrases at the same places.
A phrase that an earlier document has too is gone as a whole; each document
learns of those by their hashes. The other phrases enter the dictionary only
where different ones share a trigger. The dictionary's suffixes are dealt out
by trigger and sorted by the hash of their first ``LENGTH`` bytes, which tells
what part of a phrase an earlier document has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import partitions, read_documents
from shelfrank.llm.words import MIX

LENGTH = 50
TRIGGER = 24
# Bytes of a text that are hashed at a time, and bytes held before they are dealt out.
PIECE = 1 << 20
CHUNK = 1 << 23

FACTOR = np.uint64(0xD6E8FEB86659FD93)
BYTES = (np.arange(1, 257, dtype=np.uint64) * MIX) ^ (np.arange(1, 257, dtype=np.uint64) * FACTOR >> np.uint64(31))
HALF = np.uint64(32)
# Phrase hashes are even; the lowest bit asks a document for the phrase's text.
ASKED = np.uint64(1)

KEY = np.dtype([("trigger", "u4"), ("hash", "u8")])
PHRASE = np.dtype([("hash", "u8"), ("size", "u1"), ("text", "u1", (2 * LENGTH - 1,))])
# Which of a phrase's strings of ``LENGTH`` bytes an earlier document has, one bit each.
PARTS = np.dtype([("hash", "u8"), ("gone", "u8")])
PACKED = "block int, ids binary, counts binary, items binary"
PACKED_ARROW = pa.schema([("block", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()), ("items", pa.binary())])


def _rolling(text: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on."""
    hashes, power, width, total, covered = BYTES[text], FACTOR, 1, None, 0
    count = len(text) - length + 1
    with np.errstate(over="ignore"):
        while True:
            if length & width:
                part = hashes[covered : covered + count]
                total = part.copy() if total is None else total * power + part
                covered += width
            if covered == length:
                return (total ^ (total >> HALF)) * MIX
            hashes = hashes[:-width] * power + hashes[width:]
            power, width = power * power, 2 * width


def _phrases(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first position, number of strings, trigger, hash) of a text's phrases, piece by piece.

    A phrase holds up to ``LENGTH`` strings of ``LENGTH`` bytes that follow
    each other under one trigger. Its first and last string cover it.
    """
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - LENGTH + 1, PIECE):
        piece = data[start : start + PIECE + LENGTH - 1]
        strings, least = _rolling(piece, LENGTH), _rolling(piece, TRIGGER)
        # The least trigger hash among those that start in the string.
        reach, width = LENGTH - TRIGGER + 1, 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(strings)], least[reach - width :][: len(strings)])
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        parts = -(-np.diff(np.append(first, len(least))) // LENGTH)
        first = np.repeat(first - LENGTH * (np.cumsum(parts) - parts), parts) + LENGTH * np.arange(parts.sum())
        size = np.diff(np.append(first, len(least)))
        with np.errstate(over="ignore"):
            hashes = (strings[first] * FACTOR + strings[first + size - 1]) * MIX + size.astype(np.uint64)
            hashes = (hashes ^ (hashes >> HALF)) * FACTOR
        yield start + first, size, least[first], hashes & ~ASKED


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _spread(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest id of each entry's key."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    lengths = np.diff(np.append(starts, len(keys)))
    least, greatest = np.empty_like(ids), np.empty_like(ids)
    least[order] = np.repeat(np.minimum.reduceat(ids[order], starts), lengths)
    greatest[order] = np.repeat(np.maximum.reduceat(ids[order], starts), lengths)
    return least, greatest


def _dealt(blocks: np.ndarray, ids: np.ndarray, items: np.ndarray) -> pa.RecordBatch:
    """One packed row for each block, with its items by document."""
    order = np.argsort(blocks, kind="stable")
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1) if len(order) else []:
        starts = np.flatnonzero(np.append(True, ids[part][1:] != ids[part][:-1]))
        counts = np.diff(np.append(starts, len(part))).astype(np.uint32)
        rows.append((int(blocks[part[0]]), ids[part][starts].tobytes(), counts.tobytes(), items[part].tobytes()))
    columns = list(zip(*rows)) or [[], [], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PACKED_ARROW)], schema=PACKED_ARROW)


def _unpacked(table: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The documents and items of packed rows."""
    ids, counts, items = (np.frombuffer(b"".join(table.column(c).to_pylist()), t)
                          for c, t in (("ids", np.int64), ("counts", np.uint32), ("items", kind)))
    return np.repeat(ids, counts), items


def _exchange(texts: DataFrame, items_of: Callable, kind: np.dtype, answer: Callable, answer_kind: np.dtype) -> DataFrame:
    """(id, answers): what the owners of triggers answer to each document's items.

    ``items_of`` a row gives pairs of triggers and items; ``answer`` turns the
    documents and items of a block into those of its answers.
    """
    blocks = partitions(texts.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in batch.schema.names)):
                row = {name: value.as_py() for name, value in zip(batch.schema.names, row)}
                for triggers, items in items_of(row):
                    held.append(((triggers % np.uint64(blocks)).astype(np.int32), np.full(len(items), row["id"]), items))
                    size += items.nbytes
                    if size > CHUNK:
                        yield _dealt(*map(np.concatenate, zip(*held)))
                        held, size = [], 0
        if size:
            yield _dealt(*map(np.concatenate, zip(*held)))

    def compare(block: pa.Table) -> pa.Table:
        ids, items = answer(*_unpacked(block, kind))
        order = np.argsort(ids, kind="stable")
        return pa.Table.from_batches([_dealt((ids[order] % blocks).astype(np.int32), ids[order], items[order])], PACKED_ARROW)

    def collect(home: pa.Table) -> pa.Table:
        ids, items = _unpacked(home, answer_kind)
        order = np.argsort(ids, kind="stable")
        ids, items = ids[order], items[order]
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        ends = np.append(starts[1:], len(ids))
        return pa.table({"id": pa.array(ids[starts], pa.int64()),
                         "answers": pa.array([items[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    return (
        texts.mapInArrow(send, PACKED).groupBy("block").applyInArrow(compare, PACKED)
        .groupBy("block").applyInArrow(collect, "id long, answers binary")
    )


def _keys(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Triggers and keys of a text's distinct phrases."""
    for _, _, triggers, hashes in _phrases(row["text"]):
        hashes, at = np.unique(hashes, return_index=True)
        keys = np.empty(len(at), KEY)
        keys["trigger"], keys["hash"] = triggers[at] >> HALF, hashes
        yield triggers[at], keys


def _known_phrases(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that an earlier document has, and those whose text is asked for.

    Asked is the first document of each phrase, where another document is the
    first of another phrase with that trigger.
    """
    hashes = keys["hash"].copy()
    repeated = ids > _spread(ids, hashes)[0]
    new = np.flatnonzero(~repeated)
    least, greatest = _spread(ids[new], keys["trigger"][new])
    asked = new[least < greatest]
    return np.concatenate([ids[repeated], ids[asked]]), np.concatenate([hashes[repeated], hashes[asked] | ASKED])


def _asked_phrases(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Triggers and texts of the phrases asked for."""
    known = np.sort(np.frombuffer(row["known"] or b"", np.uint64))
    if not (known & ASKED).any():
        return
    text, places = np.frombuffer(row["text"], np.uint8), np.arange(2 * LENGTH - 1)
    for first, size, triggers, hashes in _phrases(row["text"]):
        hashes, at = np.unique(hashes, return_index=True)
        asked = _among(hashes | ASKED, known)
        hashes, at = hashes[asked], at[asked]
        phrases = np.zeros(len(at), PHRASE)
        phrases["hash"], phrases["size"] = hashes, size[at]
        inside = places < size[at][:, None] + LENGTH - 1
        phrases["text"][inside] = text[(first[at][:, None] + places)[inside]]
        yield triggers[at], phrases


def _known_parts(ids: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of each phrase an earlier document has."""
    size = phrases["size"].astype(np.int64)
    places, strings = np.arange(2 * LENGTH - 1), []
    for start in range(0, len(phrases), PIECE // LENGTH):
        some, count = phrases["text"][start : start + PIECE // LENGTH], size[start : start + PIECE // LENGTH]
        length = count + LENGTH - 1
        hashes = _rolling(some[places < length[:, None]], LENGTH)
        ahead = np.cumsum(length) - length - (np.cumsum(count) - count)
        strings.append(hashes[np.repeat(ahead, count) + np.arange(count.sum())])
    starts = np.cumsum(size) - size
    owners = np.repeat(ids, size)
    gone = (owners > _spread(owners, np.concatenate(strings))[0]).astype(np.uint64)
    parts = np.empty(len(phrases), PARTS)
    parts["hash"] = phrases["hash"]
    parts["gone"] = np.add.reduceat(gone << (np.arange(len(gone)) - np.repeat(starts, size)).astype(np.uint64), starts)
    found = parts["gone"] > 0
    return ids[found], parts[found]


def _removed(text: bytes, known: bytes | None, parts: bytes | None) -> np.ndarray:
    """Whether each byte of a text is removed."""
    edges = np.zeros(len(text) + 1, np.int32)
    if known:
        whole = np.sort(np.frombuffer(known, np.uint64))
        some = np.sort(np.frombuffer(parts or b"", PARTS), order="hash")
        for first, size, _, hashes in _phrases(text):
            gone = _among(hashes, whole)
            edges[first[gone]] += 1
            edges[(first + size)[gone] + LENGTH - 1] -= 1
            partly = np.flatnonzero(_among(hashes, some["hash"]))
            bits = some["gone"][np.searchsorted(some["hash"], hashes[partly])]
            row, place = np.nonzero(bits[:, None] >> np.arange(LENGTH, dtype=np.uint64) & np.uint64(1))
            at = first[partly][row] + place
            edges[at] += 1
            edges[at + LENGTH] -= 1
    return np.cumsum(edges[:-1]) > 0


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, spans) of every document.

    Each byte of a text (in UTF-8) that lies in a string of ``LENGTH`` bytes
    which also starts in a document with a smaller doc_id is removed. ``kept``
    are the other bytes, ``spans`` the (start, end) of the removed runs. A
    null text counts as empty. Rows with the same doc_id don't affect each
    other, and those without one come after all others.
    """
    last = np.iinfo(np.int64).max
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(int(last))).alias("id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    known = _exchange(texts, _keys, KEY, _known_phrases, np.dtype(np.uint64)).withColumnRenamed("answers", "known")
    # Both uses of this join read the same shuffled texts.
    informed = texts.join(known, "id", "left")
    parts = _exchange(informed, _asked_phrases, PHRASE, _known_parts, PARTS).withColumnRenamed("answers", "parts")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, whole, some in zip(batch["text"], batch["known"], batch["parts"]):
                gone = _removed(text, whole, some)
                turns = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0])))).reshape(-1, 2)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((len(text), kept, [{"start": a, "end": b} for a, b in turns.tolist()]))
            result = pd.DataFrame(rows, columns=["n_bytes", "kept", "spans"])
            yield result.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())[["doc_id", "n_bytes", "kept", "spans"]]

    return informed.join(parts, "id", "left").select("doc_id", "text", "known", "parts").mapInPandas(
        remove, "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>"
    )


def passage_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from and left of every row of ``documents``."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return drop_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
