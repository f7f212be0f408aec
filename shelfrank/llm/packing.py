"""Packing tokenised documents into training sequences.

Documents are cut at the sequence length. The pieces are dealt into random
groups, and each group is packed by first-fit decreasing: a tournament tree
over the free space of its sequences finds the first one that a piece fits.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from shelfrank.llm.storage import read_documents, stored

LENGTH = 4096
END = 2
TOKENIZER = "word_bpe_49k.json"
# A full stop or comma that ends a word; the tokenizer splits there, but not within a run of symbols.
# The lower case of İ ends with one.
WORD_END = re.compile(r"(?<=[^\W\d_İ])([.,]) ")
SYMBOLS = re.compile(r"(?:[_İ]|[^\w\s])[.,] ")
# Pieces in a group, about.
GROUP = 20_000
# Rows that a task hands on at once.
ROWS = 500


class ChunkTokens(dict):
    """Token ids (as bytes) of space-separated chunks of text, tokenised once each.

    The tokenizer drops white space and never joins text across it, so the
    ids of a text are those of its chunks in order. Many new chunks are
    tokenised as one text, and their ids told apart by the ids that end a
    word. The chunks of the last ``LIMIT`` misses stay at hand.
    """

    LIMIT = 600_000

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            split = json.load(file)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary for text that is only normalised words and spaces.
        self.word_tokenizer = Tokenizer.from_file(path)
        self.word_tokenizer.normalizer = None
        self.word_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.older: dict[str, bytes] = {}

    @staticmethod
    def _chunks(text: str) -> list[str]:
        """The text's chunks, made alike where the tokenizer sees no difference."""
        text = text.replace("\n", " ")
        if "<|" not in text:
            text = text.encode().lower().decode()
        if SYMBOLS.search(text):
            return WORD_END.sub(r" \1 ", text).split(" ")
        return text.replace(", ", " , ").replace(". ", " . ").split(" ")

    def _encode(self, text: str, words: bool = False) -> np.ndarray:
        tokenizer = self.word_tokenizer if words else self.tokenizer
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    @staticmethod
    def _is_word(chunk: str) -> bool:
        """Whether the tokenizer takes the chunk as it is and as one word."""
        return chunk.isalpha() and chunk == chunk.lower() and (chunk.isascii() or unicodedata.is_normalized("NFC", chunk))

    def _learn(self, chunks: list[str]) -> None:
        known = [x for x in chunks if x in self.older]
        self.update((x, self.older[x]) for x in known)
        new = [x for x in chunks if x not in self.older] if known else chunks
        words = [x for x in new if self._is_word(x)]
        self._encode_all(words, True)
        if len(words) < len(new):
            self._encode_all([x for x in new if not self._is_word(x)], False)

    def _encode_all(self, new: list[str], are_words: bool) -> None:
        for start in range(0, len(new), 200):
            part = new[start : start + 200]
            words = np.array([1 if are_words else len(self.words.findall(x.lower())) for x in part])
            ids = self._encode(" ".join(part), are_words)
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == words.sum() and not any("<|" in x for x in part):
                cuts = np.append(0, ends)[np.append(0, np.cumsum(words))].tolist()
                self.update((x, ids[a:b].tobytes()) for x, a, b in zip(part, cuts, cuts[1:]))
            else:
                self.update((x, self._encode(x).tobytes()) for x in part)

    def of(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        for start in range(0, len(texts), 500):
            if len(self) > self.LIMIT:
                self.older = dict(self)
                self.clear()
            split = [self._chunks(text) for text in texts[start : start + 500]]
            found = [list(map(self.get, chunks)) for chunks in split]
            if new := {x for chunks, ids in zip(split, found) if None in ids for x, known in zip(chunks, ids) if known is None}:
                self._learn(list(new))
            for chunks, ids in zip(split, found):
                if None in ids:
                    ids = [self[x] if known is None else known for x, known in zip(chunks, ids)]
                yield np.frombuffer(b"".join(ids), np.uint32)


@functools.cache
def chunk_tokens(path: str) -> ChunkTokens:
    """The process's chunks for a tokenizer file."""
    return ChunkTokens(path)


class FreeSpace:
    """Tournament tree over bins: each node holds the most free space below it."""

    def __init__(self, bins: int, space: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [space] * (2 * self.leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Places ``size`` in the first bin that has room: (bin, free space before)."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self.leaves, most[node]
        most[node] -= size
        while node > 1:
            node //= 2
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
        return found


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Binary values that hold ``sizes`` of the numbers each, in order."""
    ends = np.append(0, np.cumsum(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, ids) of each piece of each document.

    A document's tokens are those of its text and the ``end`` id, so an empty
    or null text has one token. ``ids`` holds the piece's token ids as
    little-endian unsigned 32-bit numbers, and ``ids_crc32`` is their check
    sum. A repeated row gives its pieces again; an empty table gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_tokens(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part, rows, held = batch.slice(first, ROWS), [], []
                for doc_id, tokens in zip(part.column("doc_id").to_pylist(), chunks.of(part.column("text").to_pylist())):
                    tokens = np.append(tokens, np.uint32(end)).astype("<u4", copy=False)
                    held.append(tokens)
                    for start in range(0, len(tokens), length):
                        piece = tokens[start : start + length]
                        rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(tokens)))
                arrays = [pa.array(x, pa.int64()) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays([*arrays, _binary(np.concatenate(held), arrays[2].to_numpy())], schema=schema)

    names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    schema = pa.schema([*((x, pa.int64()) for x in names), ("ids", pa.binary())])
    columns = ", ".join(f"{x} long" for x in names) + ", ids binary"
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, columns)


def pack(pieces: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """``pieces`` with the sequence_id and offset that first-fit decreasing gives them.

    Each partition is one group, to which a hash deals the pieces. Sequences
    of different groups have different ids; offsets in a sequence leave no gap.
    Only the lengths are dealt: a group takes the same memory however long its
    pieces are, and the other columns join their places afterwards.
    """
    pieces = stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()))
    groups = max(1, -(-pieces.count() // group))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        # All texts are tokenised by now: the process needs its chunks no more.
        chunk_tokens.cache_clear()
        held = pa.Table.from_batches(held)
        sizes = held.column("length").to_numpy()
        order = np.argsort(-sizes, kind="stable")
        free = FreeSpace(len(order), length)
        placed = np.array([free.put(size) for size in sizes[order].tolist()], np.int64)
        number = held.column("group")[0].as_py()
        columns = held.column("piece_id").to_numpy()[order], (number << 32) + placed[:, 0], length - placed[:, 1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["piece_id", "sequence_id", "offset"])

    places = (
        pieces.select("piece_id", "length", "doc_id", "start", "ids_crc32")
        .repartition(groups, "doc_id", "start", "ids_crc32")
        .select("piece_id", "length", F.spark_partition_id().cast("long").alias("group"))
        .mapInArrow(run, "piece_id long, sequence_id long, offset long")
    )
    return pieces.join(places, "piece_id").drop("piece_id")


def _packed(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    return pack(token_pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces with their token ids and their places in the packed sequences.

    The ``ids`` of a sequence's pieces, by offset, are the sequence.
    """
    return _packed(docs, tokenizer).drop("ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of ``documents`` in the packed sequences, with a check sum of its token ids."""
    return _packed(read_documents(spark, folder)).drop("ids")
