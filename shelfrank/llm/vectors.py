"""Embedding vectors as whole numbers, so that sums and products are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType


def grid_vectors(vectors: DataFrame, steps: int, shift: int = 0, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The ``keep`` columns and ``x``, the vector on a grid of ``steps`` points a unit.

    Each entry c of ``embedding`` becomes floor(steps * c) + shift, and ``x``
    holds these as 64-bit integers. Vectors that are null or hold a null or
    non-finite entry are left out.
    """
    schema = StructType([*(vectors.schema[name] for name in keep), StructField("x", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("embedding").is_valid())
            lists = batch.column("embedding")
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            entries = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            finite = np.isfinite(entries)
            usable = np.ones(len(lengths), bool)
            usable[np.repeat(np.arange(len(lengths)), lengths)[~finite]] = False
            x = np.floor(steps * np.where(finite, entries, 0)).astype(np.int64) + shift
            ends = np.cumsum(lengths)
            packed = [x[end - n : end].tobytes() for end, n in zip(ends[usable], lengths[usable])]
            rows = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(name) for name in keep), pa.array(packed, pa.binary())], names=[*keep, "x"]
            )

    return vectors.select(*keep, "embedding").mapInArrow(run, schema)


def matrix(column: pa.Array | pa.ChunkedArray | list[bytes], kind: type = np.int64) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    rows = column if isinstance(column, list) else column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1) if rows else np.zeros((0, 0), kind)
