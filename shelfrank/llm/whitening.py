"""Whitening of embeddings: decorrelated components of variance one.

Vectors are put on a grid first, where many become equal. Each distinct vector
is kept once with its number of copies, and the covariance is a product of the
centred distinct vectors weighted by these numbers. Every distinct vector is
whitened once, and the result joined back to all rows that hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.storage import partitions, stored
from shelfrank.llm.vectors import grid_vectors, matrix
from shelfrank.sources.tables import table_path

STEPS = 64
# Added to every grid number, which keeps them positive.
SHIFT = 1_000_000
COMPONENTS = 32
# Directions with a smaller share of the largest variance hold only rounding errors.
LEAST_VARIANCE = 1e-10
# A vector with a larger share of all rows is joined in several parts.
HEAVY = 0.001

RESULT = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def _scatter(points: DataFrame, centred: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum of weight * v v' over all points, v being what ``centred`` makes of a point.

    Each task multiplies its own points. The rows of the tasks' products are
    added up by row number, so that the driver gets one matrix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                v = centred(batch)
                part = (v * batch.column("weight").to_numpy()[:, None]).T @ v
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total), dtype=np.int32), "sums": [x.tobytes() for x in total]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "sums": [matrix(rows["sums"].tolist(), np.float64).sum(axis=0).tobytes()]})

    summed = points.mapInArrow(run, "row int, sums binary").groupBy("row").applyInPandas(add, "row int, sums binary")
    return matrix([bytes(x.sums) for x in sorted(summed.collect())], np.float64)


def _totals(points: DataFrame) -> np.ndarray:
    """Weighted sum of the points in each dimension, exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = batch.column("weight").to_numpy() @ matrix(batch.column("x"))
                yield pa.RecordBatch.from_pydict({"dimension": np.arange(len(total), dtype=np.int32), "total": total})

    sums = points.mapInArrow(run, "dimension int, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    return np.array([x.total for x in sorted(sums.collect())], np.int64)


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS, shift: int = SHIFT, count_copies: bool = True
) -> DataFrame:
    """One row for each usable row of ``vectors`` (vec_id, embedding) and component.

    ``whitened`` is the vector's value on the component, which has mean zero
    and variance one over the fit list, and is uncorrelated with the others.
    The fit list holds every usable vector, or with ``count_copies`` off each
    distinct grid vector once; ``n`` is its length. ``deviation`` is the sum
    over dimensions of (n * x - S)^2, where S is the list's sum;
    ``explained`` the component's share of the total variance;
    ``identity_error`` the largest error in the covariance of the result.

    Null vectors and those with null or non-finite entries are left out. All
    others must have one length. Repeated rows come back as often as they
    occur. Directions without variance give no component, so a table without
    two different vectors gives no rows.
    """
    spark = vectors.sparkSession

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [xxhash.xxh3_128_digest(x) for x in batch.column("x").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], names=["vec_id", "x", "key"])

    ids = vectors.select(F.col("vec_id").cast("long"), "embedding")
    rows = grid_vectors(ids, steps, shift).mapInArrow(keyed, "vec_id long, x binary, key binary")
    points = stored(rows.groupBy("key", "x").agg(F.count("*").alias("copies")))
    points = points.withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))
    size = F.octet_length("x")
    n, held, shortest, longest = points.agg(F.sum("weight"), F.sum("copies"), F.min(size), F.max(size)).first()
    if not n:
        return spark.createDataFrame([], RESULT)
    if shortest != longest:
        raise ValueError("the vectors differ in length")

    sums = _totals(points)
    # n * x - S is the same for numbers counted from the middle, and those stay small.
    middle = sums // n
    rest = sums - n * middle

    def deviations(batch: pa.RecordBatch) -> np.ndarray:
        return n * (matrix(batch.column("x")) - middle) - rest

    variances, directions = np.linalg.eigh(_scatter(points, lambda batch: deviations(batch) / n) / n)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_VARIANCE * max(variances.max(initial=0), 0)]
    projection = directions[:, order] / np.sqrt(variances[order])
    explained = (variances[order] / variances.sum()).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = deviations(batch)
                exact = apart if apart.shape[1] * float(np.abs(apart).max(initial=0)) ** 2 < 2**62 else apart.astype(object)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key"),
                        batch.column("copies"),
                        batch.column("weight"),
                        pa.array((exact * exact).sum(axis=1).tolist(), pa.decimal128(38, 0)),
                        pa.array([x.tobytes() for x in apart / n @ projection], pa.binary()),
                        pa.array((apart / n @ projection).tolist(), pa.list_(pa.float64())),
                    ],
                    names=["key", "copies", "weight", "deviation", "packed", "scores"],
                )

    done = stored(
        points.mapInArrow(project, "key binary, copies long, weight long, deviation decimal(38,0), packed binary, scores array<double>")
    )
    found = _scatter(done.select("weight", "packed"), lambda batch: matrix(batch.column("packed"), np.float64)) / n
    error = float(np.abs(found - np.eye(len(order))).max(initial=0))

    parts = partitions(spark)
    heavy = F.col("copies") > HEAVY * held
    split = done.where(heavy).select("key", F.lit(True).alias("heavy"))  # fewer than 1 / HEAVY rows
    part = F.when(F.col("heavy"), F.pmod(F.xxhash64("vec_id"), F.lit(parts))).otherwise(0).cast("int")
    dealt = rows.select("vec_id", "key").join(F.broadcast(split), "key", "left").select("vec_id", "key", part.alias("part"))
    copied = done.select(
        "key", "deviation", "scores", F.explode(F.when(heavy, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))).alias("part")
    )
    return (
        dealt.join(copied, ["key", "part"])
        .select("vec_id", "deviation", F.posexplode("scores").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.element_at(F.lit(explained).cast("array<double>"), F.col("at") + 1).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every row of ``embeddings``.

    ``deviation`` is a long here, and null where it doesn't fit one.
    """
    found = whiten(spark.read.parquet(table_path(folder, "embeddings")))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
