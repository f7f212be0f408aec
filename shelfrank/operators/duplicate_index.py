"""Near copies of new documents among all earlier ones, with a stored index.

The index holds, for each batch of documents, its distinct fingerprints under
every key of the pigeonhole index (see ``shelfrank.operators.simhash``), with
the number of documents that have them and the first of these. It is stored in
folders by batch and by a number derived from the key, so a new batch reads
only the folders that its own keys lead to. A batch that is delivered again
replaces its own part and looks only at the batches before it: nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.simhash import DOC_KEY, MAX_DISTANCE, _bigint_sql, _first_shared_key_sql, block_key_masks
from shelfrank.session import folder_exists, stable

# Folders of the index's keys in each batch.
FOLDERS = 64
INDEX = (
    "key_no int, key long, fingerprint long, documents long, first struct<file_name: string, line_no: long>, batch int, folder int"
)


def _keyed(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """One row for each fingerprint and index key, with the folder it belongs to."""
    keys = ", ".join(f"fingerprint & {_bigint_sql(m)}" for m in masks)
    rows = fingerprints.selectExpr("*", f"posexplode(array({keys})) AS (key_no, key)")
    return rows.withColumn("folder", F.pmod(F.xxhash64("key_no", "key"), F.lit(FOLDERS)).cast("int"))


def _neighbours(new: DataFrame, known: DataFrame, masks: list[int], distance: int) -> DataFrame:
    """Pairs of a new fingerprint and a known one within ``distance``, each once."""
    other = known.withColumnRenamed("fingerprint", "near")
    diff = "fingerprint ^ near"
    met = new.select("fingerprint", "key_no", "key", "folder").join(other, ["folder", "key_no", "key"])
    return met.where(f"bit_count({diff}) <= {int(distance)} AND {_first_shared_key_sql(diff, masks)} = key_no").selectExpr(
        "fingerprint", "near", "documents", f"struct(bit_count({diff}) AS distance, batch, first) AS nearest"
    )


def _earlier_in_batch(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each document and near fingerprint of its batch, how many earlier documents have it.

    Documents are counted within their file first, then whole files are added
    up, so that the copies of one text are counted in as many parts as they
    have files.
    """
    pair = ["fingerprint", "near"]
    asking = docs.join(pairs.select(*pair), "fingerprint").withColumn("counts", F.lit(0))
    counted = docs.withColumnRenamed("fingerprint", "near").join(pairs.select(*pair), "near").withColumn("counts", F.lit(1))
    rows = asking.unionByName(counted)
    in_file = Window.partitionBy(*pair, "file_name").orderBy("line_no", "counts").rowsBetween(Window.unboundedPreceding, 0)
    files = rows.groupBy(*pair, "file_name").agg(F.sum("counts").alias("in_file"))
    before = F.sum("in_file").over(Window.partitionBy(*pair).orderBy("file_name")) - F.col("in_file")
    return (
        rows.withColumn("so_far", F.sum("counts").over(in_file))
        .where("counts = 0")
        .join(files.select(*pair, "file_name", before.alias("before")), [*pair, "file_name"])
        .select(*DOC_KEY, *pair, (F.col("so_far") + F.col("before")).alias("documents"))
    )


def check_batch(fingerprints: DataFrame, index: str, batch: int, distance: int = MAX_DISTANCE) -> DataFrame:
    """Near copies of each document of a batch among all earlier ones; the batch joins the index.

    ``fingerprints`` has (file_name, line_no, fingerprint), each document
    once. Documents of lower batches are earlier, and in the same batch those
    with a smaller (file_name, line_no). Returns (file_name, line_no, batch,
    matches, match_file, match_line, distance): the number of earlier
    documents within ``distance``, and the nearest of them, ties going to the
    earliest.
    """
    spark, masks = fingerprints.sparkSession, block_key_masks(distance, distance + 3)
    docs = stable(fingerprints.select(*DOC_KEY, "fingerprint"))
    groups = docs.groupBy("fingerprint").agg(F.count("*").alias("documents"), F.min(F.struct(*DOC_KEY)).alias("first"))
    keyed = stable(_keyed(groups, masks).withColumn("batch", F.lit(batch)))

    own = stable(_neighbours(keyed, keyed, masks, distance))  # read three times below
    here = _earlier_in_batch(docs, own).join(own.drop("documents"), ["fingerprint", "near"])
    found = here.where("documents > 0").select(*DOC_KEY, "documents", "nearest")
    if folder_exists(spark, index):
        folders = [x.folder for x in keyed.select("folder").distinct().collect()]
        stored = spark.read.schema(INDEX).parquet(index).where((F.col("batch") < batch) & F.col("folder").isin(folders))
        earlier = _neighbours(keyed, stored, masks, distance)
        earlier = earlier.groupBy("fingerprint").agg(F.sum("documents").alias("documents"), F.min("nearest").alias("nearest"))
        found = found.unionByName(docs.join(earlier, "fingerprint").select(*DOC_KEY, "documents", "nearest"))
    best = found.groupBy(*DOC_KEY).agg(F.sum("documents").alias("matches"), F.min("nearest").alias("nearest"))
    result = stable(
        docs.join(best, list(DOC_KEY), "left").select(
            *DOC_KEY,
            F.lit(batch).alias("batch"),
            F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
            F.col("nearest.first.file_name").alias("match_file"),
            F.col("nearest.first.line_no").alias("match_line"),
            F.col("nearest.distance").cast("int").alias("distance"),
        )
    )
    entries = keyed.drop("batch").repartition("folder").sortWithinPartitions("folder", "key_no", "key")
    entries.write.mode("overwrite").partitionBy("folder").parquet(f"{index}/batch={batch}")
    return result
