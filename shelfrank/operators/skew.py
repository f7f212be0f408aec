"""Joins on keys of which a few hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is split if it has more rows than this, and more than this share of all.
ROWS = 10_000
SHARE = 0.001


def heavy_keys(rows: DataFrame, key: str) -> list:
    """The keys worth splitting: fewer than 1 / ``SHARE``, however many rows there are."""
    least = max(ROWS, SHARE * rows.count())
    return [x[0] for x in rows.groupBy(key).count().where(F.col("count") > least).select(key).collect()]


def split_join(many: DataFrame, few: DataFrame, key: str, heavy: list) -> DataFrame:
    """Inner join on ``key`` in which no task gets all rows of a ``heavy`` key.

    The rows of ``many`` with such a key are dealt to as many parts as the
    session has shuffle partitions; the rows of ``few`` are copied to each.
    Spark judges the copies by the size of ``few`` alone, so they are merged,
    never broadcast.
    """
    if not heavy:
        return many.join(few, key)
    parts = int(many.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    split = F.col(key).isin(heavy)
    dealt = many.withColumn("_part", F.when(split, F.pmod(F.xxhash64(*many.columns), F.lit(parts))).otherwise(0).cast("int"))
    all_parts = F.when(split, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    copied = few.withColumn("_part", F.explode(all_parts))
    return dealt.join(copied.hint("merge"), [key, "_part"]).drop("_part")
