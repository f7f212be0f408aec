"""Connected components of a large edge list, with DataFrames.

Each node starts with its own ID as label. A round gives every node the
smallest label among itself and its neighbours, then jumps pointers (a node
takes its label's label), which shortens chains by half each round. Rounds
repeat until no label changes. Every round's labels are checkpointed to the
shared checkpoint folder, so lineage stays one round long and a lost
executor costs one round, not the whole computation. The edges of a node with
very many neighbours are worked on in several parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import heavy_keys, split_join
from shelfrank.session import stable


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): component is the smallest node ID of its component.

    Only nodes that appear in ``edges`` are returned. Node IDs must be
    comparable (numbers or strings).
    """
    both = stable(
        edges.select(F.col(src).alias("node"), F.col(dst).alias("nbr"))
        .unionByName(edges.select(F.col(dst).alias("node"), F.col(src).alias("nbr")))
        .where(F.col("node") != F.col("nbr"))
        .distinct()
    )
    hubs = heavy_keys(both, "nbr")
    labels = stable(both.groupBy("node").agg(F.least(F.min("nbr"), F.first("node")).alias("label")))
    while True:
        offered = split_join(both, labels.withColumnRenamed("node", "nbr"), "nbr", hubs).select("node", "label")
        merged = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = merged.join(parent, on="label", how="left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        jumped = stable(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), on="node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
