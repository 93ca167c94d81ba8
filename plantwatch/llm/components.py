"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plantwatch.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of ``edges``
    (columns ``a`` and ``b``, long).

    Each pass takes the smallest label among the neighbours and then the label of that
    label, so paths halve; every pass is written to the shared checkpoint folder.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels.node == near.a)
                 .select("node", F.col("component").alias("before"),
                         F.least("component", "near").alias("label")))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved = materialize(lower.join(jump, "label").select(
            "node", "before", F.least("label", "next").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("before <> component").isEmpty():
            return labels
