"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.joins import broadcast_if_small
from ledgerwise.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b); the component is its smallest node.

    In every pass a node takes the smallest label around it and then the label of
    that label, so long chains shrink by halves.  Labels are aggregated before each
    shuffle (a node with very many edges makes one row per task), and each pass ends
    in a checkpoint that survives lost executors.  Labels are broadcast only within a
    counted bound; beyond it the joins shuffle, and adaptive execution splits the
    partition of a very large component.
    """
    checkpoint_root(edges.sparkSession)
    turned = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = edges.where("a <> b").select(turned.alias("edge")).select("edge.*").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        known = broadcast_if_small(labels, written=True)
        near = both.join(known.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearest = near.join(known, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        further = known.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved = nearest.join(further, "label").select("node", "old", F.least("label", "next").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
