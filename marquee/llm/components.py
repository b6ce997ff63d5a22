"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import store


def connected_components(spark: SparkSession, links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    `links` holds undirected links in columns `a` and `b` of one orderable
    type. Returns (node, component) for the nodes that occur in a link with
    another node; rows with a null end and self-links are ignored, repeated
    links count once, and no links give an empty table.

    Each round takes the smallest label among the neighbours, passes it to
    the node's current label as well, and then follows the label's own label,
    so long chains need a number of rounds that grows with the logarithm of
    their length. A node with very many links is reduced by partial minima.
    """
    pairs = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    edges = store(spark, pairs.union(pairs.select("v", "u")).distinct(), "links")
    labels = store(spark, edges.groupBy(F.col("u").alias("node"))
                   .agg(F.min("v").alias("near"))
                   .select("node", F.least("node", "near").alias("label")), "labels")
    while True:
        near = (edges.join(labels.select(F.col("node").alias("v"), "label"), "v")
                .groupBy(F.col("u").alias("node")).agg(F.min("label").alias("near")))
        seen = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("low"))
        offers = seen.select("node", F.col("low").alias("offer"), F.col("label").alias("old")).union(
            seen.where("low < label").select(F.col("label").alias("node"), F.col("low").alias("offer"),
                                             F.lit(None).cast(labels.schema["label"].dataType)))
        hooked = offers.groupBy("node").agg(F.min("offer").alias("label"), F.max("old").alias("old"))
        jump = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        step = store(spark, hooked.join(jump, "label", "left")
                     .select("node", F.coalesce("next", "label").alias("label"), "old"), "labels")
        labels = step.select("node", "label")
        if step.where("label <> old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
