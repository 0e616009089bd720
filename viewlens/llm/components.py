"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.common import sized, stored


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a, b``) with the least node it can reach: ``node, label``.

    Each round takes the least label among a node's neighbours and then the label of that
    label, so distances to the least node shrink by powers of two. Labels are stored after
    each round. No edges give no rows.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct()
    both = stored(spark, both, "graph")
    labels = stored(spark, both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(sized(labels.withColumnRenamed("node", "b")), "b").groupBy(F.col("a").alias("node"))
        near = near.agg(F.min("label").alias("near"))
        moved = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        ahead = labels.select(F.col("node").alias("next"), F.col("label").alias("ahead"))
        moved = moved.join(sized(ahead), "next").select("node", F.col("label").alias("old"), F.least("next", "ahead").alias("label"))
        moved = stored(spark, moved, "labels")
        labels = moved.select("node", "label")
        if moved.filter("old <> label").isEmpty():
            return labels
