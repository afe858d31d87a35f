"""Connected components of a graph that lies in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.corpus import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for all nodes of ``edges`` (a, b).

    Each round gives a node the smallest label around it and then that label's own label, so
    the rounds grow with the logarithm of a component's width. Each round is stored as a table, whose size tells Spark
    whether to join it by a shuffle; a small graph then needs few of them.
    """
    both = stored(edges.select("a", "b").unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("label")), "labels")
    while True:
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(
            F.min("label").alias("low"))
        lower = labels.join(around, F.col("node") == F.col("a")).select(
            "node", F.least("label", "low").alias("near"), F.col("label").alias("old"))
        target = lower.select(F.col("node").alias("near"), F.col("near").alias("far"))
        new = stored(lower.join(target, "near").select(
            "node", F.least("near", "far").alias("label"), "old"), "labels")
        labels = new.select("node", "label")
        if new.where(F.col("label") != F.col("old")).isEmpty():
            return labels
