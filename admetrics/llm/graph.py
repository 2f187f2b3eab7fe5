"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admetrics.llm.tables import stored


def components(edges: DataFrame, name: str) -> DataFrame:
    """(node, component) for every node of the undirected `edges` (a, b): the least node that it reaches.

    Each step takes the least label among the neighbours, then the label's own label, so labels
    travel twice as far every time. Every step ends in a stored table.
    """
    spark = edges.sparkSession
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(spark, edges.select(F.inline(ways)).distinct(), f"{name}_edges")  # computes `edges` once
    labels = stored(spark, both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("component")), f"{name}_labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("least"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "least").alias("component"))
        own = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = stored(spark, lower.join(own, "component").select(
            "node", "before", F.least("component", "further").alias("component")), f"{name}_labels")
        labels = after.select("node", "component")
        if after.where("component < before").isEmpty():
            return labels
