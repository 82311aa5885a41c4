"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.expressions import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Each round gives a node the smallest label among its neighbours, then that
    label's own label, so the distance covered about doubles. Groups that hang on
    one node, however many, take two or three rounds. Minima are partly taken
    before each shuffle, which spares the task that gets a node with many links.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        nearest = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("nearest"))
        )
        reached = labels.join(nearest, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "nearest").alias("component")
        )
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = stored(
            reached.join(further, "component", "left").select(
                "node", "before", F.least("component", "next").alias("component")
            )
        )
        labels = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return labels
