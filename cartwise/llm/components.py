"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm import tables


def connected_components(links: DataFrame, one: str, two: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all linked nodes.

    Every round, each node takes the smallest component among its neighbours
    and then the component of that one, which halves the way to go; it ends
    when nothing changes.
    """
    edges = links.select(F.col(one).alias("node"), F.col(two).alias("next"))
    edges = tables.stored(edges.unionByName(edges.select(F.col("next").alias("node"),
                                                         F.col("node").alias("next"))).distinct(),
                          "edges")
    labels = edges.groupBy("node").agg(F.least("node", F.min("next")).alias("component"))
    labels = tables.stored(labels, "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("node", "next"), "next").groupBy("node").agg(
            F.min("component").alias("near"))
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("further"))
        moved = tables.stored(hooked.join(jump, "to").select(
            "node", F.col("further").alias("component"), (F.col("further") != F.col("old"))
            .alias("changed")), "labels")
        labels = moved.drop("changed")
        if moved.filter("changed").isEmpty():
            return labels
