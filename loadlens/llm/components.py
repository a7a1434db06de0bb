"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.tables import save


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each node of the links (a, b) can reach: node, component.

    Every round each node takes the least label among itself and its neighbours, then the label
    of that label, so the number of rounds grows with the logarithm of the longest chain. Nothing
    but the number of changed labels reaches the driver. Rows with a null side are ignored.
    """
    links = links.where("a is not null and b is not null and a <> b").select(
        F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")
    )
    both = save(links.union(links.select("b", "a")).distinct().toDF("node", "next"), "links")
    labels = save(both.groupBy("node").agg(F.least("node", F.min("next")).alias("component")), "labels")
    while True:
        beside = labels.select(F.col("node").alias("next"), "component")
        lower = both.join(beside, "next").groupBy("node").agg(F.min("component").alias("near"))
        hop = labels.select(F.col("node").alias("least"), F.col("component").alias("far"))
        moved = (
            labels.join(lower, "node")
            .withColumn("least", F.least("component", "near"))
            .join(hop, "least")
            .select("node", F.least("least", "far").alias("component"), (F.least("least", "far") < F.col("component")).alias("changed"))
        )
        moved = save(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
