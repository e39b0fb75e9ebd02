"""Connected components of a table of links, without holding links on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.storage import stored


def components(links: DataFrame, folder: str, name: str = "components") -> DataFrame:
    """Return ``(node, component)`` for every node of ``links (a, b)``.

    ``component`` is the smallest node that can be reached. Each round takes the smallest
    label among a node's neighbours and then the label of that label, so the number of
    rounds grows with the logarithm of a component's diameter; every round is a stored table.
    A table without links gives no rows.
    """
    both = stored(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(),
        folder, f"{name}-links",
    )
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")
    )
    step = 0
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label")
        )
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        labels = stored(
            lower.join(jump, "label").select(
                "node", F.least("label", "next").alias("component"), "before"
            ),
            folder, f"{name}-{step}",
        )
        if labels.where("component <> before").isEmpty():
            return labels.select("node", "component")
        labels = labels.drop("before")
        step += 1
