"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of a link ``a``, ``b``.

    Every node takes the smallest label among its neighbours and then the label
    of that label, which halves long chains each time; each round is written to
    the shared folder.
    """
    both = materialize(
        links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links"
    )
    labels = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")),
        "components",
    )
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("offered"))
        )
        lowered = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "offered").alias("via")
        )
        targets = labels.select(F.col("node").alias("via"), F.col("component").alias("onward"))
        after = materialize(
            lowered.join(targets, "via").select("node", "old", F.least("via", "onward").alias("component")),
            "components",
        )
        labels = after.select("node", "component")
        if after.where("old != component").isEmpty():
            return labels
