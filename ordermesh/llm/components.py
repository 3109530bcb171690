"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.sources.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it is connected with.

    Each step takes the smallest label among neighbours and then that label's own label, so the
    number of steps grows with the logarithm of a chain's length. Every step is written to shared
    storage. Nodes are integers, not null.
    """
    both = cut_lineage(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        near = labels.join(near, labels["node"] == near["a"]).select("node", "component", F.least("near", "component").alias("near"))
        own = labels.select(F.col("node").alias("near"), F.col("component").alias("own"))
        step = cut_lineage(near.join(own, "near").select("node", F.col("own").alias("component"), (F.col("own") < F.col("component")).alias("changed")), "labels")
        labels = step.select("node", "component")
        if step.where("changed").isEmpty():
            return labels
