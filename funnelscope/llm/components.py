"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.shared import keep


def components(links: DataFrame) -> DataFrame:
    """(node, label) of every linked node; the label is the component's smallest node.

    ``links`` has columns ``a`` and ``b``, in either direction. Every round a
    node takes the smallest label of its neighbours and then that label's own
    label, so labels travel ever longer ways. Neighbours are reduced before the
    shuffle; no component is ever gathered in one place.
    """
    edges = keep(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label"))
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        best = labels.join(near, labels["node"] == near["a"]).select("node", "label", F.least("label", "near").alias("best"))
        best = keep(best, "labels")
        if best.where("label <> best").isEmpty():
            return best.select("node", "label")
        onward = best.select(F.col("node").alias("best"), F.col("best").alias("next"))
        labels = best.select("node", "best").join(onward, "best", "left").select("node", F.least("best", "next").alias("label"))
