"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.llm.store import save


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): its component's smallest node.

    In each step nodes take the smallest label among their neighbours, and then
    the label of their label, so that long chains shrink quickly.
    """
    both = save(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = save(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "labels")
    while True:
        heard = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("heard"))
        told = labels.join(heard, "node").select("node", "root", F.least("root", "heard").alias("next"))
        jumped = told.join(labels.select(F.col("node").alias("next"), F.col("root").alias("further")), "next").select("node", F.least("next", "further").alias("root"), (F.least("next", "further") != F.col("root")).alias("moved"))
        after = save(jumped, "labels")
        if after.where("moved").isEmpty():
            return after.select("node", "root")
        labels = after.select("node", "root")
