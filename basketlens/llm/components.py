"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import stored


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as `node`, `label`, for edges `a`, `b` between 64-bit nodes.

    Each round every node takes the smallest label around it and then that label's own label, so labels travel in
    leaps. Rounds go on until no label changes; a node with many edges only ever receives one value per task.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("label"))
    changed = True
    while changed:
        labels = stored(labels, "labels")
        near = (both.join(labels, both["a"] == labels["node"]).groupBy(F.col("b").alias("node")).agg(F.min("label").alias("near")))
        moved = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        roots = labels.select(F.col("node").alias("label"), F.col("label").alias("root"))
        following = stored(moved.join(roots, "label").select("node", "old", F.least("label", "root").alias("label")), "labels")
        changed = bool(following.filter("label < old").take(1))
        labels = following.select("node", "label")
    return labels
