"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)`` (two long columns).

    ``component`` is the smallest node id reachable. Each round, a node takes
    the smallest label among its neighbours and then the label of that label,
    so labels travel along paths of doubling length. Edges and labels stay in
    tables on shared storage; only one number a round reaches the driver.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")))
    before = None
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        hooked = written(
            labels.join(near, labels.node == near.a).select("node", F.least("component", "near").alias("component"))
        )
        up = hooked.select(F.col("node").alias("component"), F.col("component").alias("above"))
        labels = written(hooked.join(up, "component").select("node", F.col("above").alias("component")))
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
