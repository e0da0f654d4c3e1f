"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctguard.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component): for each node of ``edges`` (a, b), the smallest node it is linked to.

    Every round each node takes the smallest label among its neighbours
    and then that label's own label, so a chain of n nodes needs about
    log2(n) rounds.  Labels are stored between rounds; joins therefore
    read stored tables on both sides, which lets Spark split a node that
    has very many edges.  Null ends and loops are ignored; an empty edge
    table gives an empty result.
    """
    # each edge is turned round as it comes: working ``edges`` out a second time could give other edges
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(edges.where("a <> b").select(F.inline(ways)).distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).select("a", "label")
        own = labels.select(F.col("node").alias("a"), "label", F.col("label").alias("old"))
        least = stored(
            own.unionByName(near, allowMissingColumns=True)
            .groupBy("a").agg(F.min("label").alias("label"), F.min("old").alias("old")),
            "least",
        )
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("upper"))
        new = stored(
            least.join(up, "label").select(F.col("a").alias("node"), F.least("label", "upper").alias("label"), "old"),
            "labels",
        )
        moved = new.where("label <> old").limit(1).count()
        labels = new.drop("old")
        if not moved:
            return labels.withColumnRenamed("label", "component")
