"""Connected components of a bipartite membership table by label propagation.

Nodes of one kind (say roads) are connected when they share a member of the
other kind (a link).  Labels flow node -> member -> node as minimum labels, and
every node then takes over the label of its label, so that the distance a label
travels grows with each round.  No node pairs are ever materialised.  The rounds
end when nothing changes, after about the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.sources.outputs import ensure_checkpoint_dir


def connected_components(membership: DataFrame, node: str, member: str) -> DataFrame:
    """Return ``node, component_id, component_size``; component_id is the smallest node id."""
    ensure_checkpoint_dir(membership.sparkSession)
    edges = membership.select(F.col(node).alias("node"), F.col(member).alias("member")).distinct().checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        member_labels = edges.join(labels, "node").groupBy("member").agg(F.min("label").alias("label"))
        proposed = edges.join(member_labels, "member").groupBy("node").agg(F.min("label").alias("new"))
        nearer = proposed.join(labels, "node").checkpoint()
        further = nearer.select(F.col("node").alias("new"), F.col("new").alias("next"))
        updated = nearer.join(further, "new", "left").select(
            "node",
            F.least("new", F.coalesce("next", "new")).alias("label"),
            (F.least("new", F.coalesce("next", "new")) < F.col("label")).alias("changed"),
        ).checkpoint()
        labels = updated.select("node", "label")
        if updated.where("changed").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(node), F.col("label").alias("component_id"), "component_size"
    )
