"""Connected components over (node, group) links, by propagating the smallest label.

Two nodes are connected when they share a group value, directly or through chains. Rows
per round grow with the links, never with pairs of nodes, so a group shared by very many
nodes costs one aggregate and not its square. Each round gives every group the smallest
label among its nodes, every node the smallest label among its groups, and then lets each
node take its label's own label (pointer jumping), so the rounds grow with the logarithm
of the longest chain. Labels are checkpointed each round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.session import checkpoint_root


def shared_links(links: DataFrame, node: str, group: str) -> DataFrame:
    """Links whose group value is held by two or more different nodes; only these connect.

    The per-group aggregate combines map-side, so a very common value costs one partial
    row per task.
    """
    shared = links.groupBy(group).agg(F.min(node).alias("_low"), F.max(node).alias("_high"))
    return links.join(shared.where("_low <> _high").select(group), group, "left_semi")


def component_labels(links: DataFrame, node: str, group: str) -> DataFrame:
    """(node, label): the smallest node reachable through shared groups, itself included.

    Nodes that share no group are absent; their label is their own value.
    """
    checkpoint_root(links.sparkSession)
    links = shared_links(links, node, group).checkpoint()
    labels = links.select(node).distinct().withColumn("label", F.col(node))
    while True:
        group_labels = links.join(labels, node).groupBy(group).agg(F.min("label").alias("_group_label"))
        proposed = links.join(group_labels, group).groupBy(node).agg(F.min("_group_label").alias("_proposed"))
        targets = labels.select(F.col(node).alias("_nearest"), F.col("label").alias("_next"))
        updated = (
            labels.join(proposed, node)
            .withColumn("_nearest", F.least("label", "_proposed"))
            .join(targets, "_nearest")
            .select(node, F.least("_nearest", "_next").alias("label"), (F.col("_nearest") < F.col("label")).alias("_moved"))
            .checkpoint()
        )
        labels = updated.select(node, "label")
        if updated.where("_moved").isEmpty():
            return labels
