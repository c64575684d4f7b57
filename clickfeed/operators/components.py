"""Connected components of nodes that share attributes, by label propagation.

The graph is kept as (node, attribute) edges, linear in the input; pairs of nodes
are never formed, so an attribute shared by a huge number of nodes costs as much as
its edges and not their square.  Every node starts with its own name as label;
each round every attribute takes the smallest label of its nodes, every node the
smallest label of its attributes, and then each node jumps to the label of its
label (pointer jumping).  Rounds repeat until no label changes; labels end as the
smallest node of each component.  Each round is checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeed.session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         attr: str = "attr") -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has the column ``node``; ``edges`` has ``node`` and ``attr``.  Returns
    ``node`` and ``component``.
    """
    e = cut_lineage(edges.select(node, attr).distinct(), "component_edges")
    labels = nodes.select(node).distinct().withColumn("label", F.col(node))
    first = True
    while True:
        if first:
            # Every label starts as the node itself: no join needed in the first round.
            attr_min = e.groupBy(attr).agg(F.min(node).alias("_al"))
            first = False
        else:
            attr_min = e.join(labels, node).groupBy(attr).agg(F.min("label").alias("_al"))
        node_min = e.join(attr_min, attr).groupBy(node).agg(F.min("_al").alias("_nl"))
        stepped = (labels.join(node_min, node, "left")
                   .select(node, F.col("label").alias("_old"),
                           F.least("label", F.coalesce("_nl", "label")).alias("label")))
        parent = stepped.select(F.col(node).alias("_p"), F.col("label").alias("_pl"))
        jumped = (stepped.join(parent, stepped["label"] == parent["_p"], "left")
                  .select(node, "_old", F.least("label", F.coalesce("_pl", "label")).alias("label")))
        jumped = cut_lineage(jumped, "component_labels")
        changed = jumped.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.drop("_old")
        if not changed:
            break
    return labels.withColumnRenamed("label", "component")
