"""Connected groups of a bipartite graph (ids linked through shared values).

Every row (id, value) links an id node to a value node.  Groups are the
connected parts.  Labels start as each id itself; each round takes, per
value, the least label of its ids, then, per id, the least label of its
values, and then jumps: every id takes the label of its label (a label is
always an id of the same group).  Labels only fall, and the loop ends when a
round changes none, so chains of any length are followed; the jump makes a
chain of length n settle in about log n rounds instead of n.  Each round is
two grouped minimums (partial aggregation keeps a hot value cheap) and three
joins.  The least label per value is checkpointed, so that both sides of its join
come straight from a shuffle and AQE can split a value that very many ids share.
The labels before the jump are cached, since the jump reads them
twice; the labels after it are checkpointed to the shared folder every round,
so lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def connected_labels(edges: DataFrame, node: str, value: str) -> DataFrame:
    """(node, label): label is the least ``node`` connected to it.

    ``edges`` holds (node, value) rows; rows with a NULL value link nothing,
    but their node still appears (as a group of its own if it has no other
    link).  NULL nodes are ignored.
    """
    shared_dir(edges.sparkSession)
    links = (
        edges.where(F.col(node).isNotNull() & F.col(value).isNotNull())
        .select(node, value)
        .distinct()
        .checkpoint(eager=True)
    )
    labels = (
        edges.where(F.col(node).isNotNull())
        .select(node)
        .distinct()
        .select(node, F.col(node).alias("label"))
        .checkpoint(eager=True)
    )
    while True:
        by_value = links.join(labels, node).groupBy(value).agg(F.min("label").alias("value_label")).checkpoint()
        offered = links.join(by_value, value).groupBy(node).agg(F.min("value_label").alias("offered"))
        updated = (
            labels.join(offered, node, "left")
            .select(
                node,
                F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label"),
                (F.col("offered") < F.col("label")).alias("_changed"),
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        via = updated.select(F.col(node).alias("_via"), F.col("label").alias("_via_label"))
        jumped = (
            updated.join(via, F.col("label") == F.col("_via"), "left")
            .select(
                node,
                F.least(F.col("label"), F.coalesce(F.col("_via_label"), F.col("label"))).alias("label"),
                (F.col("_changed") | F.coalesce(F.col("_via_label") < F.col("label"), F.lit(False))).alias("_changed"),
            )
            .checkpoint(eager=True)
        )
        updated.unpersist()
        changed = jumped.where(F.col("_changed")).limit(1).count()
        labels = jumped.drop("_changed")
        if changed == 0:
            return labels
