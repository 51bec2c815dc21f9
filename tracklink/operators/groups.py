"""Consolidated shipment groups: orders connected through shared parcel numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.session import checkpoint_root


def _least_per_order(*proposals: DataFrame) -> DataFrame:
    """Union of (order_id, group_id) proposals reduced to the least label per order."""
    merged = proposals[0]
    for other in proposals[1:]:
        merged = merged.unionByName(other)
    return merged.groupBy("order_id").agg(F.min("group_id").alias("group_id"))


def consolidated_order_groups(parcels: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Label every order with the smallest order id reachable through shared parcel numbers.

    Connected components of the bipartite order-parcel graph.  Every label is
    an order id of the same component and never larger than its order, so
    the labels form a forest of pointers to smaller orders.  Each round

    * gives every parcel the least label of its orders and proposes that to
      each of its orders (one hop of min-label propagation),
    * hooks the order a label points to onto the same proposal, so a whole
      tree moves at once, and
    * replaces every label by its label's label (pointer jumping), halving
      the depth of the trees.

    Labels only decrease, so the loop ends; it stops once a round changes no
    label, when every component carries its least order id.  Pointer
    jumping makes the number of rounds grow with the logarithm of a chain's
    length rather than with the length itself, and no round limit is needed
    (``max_rounds`` only guards against runaway jobs when set).  All steps
    are joins and partial ``min`` aggregations: a parcel shared by very many
    orders, or a group holding a third of all orders, is reduced on the map
    side before its shuffle.  Each round's labels are checkpointed to the
    shared checkpoint folder to cut the lineage.
    """
    checkpoint_root(parcels.sparkSession)
    edges = (
        parcels.where(F.col("parcel_number").isNotNull() & F.col("order_id").isNotNull())
        .select("order_id", "parcel_number")
        .distinct()
        .checkpoint()
    )
    labels = edges.select("order_id").distinct().withColumn("group_id", F.col("order_id")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        parcel_labels = edges.join(labels, "order_id").groupBy("parcel_number").agg(
            F.min("group_id").alias("p_group")
        )
        proposed = edges.join(parcel_labels, "parcel_number").groupBy("order_id").agg(
            F.min("p_group").alias("proposal")
        )
        with_proposal = labels.join(proposed, "order_id")
        hooked = _least_per_order(
            labels,
            proposed.select("order_id", F.col("proposal").alias("group_id")),
            # The order a label points to adopts the proposal as well.
            with_proposal.where(F.col("proposal") < F.col("group_id")).select(
                F.col("group_id").alias("order_id"), F.col("proposal").alias("group_id")
            ),
        )
        parent = hooked.select(F.col("order_id").alias("_parent"), F.col("group_id").alias("_grand"))
        jumped = (
            hooked.join(parent, F.col("group_id") == F.col("_parent"), "left")
            .select("order_id", F.least("group_id", F.coalesce("_grand", "group_id")).alias("group_id"))
        )
        updated = (
            jumped.join(labels.select("order_id", F.col("group_id").alias("_before")), "order_id")
            .select("order_id", "group_id", (F.col("group_id") < F.col("_before")).alias("_changed"))
            .checkpoint()
        )
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if not changed:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"order groups did not settle within {max_rounds} rounds")
    grouped = labels.join(edges, "order_id").groupBy("group_id").agg(
        F.count_distinct("order_id").alias("group_orders"),
        F.count_distinct("parcel_number").alias("group_parcels"),
    )
    return labels.join(grouped, "group_id").select("order_id", "group_id", "group_orders", "group_parcels")
