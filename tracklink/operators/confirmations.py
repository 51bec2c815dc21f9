"""Confirmations held against the carrier's manifests: the number sent, and what was known at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.operators.acks import with_rejection
from tracklink.operators.matching import first_per_key
from tracklink.operators.orders import item_order_numbers
from tracklink.operators.parcels import classify_rows

SENT = ["shop_key", "item_id", "parcel_number"]


def _same(left: DataFrame, right: DataFrame, columns: list[str], prefix: str):
    """Equality of the given columns with their prefixed copies, nulls included."""
    condition = F.lit(True)
    for name in columns:
        condition &= left[name].eqNullSafe(right[prefix + name])
    return condition


def confirmation_audit(acks: DataFrame, order_items: DataFrame, rows: DataFrame) -> DataFrame:
    """Whether the tracking number of each accepted confirmation is on a parcel of the item's order.

    ``no_number``: none was sent; ``unlisted``: no manifest line has it;
    ``right``: a line of one of the item's orders has it; ``unreadable``: no
    line with it has a usable order number; else ``other_order``.
    """
    sent = (
        with_rejection(acks).where(F.col("reason").isNull() & F.col("item_id").isNotNull())
        .groupBy(*SENT).agg(F.min("sent_at").alias("first_sent_at"))
    )
    lines = classify_rows(rows).where("parcel_number is not null").select("parcel_number", "order_id").distinct()
    numbers = lines.groupBy("parcel_number").agg(F.max(F.col("order_id").isNotNull()).alias("readable"))
    orders = item_order_numbers(order_items).select("item_id", "order_id")
    right = sent.join(lines, "parcel_number").join(orders, ["item_id", "order_id"], "left_semi").select(*SENT).distinct()
    judged = sent.join(numbers, "parcel_number", "left").join(right.withColumn("right", F.lit(True)), SENT, "left")
    verdict = (
        F.when(F.col("parcel_number").isNull(), "no_number")
        .when(F.col("readable").isNull(), "unlisted")
        .when(F.col("right"), "right")
        .when(~F.col("readable"), "unreadable")
        .otherwise("other_order")
    )
    return judged.select(*SENT, "first_sent_at", verdict.alias("verdict"))


def parcel_known_at_send(acks: DataFrame, order_items: DataFrame, parcels: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The parcel last listed for an item's orders when each confirmation was sent.

    A parcel is listed for an order by the first line that has both; repeated
    exports do not list it again.  ``latest``: the number sent is the last one
    listed by then; ``earlier``: an earlier one; ``not_listed``: none of them;
    ``none_listed``: nothing was listed yet.
    """
    keys = [*SENT, "sent_at"]
    sends = acks.where(F.col("item_id").isNotNull()).select(*keys).distinct()
    line = [F.col("arrived_at"), F.col("file_name"), F.col("line_no")]
    listed = first_per_key(
        parcels.where("parcel_number is not null").join(arrivals, "file_name"),
        ["order_id", "parcel_number"], line, ["arrived_at", "file_name", "line_no"],
    ).withColumnRenamed("parcel_number", "listed_number")
    orders = item_order_numbers(order_items).select("item_id", "order_id").distinct()
    known = (
        sends.join(orders, "item_id").join(listed, "order_id").where(F.col("arrived_at") <= F.col("sent_at"))
        .groupBy(*(F.col(name).alias(f"k_{name}") for name in keys))
        .agg(
            F.max(F.struct(*line, "listed_number")).alias("last"),
            F.max(F.coalesce(F.col("listed_number") == F.col("parcel_number"), F.lit(False))).alias("has_number"),
        )
    )
    verdict = (
        F.when(F.col("last").isNull(), "none_listed")
        .when(F.col("parcel_number") == F.col("last.listed_number"), "latest")
        .when(F.col("has_number"), "earlier")
        .otherwise("not_listed")
    )
    return sends.join(known, _same(sends, known, keys, "k_"), "left").select(
        *keys, F.col("last.listed_number").alias("listed_number"), F.col("last.arrived_at").alias("listed_at"), verdict.alias("verdict")
    )
