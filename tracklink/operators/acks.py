"""Submission acknowledgements: rejections, repeated confirmations, the item ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.functions import json_fields as J
from tracklink.operators.polling import ack_process_ids
from tracklink.operators.statuses import is_success


def with_rejection(acks: DataFrame) -> DataFrame:
    """Acks with ``process_id`` and ``reason``: no_answer, http_error, no_process_id or null."""
    with_ids = ack_process_ids(acks)
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("no_answer"))
        .when(~is_success(F.col("http_status")), F.lit("http_error"))
        .when(F.col("process_id").isNull(), F.lit("no_process_id"))
    )
    return with_ids.withColumn("reason", reason)


def rejected_submissions(acks: DataFrame) -> DataFrame:
    """Confirmations refused, unanswered or without a process id, with the server's message."""
    fields = J.fields_map(F.col("body"))
    return with_rejection(acks).where(F.col("reason").isNotNull()).select(
        "shop_key", "item_id", "parcel_number", "sent_at", "http_status", "reason",
        F.coalesce(fields.getItem("detail"), fields.getItem("title")).alias("detail"),
    )


def duplicate_submissions(acks: DataFrame) -> DataFrame:
    """(shop, item) pairs sent at two or more distinct times; exact repeats count once."""
    sends = acks.where(F.col("item_id").isNotNull()).select(
        "shop_key", "item_id", "sent_at", "parcel_number",
        is_success(F.col("http_status")).alias("ok"),
    )
    grouped = sends.groupBy("shop_key", "item_id").agg(
        F.count_distinct("sent_at").alias("sends"),
        F.array_sort(F.collect_set("parcel_number")).alias("parcel_numbers"),
        F.count_distinct(F.when(F.col("ok"), F.col("sent_at"))).alias("accepted"),
    )
    return grouped.where(F.col("sends") >= 2)


def latest_acks(acks: DataFrame) -> DataFrame:
    """Per (shop, item), the latest ack: latest ``sent_at``, ties to the greatest body (null least)."""
    last = acks.groupBy("shop_key", "item_id").agg(
        F.max(F.struct("sent_at", "body", "http_status")).alias("_a")
    )
    return ack_process_ids(
        last.select(
            "shop_key", "item_id",
            F.col("_a.sent_at").alias("sent_at"),
            F.col("_a.body").alias("body"),
            F.col("_a.http_status").alias("http_status"),
        )
    )


def item_ledger(shipments: DataFrame, acks: DataFrame, latest_status: DataFrame) -> DataFrame:
    """End-to-end state of every shipment: request, acknowledgement, process id, final status."""
    last = latest_acks(acks).select(
        "shop_key", "item_id", F.col("http_status").alias("ack_status"), "process_id",
        F.lit(True).alias("_acked"),
    )
    finals = latest_status.select(
        F.col("shop_key").alias("f_shop_key"),
        F.col("process_status_id").alias("f_id"),
        F.col("status").alias("final_status"),
    )
    joined = shipments.select("shop_key", "item_id", "parcel_number", "request_seq").join(
        last, ["shop_key", "item_id"], "left"
    )
    joined = joined.join(
        finals,
        (joined["shop_key"] == finals["f_shop_key"])
        & (joined["process_id"].try_cast("long") == finals["f_id"]),
        "left",
    )
    state = (
        F.when(F.col("_acked").isNull(), F.lit("not_sent"))
        .when(~is_success(F.col("ack_status")) | F.col("process_id").isNull(), F.lit("rejected"))
        .when(F.col("final_status") == "SUCCESS", F.lit("confirmed"))
        .when(F.col("final_status").isin("FAILURE", "TIMEOUT"), F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    return joined.select(
        "shop_key", "item_id", "parcel_number", "request_seq", "ack_status", "process_id",
        "final_status", state.alias("state"),
    )


def resend_candidates(ledger: DataFrame) -> DataFrame:
    """Shipments never sent, refused or failed that have a tracking number to send again."""
    return ledger.where(
        F.col("state").isin("not_sent", "rejected", "failed") & F.col("parcel_number").isNotNull()
    ).select("shop_key", "item_id", "parcel_number", "state")
