"""What is left to do for shipments after an interrupted or partly refused run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.operators.acks import with_rejection
from tracklink.operators.polling import DEFAULT_STATUS_URL
from tracklink.operators.requests import BATCH_SIZE
from tracklink.operators.sequencing import batch_of, number_within

#: Final statuses that leave the item unconfirmed.
FAILED = ("FAILURE", "TIMEOUT")


def item_processes(acks: DataFrame, latest_status: DataFrame) -> DataFrame:
    """The processes that accepted confirmations of an item started, with their latest ``status``.

    One row per (shop, item, process id), however often the answer is stored;
    ``first_sent_at`` is the earliest confirmation that gave the id.
    """
    processes = (
        with_rejection(acks)
        .where(F.col("reason").isNull())
        .groupBy("shop_key", "item_id", "process_id")
        .agg(F.min("sent_at").alias("first_sent_at"))
    )
    last = latest_status.select(
        F.col("shop_key").alias("l_shop_key"), F.col("process_status_id").alias("l_id"), "status"
    )
    same = (processes["shop_key"] == last["l_shop_key"]) & (processes["process_id"].try_cast("long") == last["l_id"])
    return processes.join(last, same, "left").drop("l_shop_key", "l_id")


def recovery_actions(
    shipments: DataFrame,
    processes: DataFrame,
    status_url: str = DEFAULT_STATUS_URL,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Per shipment without a successful process, its open processes to poll or one confirmation to send.

    A process is open until its latest status is final.  Only a shipment
    without any open process is sent again, so nothing is confirmed twice,
    and only if it has a tracking number.  ``seq`` numbers each shop's rows
    per action: sends in the order of the requests, polls by the time their
    process was started.
    """
    is_open = F.col("status").isNull() | ~F.col("status").isin("SUCCESS", *FAILED)
    outcome = processes.groupBy("shop_key", "item_id").agg(
        F.max(F.coalesce(F.col("status") == "SUCCESS", F.lit(False))).alias("confirmed"), F.max(is_open).alias("waiting")
    )
    unsettled = shipments.join(outcome, ["shop_key", "item_id"], "left").where(~F.coalesce("confirmed", F.lit(False)))
    nothing = F.lit(None)
    sends = unsettled.where(~F.coalesce("waiting", F.lit(False)) & F.col("parcel_number").isNotNull()).select(
        "shop_key", F.lit("send").alias("action"), "item_id", nothing.cast("string").alias("process_id"),
        F.col("body").alias("payload"), "request_seq", nothing.cast("timestamp_ntz").alias("first_sent_at"),
    )
    waiting = unsettled.where("waiting").select("shop_key", "item_id")
    polls = processes.where(is_open).join(waiting, ["shop_key", "item_id"]).select(
        "shop_key", F.lit("poll").alias("action"), "item_id", "process_id",
        F.concat(F.lit(status_url), "process_id").alias("payload"), nothing.cast("long").alias("request_seq"), "first_sent_at",
    )
    order = [F.col(name).asc_nulls_first() for name in ("request_seq", "first_sent_at", "process_id", "item_id")]
    numbered = number_within(sends.unionByName(polls), ["shop_key", "action"], order, "seq")
    return numbered.select(
        "shop_key", "action", "seq", batch_of(F.col("seq"), batch_size).alias("batch_no"), "item_id", "process_id", "payload"
    )
