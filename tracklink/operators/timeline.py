"""The history of open items over all sources, as one ordered list of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklink.operators.polling import ack_process_ids
from tracklink.operators.statuses import successful, with_fields

#: Kinds of events, in the order in which they follow each other at the same time.
EVENTS = ("placed", "listed", "sent", "answered")
ITEM = ["shop_key", "item_id"]
#: Input rows for each partition of the joins, so that a task's share does not grow with the tables.
ROWS_PER_PARTITION = 200_000


def _events(rows: DataFrame, event: str, happened_at: str, detail: Column) -> DataFrame:
    return rows.select(
        *ITEM, F.lit(EVENTS.index(event)).alias("kind"), F.col(happened_at).alias("happened_at"), detail.cast("string").alias("detail")
    )


def _zip_key(zip_column: str) -> Column:
    """The exact zip as a key that is never null, so that two missing zips are equal."""
    return F.coalesce(F.concat(F.lit("="), zip_column), F.lit("")).alias("zip_key")


def shipment_timeline(
    open_items: DataFrame, parcels: DataFrame, arrivals: DataFrame, acks: DataFrame, status_responses: DataFrame, input_rows: int
) -> DataFrame:
    """Number each open item's distinct events: placed, listed by the carrier, confirmed, answered.

    ``acks`` holds the confirmations of all runs.  A parcel is listed for an
    item when order number and zip agree; repeated lines of a file are one
    event, so they are reduced before they meet the items.  An answer belongs
    to the items whose confirmations gave its process id.

    ``input_rows`` is about how many rows all tables have together.  The joins get
    partitions in proportion: left to their size in bytes, sorted keys compress so
    well that millions of rows meet in one task.
    """
    partitions = 1 + input_rows // ROWS_PER_PARTITION
    items = open_items.select(*ITEM).repartition(partitions, *ITEM).distinct()
    address = ["order_id", "zip_key"]
    listed = parcels.join(arrivals, "file_name").select(
        "order_id", _zip_key("recipient_zip"), "parcel_number", "arrived_at"
    ).repartition(partitions, *address).distinct()
    ordered = open_items.select(*ITEM, "order_id", _zip_key("zip")).repartition(partitions, *address)
    sent = ack_process_ids(acks).select(*ITEM, "sent_at", "http_status", "process_id")
    sent = sent.repartition(partitions, *ITEM).join(items, ITEM, "left_semi")
    processes = sent.select(*ITEM, F.col("process_id").try_cast("long").alias("process_status_id")).where("process_status_id is not null")
    process = ["shop_key", "process_status_id"]
    processes = processes.repartition(partitions, *process).distinct()
    answers = with_fields(successful(status_responses)).select(
        *process, "polled_at", F.col("fields").getItem("status").alias("status")
    ).repartition(partitions, *process)
    events = (
        _events(open_items, "placed", "placed_at", F.col("order_ref"))
        .unionByName(_events(ordered.join(listed, address), "listed", "arrived_at", F.col("parcel_number")))
        .unionByName(_events(sent, "sent", "sent_at", F.col("http_status")))
        .unionByName(_events(answers.join(processes, process), "answered", "polled_at", F.col("status")))
        .repartition(partitions, *ITEM)
        .distinct()
    )
    order = [F.col(name).asc_nulls_first() for name in ("happened_at", "kind", "detail")]
    number = F.row_number().over(Window.partitionBy(*ITEM).orderBy(*order)).cast("long")
    event = F.element_at(F.array(*map(F.lit, EVENTS)), F.col("kind") + 1)
    return events.select(*ITEM, number.alias("event_no"), event.alias("event"), "happened_at", "detail")
