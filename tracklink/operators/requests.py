"""Shipment confirmation requests: one item per request, numbered per shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.operators.sequencing import batch_of, number_within

BATCH_SIZE = 100
REQUEST_COLUMNS = ("shop_key", "request_seq", "batch_no", "order_id", "item_id", "parcel_number", "body")


def shipment_payload(item_id: Column, parcel_number: Column, carrier: str) -> Column:
    """The confirmation body as compact JSON, keys in the marketplace's order.

    ``{"orderItems":[{"orderItemId":ITEM}],"shipmentReference":null,
    "transport":{"transporterCode":CARRIER,"trackAndTrace":PARCEL}}``;
    a null parcel number is written as JSON null.
    """
    body = F.struct(
        F.array(F.struct(item_id.alias("orderItemId"))).alias("orderItems"),
        F.lit(None).cast("string").alias("shipmentReference"),
        F.struct(
            F.lit(carrier).alias("transporterCode"), parcel_number.alias("trackAndTrace")
        ).alias("transport"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def shipment_requests(assignments: DataFrame, carrier: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Number each shop's assignments newest order first, cut them into batches, build bodies.

    The shipments keep ``placed_at`` and ``order_ref`` for the reports built on them.
    """
    order = [
        F.col("placed_at").desc_nulls_last(),
        F.col("order_ref").asc_nulls_first(),
        F.col("item_id").asc_nulls_first(),
    ]
    numbered = number_within(assignments, ["shop_key"], order, "request_seq")
    return numbered.select(
        "shop_key",
        "request_seq",
        batch_of(F.col("request_seq"), batch_size).alias("batch_no"),
        "order_id",
        "item_id",
        "parcel_number",
        shipment_payload(F.col("item_id"), F.col("parcel_number"), carrier).alias("body"),
        "order_ref",
        "placed_at",
        "zip",
        "file_name",
        "line_no",
    )

