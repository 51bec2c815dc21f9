"""Open order items: active headers of the enabled shops joined to their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.functions.references import strict_order_id
from tracklink.operators.shops import assign_shops

ITEM_COLUMNS = ("item_id", "salutation", "first_name", "surname", "zip", "offer_ref", "ean")
OPEN_ITEM_COLUMNS = ("shop_key", "order_ref", "order_id", "placed_at", *ITEM_COLUMNS)


def active_headers(order_headers: DataFrame) -> DataFrame:
    """Headers whose ``active`` flag is the integer 1 (0, 2 and null are not open)."""
    return order_headers.where(F.col("active") == 1)


def open_items(
    order_headers: DataFrame, order_items: DataFrame, shops: DataFrame, check: bool = True
) -> DataFrame:
    """One row per (shop, open header, item row).

    Headers are filtered and assigned to shops before the join, so only open
    orders of enabled shops meet the item table.  Headers without items drop
    out (the selected order id is the item side's).  ``order_id`` is the
    integer before the first ``_`` of ``order_ref``; when an output row has
    none the job fails, as the downstream requests need a numeric order id.

    The failure is checked eagerly on the open headers that have items: an
    error raised inside the expression would be pushed below the shop join
    by filter inference and fire on orders that are not open items at all.
    """
    headers = assign_shops(
        active_headers(order_headers).select("order_ref", "shop", "placed_at"), shops
    ).drop("shop")
    items = order_items.select("order_ref", *ITEM_COLUMNS)
    if check:
        fail_on_missing_order_id(headers, items)
    return headers.join(items, "order_ref").select(
        "shop_key",
        "order_ref",
        strict_order_id(F.col("order_ref")).alias("order_id"),
        "placed_at",
        *ITEM_COLUMNS,
    )


def fail_on_missing_order_id(headers: DataFrame, items: DataFrame) -> None:
    """Fail naming an open ``order_ref`` with items whose order number is not a 64-bit integer.

    The open headers are checked first; the item table is only read when
    some open header lacks a number, and then only those few headers meet
    the items, so adaptive execution broadcasts them and the items are
    scanned, not shuffled.
    """
    bad = headers.where(strict_order_id(F.col("order_ref")).isNull()).select("order_ref")
    if not bad.limit(1).collect():
        return
    found = items.select("order_ref").join(bad, "order_ref").limit(1).collect()
    if found:
        raise ValueError(f"order_ref has no integer order number: {found[0]['order_ref']}")


def orders_without_items(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Headers with no order line of exactly the same ``order_ref``."""
    return order_headers.join(
        order_items.select("order_ref"), "order_ref", "left_anti"
    ).select("order_ref", "active", "shop", "placed_at")


def headers_with_items(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Headers with their number of item rows (repeats included); itemless headers drop out."""
    counts = order_items.groupBy("order_ref").agg(F.count(F.lit(1)).alias("item_rows"))
    return order_headers.join(counts, "order_ref")


def unassigned_active_orders(order_headers: DataFrame, order_items: DataFrame, shops: DataFrame) -> DataFrame:
    """Active orders with items whose raw shop name no enabled pattern catches, per name."""
    active = headers_with_items(active_headers(order_headers), order_items)
    claimed = assign_shops(active.select("order_ref", "shop"), shops).select("order_ref")
    return (
        active.join(claimed, "order_ref", "left_anti")
        .groupBy("shop")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("item_rows").cast("long").alias("item_rows"))
    )


def item_order_numbers(order_items: DataFrame) -> DataFrame:
    """Item rows with the integer order number of their ``order_ref`` (rows without one dropped)."""
    return order_items.withColumn("order_id", strict_order_id(F.col("order_ref"))).where(
        F.col("order_id").isNotNull()
    )
