"""Checks joining orders and parcels: orphans, zip misses, foreign suffixes, overlaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.functions.references import strict_order_id
from tracklink.operators.matching import assignment_order, best_parcels, first_per_key, join_first_parcels
from tracklink.operators.orders import active_headers, item_order_numbers


def normalized_zip(zip_code: Column) -> Column:
    """A zip without any white space, upper-cased."""
    return F.upper(F.regexp_replace(zip_code, r"\s+", ""))


def orphan_parcels(parcels: DataFrame, open_items: DataFrame) -> DataFrame:
    """Parcels whose order id belongs to no open item of any enabled shop."""
    return parcels.join(open_items.select("order_id"), "order_id", "left_anti").select(
        "file_name", "line_no", "parcel_number", "parcel_ref", "order_id", "recipient_zip"
    )


def zip_mismatch_parcels(parcels: DataFrame, open_items: DataFrame) -> DataFrame:
    """Parcels of open orders whose zip matches none of the order's item zips."""
    zips = open_items.groupBy("order_id").agg(
        F.array_sort(F.collect_set("zip")).alias("open_zips"),
        F.max(F.col("zip").isNull()).alias("_null_zip"),
    )
    joined = parcels.join(zips, "order_id")
    exact = F.when(
        F.col("recipient_zip").isNull(), F.col("_null_zip")
    ).otherwise(F.array_contains("open_zips", F.col("recipient_zip")))
    near = F.when(F.col("recipient_zip").isNull(), F.lit(False)).otherwise(
        F.exists("open_zips", lambda z: normalized_zip(z) == normalized_zip(F.col("recipient_zip")))
    )
    return joined.where(~exact).select(
        "file_name", "line_no", "parcel_number", "order_id", "recipient_zip", "open_zips",
        near.alias("near_match"),
    )


def foreign_item_refs(parcels: DataFrame, order_items: DataFrame) -> DataFrame:
    """Parcels whose suffixes name item ids the order does not have.

    Each non-empty suffix token becomes a row with its position and is
    anti-joined on (order id, item id) against the items; the tokens left are
    regrouped per parcel line in their original order.  No order's item ids
    are gathered into one value, and a group holds only one line's tokens.
    """
    ids = item_order_numbers(order_items).select("order_id", F.col("item_id").alias("token")).distinct()
    tokens = parcels.select(
        "file_name", "line_no", "order_id", F.posexplode("item_refs").alias("pos", "token")
    ).where(F.col("token") != "")
    unknown = tokens.join(ids, ["order_id", "token"], "left_anti")
    return unknown.groupBy("file_name", "line_no", "order_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "token"))).alias("_tokens")
    ).select("file_name", "line_no", "order_id", F.col("_tokens.token").alias("unknown_refs"))


def inactive_orders_with_parcels(order_headers: DataFrame, order_items: DataFrame, parcels: DataFrame) -> DataFrame:
    """Orders that are not open (active 0, 2 or null) yet appear on manifests."""
    open_refs = active_headers(order_headers).select("order_ref")
    inactive = order_headers.join(open_refs, "order_ref", "left_anti").join(
        order_items.select("order_ref").distinct(), "order_ref", "left_semi"
    )
    inactive = inactive.withColumn("order_id", strict_order_id(F.col("order_ref"))).where(
        F.col("order_id").isNotNull()
    )
    counts = parcels.groupBy("order_id").agg(F.count(F.lit(1)).alias("parcels"))
    return inactive.join(counts, "order_id").select("order_ref", "active", "shop", "parcels")


def overlapping_shop_items(open_items: DataFrame) -> DataFrame:
    """Item ids claimed by two or more enabled shops."""
    grouped = open_items.groupBy("item_id").agg(
        F.array_sort(F.collect_set("shop_key")).alias("shop_keys"),
        F.array_sort(F.collect_set("order_ref")).alias("order_refs"),
    )
    return grouped.where(F.size("shop_keys") >= 2)


def repeated_item_ids(order_items: DataFrame) -> DataFrame:
    """Item ids on two or more order lines, with their orders and exact repeats."""
    row = F.struct(*[F.col(c) for c in order_items.columns])
    grouped = order_items.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("order_ref").alias("orders"),
        F.array_sort(F.collect_set("order_ref")).alias("order_refs"),
        F.count_distinct(row).alias("_distinct_rows"),
    )
    return grouped.where(F.col("row_count") >= 2).select(
        "item_id", "row_count", "orders", "order_refs",
        (F.col("row_count") - F.col("_distinct_rows")).alias("exact_repeats"),
    )


def item_suffix_disagreements(open_items: DataFrame, parcels: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assignments whose parcel does not name the item while another candidate's suffix does.

    The candidates that name their item are found without forming all pairs:
    each parcel line is split into the item ids its reference names, reduced
    to the first line per (order, zip, named item), and joined to the open
    item rows on order, zip and item id.
    """
    named_parcels = parcels.select(
        "order_id", "recipient_zip", "file_name", "line_no", "parcel_number",
        F.explode(F.array_distinct("item_refs")).alias("named_item"),
    ).where(F.col("named_item").isNotNull())
    first = best_parcels(
        named_parcels, extra_keys=("named_item",), payload=("file_name", "line_no", "parcel_number")
    )
    named = join_first_parcels(open_items, first, (("item_id", "named_item"),))
    first_named = first_per_key(
        named, ["shop_key", "item_id"], assignment_order(), ["parcel_number", "file_name", "line_no"]
    ).select(
        "shop_key", "item_id",
        F.col("parcel_number").alias("suffix_parcel"),
        F.col("file_name").alias("suffix_file"),
        F.col("line_no").alias("suffix_line"),
    )
    winners = assignments.where(~F.array_contains("item_refs", F.col("item_id")))
    return winners.join(first_named, ["shop_key", "item_id"]).select(
        "shop_key", "item_id", F.col("parcel_number").alias("assigned_parcel"),
        "suffix_parcel", "suffix_file", "suffix_line",
    )


def normalized_matches(open_items: DataFrame, parcels: DataFrame) -> DataFrame:
    """Distinct (shop, item) pairs that would match with white-space and case-free zips."""
    items = open_items.select("shop_key", "item_id", "order_id", normalized_zip(F.col("zip")).alias("nzip"))
    p = parcels.select(
        F.col("order_id").alias("p_order_id"), normalized_zip(F.col("recipient_zip")).alias("pzip")
    ).distinct()
    cond = (items["order_id"] == p["p_order_id"]) & items["nzip"].eqNullSafe(p["pzip"])
    return items.join(p, cond, "left_semi").select("shop_key", "item_id").distinct()

