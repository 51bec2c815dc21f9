"""Matching open items to manifest parcels and picking the tracking number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.functions.ordering import newest_first

CANDIDATE_COLUMNS = (
    "shop_key", "order_ref", "order_id", "placed_at", "item_id", "offer_ref", "ean", "zip",
    "file_name", "line_no", "parcel_number", "item_refs",
)
ASSIGNMENT_COLUMNS = (
    "shop_key", "item_id", "order_id", "order_ref", "placed_at", "zip", "parcel_number",
    "file_name", "line_no",
)


def match_candidates(open_items: DataFrame, parcels: DataFrame) -> DataFrame:
    """Every (open item row, parcel row) pair with equal order id and equal zip.

    Zips compare as exact text, a null zip matching a null recipient zip; the
    item suffixes of the reference are not compared.  The join is on the
    order id, which spreads well, with the null-safe zip as a second key.
    """
    p = parcels.select(
        F.col("order_id").alias("p_order_id"),
        "recipient_zip", "file_name", "line_no", "parcel_number", "item_refs",
    )
    cond = (open_items["order_id"] == p["p_order_id"]) & open_items["zip"].eqNullSafe(
        p["recipient_zip"]
    )
    return open_items.join(p, cond).select(*CANDIDATE_COLUMNS)


def first_per_key(df: DataFrame, keys: list[str], order: list, payload: list[str]) -> DataFrame:
    """The first row per key in ``order`` via ``min(struct)``.

    ``min`` aggregates partially before the shuffle, so a key with many rows
    is reduced on the map side instead of being gathered in one task.
    """
    order_fields = [c.alias(f"_k{i}") for i, c in enumerate(order)]
    best = F.min(F.struct(*order_fields, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def assignment_order():
    return [*newest_first(F.col("placed_at")), F.col("order_ref"), F.col("file_name"),
            F.col("line_no"), F.col("offer_ref"), F.col("ean")]


def tracking_assignments(candidates: DataFrame, per_file: bool = False) -> DataFrame:
    """The first candidate per (shop, item): newest order, then order_ref, file, line, offer, EAN.

    With ``per_file`` the choice is made per (file, shop, item), as when each
    manifest file is matched on its own.
    """
    keys = (["file_name"] if per_file else []) + ["shop_key", "item_id"]
    payload = [c for c in ASSIGNMENT_COLUMNS if c not in keys] + ["item_refs"]
    first = first_per_key(candidates, keys, assignment_order(), payload)
    return first.select(*keys, *[c for c in ASSIGNMENT_COLUMNS if c not in keys], "item_refs")


PARCEL_PAYLOAD = ("file_name", "line_no", "parcel_number", "item_refs")


def best_parcels(
    parcels: DataFrame,
    per_file: bool = False,
    extra_keys: tuple[str, ...] = (),
    lead: tuple[str, ...] = (),
    payload: tuple[str, ...] = PARCEL_PAYLOAD,
) -> DataFrame:
    """The first parcel line (``lead`` columns, then file, then line) per order id and exact zip.

    Parcels of one order and zip are interchangeable for every item row that
    matches them except for their place in the manifests, so only the first
    one can win.  ``min(struct)`` reduces them partially on each executor: an
    order listed on very many parcel lines costs one row per task, not a
    group gathered in one task.  ``per_file`` and ``extra_keys`` narrow the
    groups further (per file, per named item).
    """
    keys = ["order_id", "recipient_zip", *extra_keys] + (["file_name"] if per_file else [])
    order = [F.col(c) for c in lead] + [F.col("file_name"), F.col("line_no"), F.col("parcel_number")]
    return first_per_key(parcels, keys, order, [c for c in (*lead, *payload) if c not in keys])


def join_first_parcels(open_items: DataFrame, first: DataFrame, extra_keys: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Open item rows with the reduced parcel of their order id and exact (null-safe) zip."""
    first = first.withColumnRenamed("order_id", "p_order_id")
    cond = (open_items["order_id"] == first["p_order_id"]) & open_items["zip"].eqNullSafe(first["recipient_zip"])
    for item_col, parcel_col in extra_keys:
        cond = cond & (open_items[item_col] == first[parcel_col])
    return open_items.join(first, cond)


def assign_tracking_numbers(open_items: DataFrame, parcels: DataFrame, per_file: bool = False) -> DataFrame:
    """The same rows as ``tracking_assignments(match_candidates(...))`` without forming all pairs.

    The first candidate of an item row is always that row with the first
    parcel of its order and zip, so parcels are reduced to that one before
    the join: the join yields at most one row per open item row, however
    many items and parcels an order has, and the first row per (shop, item)
    is then picked in the full assignment order.
    """
    joined = join_first_parcels(open_items, best_parcels(parcels, per_file))
    return tracking_assignments(joined.select(*CANDIDATE_COLUMNS), per_file)


def unmatched_open_items(open_items: DataFrame, assignments: DataFrame) -> DataFrame:
    """Open (shop, item) pairs without a tracking number, described by their first row."""
    order = [*newest_first(F.col("placed_at")), F.col("order_ref"), F.col("offer_ref"), F.col("ean")]
    waiting = open_items.join(assignments.select("shop_key", "item_id"), ["shop_key", "item_id"], "left_anti")
    return first_per_key(
        waiting, ["shop_key", "item_id"], order, ["order_ref", "order_id", "placed_at", "zip"]
    )
