"""Parcels of open items whose manifest line has a wrong reference or zip.

An item row and a manifest line can agree on the reference, the zip and the
recipient's name, and two of the three make a match.  Each side is looked up by
the values that two or three agreements share.  Only the earliest line of such
a key can win, so lines are reduced to it before they meet the items; no step
forms all pairs of items and lines that share a zip or an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.functions.references import order_number_text, strict_order_id
from tracklink.operators.matching import first_per_key
from tracklink.operators.parcels import classify_rows

KEY = ["ref", "zip_text", "name_text"]


def plain(text: Column) -> Column:
    """Text without white space and case, null when nothing is left; accents stay."""
    return F.nullif(F.lower(F.regexp_replace(text, r"[\s\p{Z}]+", "")), F.lit(""))


def _keys(refs: Column, zip_text: Column, name_text: Column, by_name: Column) -> Column:
    """Every set of two or three agreements a row offers, as ``struct(ref, zip_text, name_text, agreements)``.

    Values that do not count are empty; sets with a missing value are left out.
    """
    def key(ref: Column, zip_code: Column, name: Column, agreements: int) -> Column:
        parts = [part.alias(column) for part, column in zip((ref, zip_code, name), KEY)]
        return F.when(ref.isNotNull() & zip_code.isNotNull() & name.isNotNull(), F.struct(*parts, F.lit(agreements).alias("agreements")))

    none = F.lit("")
    with_ref = F.transform(
        refs,
        lambda ref: F.array(key(ref, zip_text, name_text, 3), key(ref, zip_text, none, 2), key(ref, none, name_text, 2)),
    )
    without = F.array(F.when(by_name, key(none, zip_text, name_text, 2)))
    return F.array_compact(F.concat(F.flatten(with_ref), without))


def line_keys(rows: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Manifest lines once per set of agreements they offer.

    ``rows`` has ``recipient_name`` and ``arrived_at`` besides the columns of
    the manifest.  Lines without a tracking number and returns are left out.
    Zip and name alone count only where the line's order number is unreadable
    or belongs to no order.
    """
    usable = rows.where(F.col("parcel_number").isNotNull() & ~F.coalesce(order_number_text(F.col("parcel_ref")) == "RET", F.lit(False)))
    known = order_headers.select(strict_order_id(F.col("order_ref")).alias("order_id"), F.lit(True).alias("known")).where("order_id is not null").distinct()
    lines = classify_rows(usable)
    # Lines without an order number are many and match no order: they skip the join.
    numbered = lines.where("order_id is not null").join(known, "order_id", "left")
    lines = numbered.unionByName(lines.where("order_id is null").withColumn("known", F.lit(None).cast("boolean")))
    items = F.transform(F.coalesce("item_refs", F.array().cast("array<string>")), lambda item: F.concat(F.lit("item "), item))
    refs = F.array_distinct(F.array_compact(F.array_append(items, F.concat(F.lit("order "), F.col("order_id").cast("string")))))
    keys = _keys(refs, plain(F.col("recipient_zip")), plain(F.col("recipient_name")), F.col("known").isNull())
    return lines.select(F.explode(keys).alias("key"), "arrived_at", "file_name", "line_no", "parcel_number").select(
        "key.*", "arrived_at", "file_name", "line_no", "parcel_number"
    )


def rescue_parcels(waiting: DataFrame, lines: DataFrame) -> DataFrame:
    """The best line per (shop, item): most agreements, then the earliest arrival, file and line.

    ``waiting`` holds the open item rows without a parcel, ``lines`` the result of :func:`line_keys`.
    """
    order = [F.col("arrived_at"), F.col("file_name"), F.col("line_no")]
    first = first_per_key(lines, [*KEY, "agreements"], order, ["arrived_at", "file_name", "line_no", "parcel_number"])
    refs = F.array(F.concat(F.lit("item "), "item_id"), F.concat(F.lit("order "), F.col("order_id").cast("string")))
    name = F.concat(F.coalesce("first_name", F.lit("")), "surname")
    keys = _keys(refs, plain(F.col("zip")), plain(name), F.lit(True))
    asked = waiting.select("shop_key", "item_id", F.explode(keys).alias("key")).select("shop_key", "item_id", "key.*").distinct()
    found = asked.join(first, [*KEY, "agreements"])
    return first_per_key(
        found, ["shop_key", "item_id"], [-F.col("agreements"), *order], ["parcel_number", "file_name", "line_no", "agreements"]
    )
