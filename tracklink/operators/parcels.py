"""Parcels: manifest rows with a usable order number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.functions.references import classify_order_number, item_refs

PARCEL_COLUMNS = (
    "file_name", "line_no", "parcel_number", "parcel_ref", "recipient_zip", "order_id", "item_refs",
)


def classify_rows(rows: DataFrame) -> DataFrame:
    """Manifest rows with ``order_id``, ``item_refs`` and the reason a reference is unusable."""
    # The reference is parsed from its line. As a generated column it is parsed once a row,
    # not each time the order number's conditions name it.
    ref = F.explode(F.array("parcel_ref")).alias("parcel_ref")
    parsed = rows.select(*[ref if name == "parcel_ref" else name for name in rows.columns])
    classified = parsed.withColumn("_num", classify_order_number(F.col("parcel_ref")))
    return classified.select(
        *rows.columns,
        F.col("_num.order_id").alias("order_id"),
        item_refs(F.col("parcel_ref")).alias("item_refs"),
        F.col("_num.reason").alias("reason"),
    )


def load_parcels(rows: DataFrame) -> DataFrame:
    """Rows whose reference has a usable order number, with its item suffixes.

    Repeated lines and repeated parcel numbers stay.
    """
    return classify_rows(rows).where(F.col("reason").isNull()).select(*PARCEL_COLUMNS)


def unparsed_references(rows: DataFrame) -> DataFrame:
    """The rows :func:`load_parcels` drops, with the reason."""
    return classify_rows(rows).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "parcel_number", "parcel_ref", "reason"
    )
