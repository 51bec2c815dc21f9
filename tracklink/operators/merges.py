"""Keyed ledgers maintained by merging batches: confirmations per item, parcels per number.

Both ledgers keep only associative summaries (counts over disjoint
batches, least and greatest values, the greatest ordering struct), so the
final table does not depend on how the batches are grouped into merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def ack_day(sent_at) -> F.Column:
    return F.date_format(F.to_date(sent_at), "yyyy-MM-dd")


def summarize_acks(acks: DataFrame) -> DataFrame:
    """What each calendar day adds to the ledger: one row per day, shop and item."""
    return acks.where(F.col("item_id").isNotNull()).groupBy(ack_day(F.col("sent_at")).alias("day"), "shop_key", "item_id").agg(
        F.count_distinct("sent_at").alias("sends"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.max(F.struct("sent_at", "parcel_number", "http_status")).alias("last"),
    )


def combine_days(days: DataFrame) -> DataFrame:
    """One ledger row per shop and item from the contributions of its days."""
    return days.groupBy("shop_key", "item_id").agg(
        F.sum("sends").alias("sends"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.max("last").alias("last"),
    )


def ledger_view(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "shop_key", "item_id", "sends", "first_sent_at", "last_sent_at",
        F.col("last.parcel_number").alias("last_parcel"), F.col("last.http_status").alias("last_status"),
    )


def summarize_parcels(rows: DataFrame) -> DataFrame:
    """What each manifest file adds to the parcel master: one row per file and parcel number."""
    return rows.where(F.col("parcel_number").isNotNull()).groupBy("file_name", "parcel_number").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count_distinct("line_no").alias("sightings"),
        F.max(F.struct("arrived_at", "file_name", "line_no", "parcel_ref", "recipient_zip")).alias("last"),
    )


def combine_files(files: DataFrame) -> DataFrame:
    """One master row per parcel number from the contributions of its files."""
    return files.groupBy("parcel_number").agg(
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.sum("sightings").alias("sightings"),
        F.max("last").alias("last"),
    )


def parcel_master_view(master: DataFrame) -> DataFrame:
    return master.select(
        "parcel_number",
        F.col("last.parcel_ref").alias("parcel_ref"),
        F.col("last.recipient_zip").alias("recipient_zip"),
        F.col("last.file_name").alias("file_name"),
        "first_arrival", "last_arrival", "sightings",
    )
