"""Checks on the carrier's manifest files: layouts, tokens, formats, delays, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.functions.csv_fields import NULL_TOKENS, split_fields
from tracklink.sources.manifests import REQUIRED_COLUMNS, manifest_columns, raw_required_fields

_PARCEL_NUMBER = r"^[0-9]{14}$"
_DAY_MONTH_YEAR = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: its header text and its number of data lines (0 for header-only files)."""
    return lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.sum((F.col("line_no") > 1).cast("long")).alias("data_lines"),
    )


def manifest_header_variants(lines: DataFrame) -> DataFrame:
    """Distinct header layouts with their file and data line counts."""
    return (
        file_headers(lines)
        .groupBy("header")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("data_lines").cast("long").alias("data_lines"))
        .select("header", "files", "data_lines", F.size(split_fields(F.col("header"))).cast("int").alias("column_count"))
    )


def manifest_file_inventory(lines: DataFrame, arrivals: DataFrame, parcels: DataFrame) -> DataFrame:
    """Per file: header, arrival, data lines, required columns present, parsed and dropped rows."""
    parsed = parcels.groupBy("file_name").agg(F.count(F.lit(1)).alias("parsed"))
    names = split_fields(F.col("header"))
    complete = F.lit(True)
    for column in REQUIRED_COLUMNS:
        complete = complete & F.coalesce(F.array_contains(names, column), F.lit(False))
    return (
        file_headers(lines)
        .join(arrivals, "file_name", "left")
        .join(parsed, "file_name", "left")
        .select(
            "file_name", "arrived_at", "header", "data_lines",
            complete.alias("complete"),
            F.coalesce(F.col("parsed"), F.lit(0)).cast("long").alias("parsed"),
        )
        .withColumn("dropped", F.col("data_lines") - F.col("parsed"))
    )


def null_token_counts(lines: DataFrame) -> DataFrame:
    """Missing-value tokens in the required columns, before nulling, with their line counts."""
    return (
        raw_required_fields(lines)
        .where(F.col("token").isin(*NULL_TOKENS))
        .groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def parcel_number_format_issues(rows: DataFrame) -> DataFrame:
    """Rows whose parcel number is missing or not exactly 14 ASCII digits."""
    bad = F.col("parcel_number").isNull() | ~F.col("parcel_number").rlike(_PARCEL_NUMBER)
    return rows.where(bad).select("file_name", "line_no", "parcel_number", "parcel_ref")


def file_arrival_delay(lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Days between a file's last valid ``shipping_date`` and its arrival date."""
    dates = manifest_columns(lines, ["shipping_date"]).select(
        "file_name",
        F.when(
            F.col("shipping_date").rlike(_DAY_MONTH_YEAR),
            F.try_to_date(F.col("shipping_date"), "dd-MM-yyyy"),
        ).alias("ship_date"),
    )
    last = dates.where(F.col("ship_date").isNotNull()).groupBy("file_name").agg(
        F.max("ship_date").alias("last_ship_date")
    )
    return last.join(arrivals, "file_name").select(
        "file_name", "last_ship_date",
        F.to_date(F.col("arrived_at")).alias("arrival_date"),
    ).withColumn("delay_days", F.datediff("arrival_date", "last_ship_date").cast("int"))


def duplicate_parcels(rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Parcel numbers on two or more data lines, with their files, references and arrivals."""
    seen = rows.where(F.col("parcel_number").isNotNull()).join(arrivals, "file_name", "left")
    grouped = seen.groupBy("parcel_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
        F.array_sort(F.collect_set("parcel_ref")).alias("refs"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return grouped.where(F.col("lines") >= 2)


def multi_parcel_orders(parcels: DataFrame) -> DataFrame:
    """Orders carrying two or more distinct parcel numbers."""
    grouped = parcels.groupBy("order_id").agg(
        F.count_distinct("parcel_number").alias("parcels"),
        F.array_sort(F.collect_set("parcel_number")).alias("parcel_numbers"),
        F.count_distinct("file_name").alias("files"),
    )
    return grouped.where(F.col("parcels") >= 2)


def daily_parcel_counts(parcels: DataFrame, arrivals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival date: exact line count and an HLL estimate of distinct parcel numbers."""
    dated = parcels.join(arrivals, "file_name").withColumn("arrival_date", F.to_date("arrived_at"))
    return dated.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("parcel_number", rsd).alias("approx_parcels"),
    )
