"""Outputs of a run: the outbox of requests, the poll list, the per-shop reports.

Every writer overwrites its target, so a rerun with the same inputs leaves
the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.operators.statuses import REPORT_COLUMNS

# Report columns that come from the shipment, after the status fields.
SHIPMENT_REPORT_COLUMNS = ("order_id", "item_id", "parcel_number")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_outbox(requests: DataFrame, path: str) -> None:
    """One folder per shop with one JSON body per line, in ``request_seq`` order.

    Rows are range-partitioned on (shop, seq) so a large shop is written by
    many tasks; the part files of a shop, taken in name order, list its
    requests in order.
    """
    ordered = requests.repartitionByRange("shop_key", "request_seq").sortWithinPartitions(
        "shop_key", "request_seq"
    )
    ordered.select("shop_key", F.col("body").alias("value")).write.mode("overwrite").partitionBy(
        "shop_key"
    ).text(path)


def write_poll_list(poll_list: DataFrame, path: str) -> None:
    """The poll list per shop as JSON lines in ``poll_seq`` order."""
    ordered = poll_list.repartitionByRange("shop_key", "poll_seq").sortWithinPartitions(
        "shop_key", "poll_seq"
    )
    ordered.write.mode("overwrite").partitionBy("shop_key").json(path)


def report_key_columns(report: DataFrame) -> dict[str, list[str]]:
    """Per shop, the sorted union of its answers' body keys.

    The key catalog is aggregated on the cluster; only (shop, key) pairs
    reach the driver.
    """
    pairs = (
        report.select("shop_key", F.explode(F.map_keys("fields")).alias("key"))
        .distinct()
        .collect()
    )
    keys: dict[str, list[str]] = {}
    for row in pairs:
        keys.setdefault(row["shop_key"], []).append(row["key"])
    shops = report.select("shop_key").distinct().collect()
    return {r["shop_key"]: sorted(keys.get(r["shop_key"], [])) for r in shops}


def staged_report(report: DataFrame, staging: str) -> DataFrame:
    """The rows of ``report`` that ``write_reports`` has staged.

    The schema keeps a shop key such as 007 as text and lets a run without rows be read.
    """
    schema = report.select(*REPORT_COLUMNS).schema
    return report.sparkSession.read.schema(schema).parquet(staging).select(*REPORT_COLUMNS)


def write_reports(report: DataFrame, staging: str, path: str, run_stamp: str) -> list[str]:
    """One comma-separated report with a header per shop, in ``<path>/shop_key=S/run_stamp=T``.

    The report is staged once as Parquet partitioned by shop, so each shop's
    writer reads only its own partition.  A key that collides with a
    shipment column gets the prefix ``status_``.  Shops without rows get no
    report.  Returns the shops written.
    """
    report = report.select(*REPORT_COLUMNS)
    write_table(report, staging, ["shop_key"])
    staged = staged_report(report, staging)
    written = []
    for shop, keys in sorted(report_key_columns(staged).items()):
        cols = [
            F.col("fields").getItem(k).alias(f"status_{k}" if k in SHIPMENT_REPORT_COLUMNS else k)
            for k in keys
        ]
        rows = staged.where(F.col("shop_key") == shop).select(*cols, *SHIPMENT_REPORT_COLUMNS)
        rows.write.mode("overwrite").options(
            header="true",
            escape='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        ).csv(f"{path}/shop_key={shop}/run_stamp={run_stamp}")
        written.append(shop)
    return written
