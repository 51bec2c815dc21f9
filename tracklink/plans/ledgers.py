"""Jobs that maintain keyed ledgers by merging batches into a stored table.

A ledger is a folder of plain Parquet partitions ``merge=<n>``, one for each
merge, that hold what its batches (days or manifest files) add per key.
Reading takes the latest contribution of every batch and combines them, so a
merge writes only its own rows and repeating one changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.operators import merges
from tracklink.plans.context import RunContext
from tracklink.session import list_names, scratch_path


def _add_merge(contributions: DataFrame, ledger_dir: str) -> None:
    names = list_names(contributions.sparkSession, ledger_dir)
    done = [int(name.split("=")[1]) for name in names if name.startswith("merge=")]
    contributions.write.parquet(f"{ledger_dir}/merge={max(done, default=0) + 1}")


def _latest_contributions(spark: SparkSession, ledger_dir: str, batch: str) -> DataFrame:
    stored = spark.read.parquet(ledger_dir)
    return stored.join(stored.groupBy(batch).agg(F.max("merge").alias("merge")), [batch, "merge"])


def merge_ack_days(acks: DataFrame, ledger_dir: str) -> None:
    """Store what the days of these acknowledgements add to the ledger.

    A day that comes again replaces its earlier contribution, so pass all
    acknowledgements of a day; late ones then count.
    """
    _add_merge(merges.summarize_acks(acks), ledger_dir)


def read_ack_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger: the latest contribution of every day, combined per shop and item."""
    return merges.ledger_view(merges.combine_days(_latest_contributions(spark, ledger_dir, "day")))


def shipment_ledger_merge(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Merge all stored acknowledgements into the confirmation ledger per shop and item and return it."""
    path = ledger_dir or scratch_path(spark, "ack_ledger")
    merge_ack_days(RunContext(spark, tables_dir).tables.submission_acks, path)
    return read_ack_ledger(spark, path)


def merge_manifest_files(rows_with_arrivals: DataFrame, master_dir: str) -> None:
    """Store what whole manifest files add to the parcel master; a file merged again replaces itself."""
    _add_merge(merges.summarize_parcels(rows_with_arrivals), master_dir)


def read_parcel_master(spark: SparkSession, master_dir: str) -> DataFrame:
    """One row per tracking number, as the latest line of the latest file that lists it has it."""
    return merges.parcel_master_view(merges.combine_files(_latest_contributions(spark, master_dir, "file_name")))


def parcel_master_upsert(
    spark: SparkSession, tables_dir: str, master_dir: str | None = None, since: datetime | None = None
) -> DataFrame:
    """Merge manifest files into the parcel master and return it: one row per tracking number, latest line winning.

    ``since`` leaves out files that arrived before that moment, for a master
    that already holds them.
    """
    ctx = RunContext(spark, tables_dir)
    arrivals = ctx.arrivals if since is None else ctx.arrivals.where(F.col("arrived_at") >= F.lit(since))
    path = master_dir or scratch_path(spark, "parcel_master")
    merge_manifest_files(ctx.rows.join(arrivals, "file_name"), path)
    return read_parcel_master(spark, path)
