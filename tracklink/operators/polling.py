"""Process ids to poll, taken from the stored submission acknowledgements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.functions import json_fields as J
from tracklink.operators.sequencing import batch_of, number_within

BATCH_SIZE = 100
DEFAULT_STATUS_URL = "https://api.example.invalid/shared/process-status/"


def ack_process_ids(acks: DataFrame) -> DataFrame:
    """Acknowledgements with ``process_id``: a non-empty string or numeric ``processStatusId``."""
    return acks.withColumn("process_id", J.process_id(F.col("body")))


def poll_status_list(
    acks: DataFrame, base_url: str = DEFAULT_STATUS_URL, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """One row per distinct (shop, process id), each polled once.

    Ids are numbered per shop by their earliest ``sent_at``, then id; the
    distinct step aggregates partially before its shuffle.
    """
    ids = (
        ack_process_ids(acks)
        .where(F.col("process_id").isNotNull())
        .groupBy("shop_key", "process_id")
        .agg(F.min("sent_at").alias("first_sent_at"))
    )
    numbered = number_within(
        ids, ["shop_key"],
        [F.col("first_sent_at").asc_nulls_first(), F.col("process_id").asc_nulls_first()],
        "poll_seq",
    )
    return numbered.select(
        "shop_key",
        "process_id",
        F.concat(F.lit(base_url), F.col("process_id")).alias("url"),
        "poll_seq",
        batch_of(F.col("poll_seq"), batch_size).alias("batch_no"),
    )


def poll_batches(poll_list: DataFrame) -> DataFrame:
    """The poll list grouped into batches; a batch holds at most ``batch_size`` ids."""
    grouped = poll_list.groupBy("shop_key", "batch_no").agg(
        F.sort_array(F.collect_list(F.struct("poll_seq", "process_id"))).alias("_ids")
    )
    return grouped.select(
        "shop_key",
        "batch_no",
        F.transform("_ids", lambda x: x["process_id"]).alias("process_ids"),
        F.size("_ids").cast("int").alias("ids"),
    )
