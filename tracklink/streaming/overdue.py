"""Alerts on accepted confirmations that got no final answer in time.

Confirmations and polled answers arrive as two streams, in any order.  An
alert needs no more than the earliest confirmation of a process, its earliest
final answer and the latest poll of all.  Each batch stores these for the
processes it saw, and reading takes the least (or latest) over all batches.
That is the same for every order of arrival and for repeated rows, so a late
row can take an alert back, and no state has to be held for processes that
never get an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.functions import json_fields as J
from tracklink.operators.polling import ack_process_ids
from tracklink.operators.statuses import is_success
from tracklink.streaming.answers import ACK_SCHEMA, STATUS_SCHEMA, _source
from tracklink.streaming.inbox import read_outputs

SEEN_SCHEMA = (
    "shop_key STRING, process_id STRING, answered_id BIGINT, sent_at TIMESTAMP_NTZ, settled_at TIMESTAMP_NTZ, "
    "polled_at TIMESTAMP_NTZ"
)


def _seen(rows: DataFrame) -> DataFrame:
    """Earliest confirmation per process id, earliest final answer per polled id, latest poll per shop."""
    return rows.groupBy("shop_key", "process_id", "answered_id").agg(
        F.min("sent_at").alias("sent_at"), F.min("settled_at").alias("settled_at"), F.max("polled_at").alias("polled_at")
    )


def overdue_view(seen: DataFrame, hours: int) -> DataFrame:
    """One row per process without a final answer within ``hours``, once a poll later than that is known.

    ``settled_at`` is the time of its first final answer, which came too late, or null.
    """
    total = _seen(seen)
    sent = total.where("process_id is not null").select(
        "shop_key", "process_id", "sent_at", (F.col("sent_at") + F.make_dt_interval(hours=F.lit(hours))).alias("due_at")
    )
    settled = total.where("answered_id is not null").select(F.col("shop_key").alias("a_shop_key"), "answered_id", "settled_at")
    same = (sent["shop_key"] == settled["a_shop_key"]) & (sent["process_id"].try_cast("long") == settled["answered_id"])
    latest = seen.agg(F.max("polled_at")).scalar()
    return (
        sent.join(settled, same, "left")
        .where((F.col("settled_at").isNull() | (F.col("settled_at") > F.col("due_at"))) & (latest > F.col("due_at")))
        .select("shop_key", "process_id", "sent_at", "due_at", "settled_at")
    )


def overdue_answers(
    spark: SparkSession,
    acks_dir: str,
    status_dir: str,
    seen_dir: str,
    checkpoint: str,
    hours: int = 4,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the confirmations and answers that are new since the last run and return the alerts now due.

    A batch that is repeated after a crash overwrites its own folder, and a
    restart without new files adds none.
    """
    acks = ack_process_ids(_source(spark, acks_dir, ACK_SCHEMA, max_files_per_trigger)).where("process_id is not null")
    answers = _source(spark, status_dir, STATUS_SCHEMA, max_files_per_trigger)
    status = J.text_field(F.col("body"), "status")
    final = is_success(F.col("http_status")) & F.coalesce(status != "PENDING", F.lit(False))
    no_text, no_id, no_time = (F.lit(None).cast(kind) for kind in ("string", "long", "timestamp_ntz"))
    confirmed = acks.select("shop_key", "process_id", no_id.alias("answered_id"), "sent_at", no_time.alias("settled_at"), no_time.alias("polled_at"))
    polled = answers.select(
        "shop_key", no_text.alias("process_id"), F.when(final, F.col("process_status_id")).alias("answered_id"),
        no_time.alias("sent_at"), F.when(final, F.col("polled_at")).alias("settled_at"), "polled_at",
    )

    def store(rows: DataFrame, batch_id: int) -> None:
        _seen(rows).write.mode("overwrite").parquet(f"{seen_dir}/batch_id={batch_id}")

    query = (
        confirmed.unionByName(polled)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    columns = ["shop_key", "process_id", "answered_id", "sent_at", "settled_at", "polled_at"]
    return overdue_view(read_outputs(spark, seen_dir, columns, SEEN_SCHEMA), hours)
