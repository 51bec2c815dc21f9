"""Streams of marketplace answers: the continuous report, latest statuses, rejection rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.functions import json_fields as J
from tracklink.operators.acks import with_rejection
from tracklink.operators.statuses import REPORT_COLUMNS, is_success, shipment_report
from tracklink.streaming.inbox import read_outputs

STATUS_SCHEMA = (
    "shop_key STRING, process_status_id BIGINT, polled_at TIMESTAMP_NTZ, http_status INT, body STRING"
)
ACK_SCHEMA = (
    "shop_key STRING, item_id STRING, parcel_number STRING, sent_at TIMESTAMP_NTZ, http_status INT, body STRING"
)
LATEST_SCHEMA = (
    "shop_key STRING, process_status_id BIGINT, last STRUCT<polled_at: TIMESTAMP_NTZ, body: STRING>"
)


def _source(spark: SparkSession, folder: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def status_report_stream(
    spark: SparkSession,
    status_dir: str,
    shipments: DataFrame,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Join status answers as they arrive to the stored shipments; append report rows per shop.

    The rows are those of the batch report (the same join, applied to each
    micro-batch as a stream-static left join) written to a Parquet file
    sink: the sink's commit log and the checkpoint make every answer land
    exactly once across restarts.
    """
    answers = _source(spark, status_dir, STATUS_SCHEMA, max_files_per_trigger)
    report = shipment_report(answers, shipments)
    query = (
        report.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .partitionBy("shop_key")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(report.schema).parquet(out_dir).select(*REPORT_COLUMNS)


def latest_status_view(latest: DataFrame) -> DataFrame:
    fields = J.fields_map(F.col("last.body"))
    return latest.select(
        "shop_key", "process_status_id",
        F.col("last.polled_at").alias("polled_at"),
        fields.getItem("status").alias("status"),
        fields.getItem("entityId").alias("entity_id"),
        fields.getItem("errorMessage").alias("error_message"),
    )


def latest_status_stream(
    spark: SparkSession,
    status_dir: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the current answer per polled process; store the keys that each batch changed.

    A streaming aggregation keeps ``max(struct(polled_at, body))`` per key in
    the state store; in update mode each batch writes only the keys it
    changed, to its own folder below ``table_dir``, and the latest answer of
    a key wins on reading.  A batch replayed after a crash overwrites its folder.
    """
    answers = _source(spark, status_dir, STATUS_SCHEMA, max_files_per_trigger).where(
        is_success(F.col("http_status")) & J.is_json_object(F.col("body"))
    )
    latest = answers.groupBy("shop_key", "process_status_id").agg(
        F.max(F.struct("polled_at", "body")).alias("last")
    )

    def upsert(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = read_outputs(spark, table_dir, ("shop_key", "process_status_id", "last"), LATEST_SCHEMA)
    return latest_status_view(stored.groupBy("shop_key", "process_status_id").agg(F.max("last").alias("last")))


def ack_rejection_monitor(
    spark: SparkSession,
    acks_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Acks and rejections per shop in tumbling 15-minute windows, with the rejection rate.

    No watermark: every ack counts however late it arrives, so the state
    keeps one running total per (shop, window).  In update mode a batch
    emits only the windows it changed, written to its own folder (a replayed
    batch overwrites the same folder); the result keeps, per window, the row
    of the latest batch, which carries the window's current total.  A batch
    therefore costs the windows it touches, not every window ever seen.
    """
    acks = with_rejection(_source(spark, acks_dir, ACK_SCHEMA, max_files_per_trigger))
    windows = acks.groupBy("shop_key", F.window("sent_at", "15 minutes")).agg(
        F.count(F.lit(1)).alias("acks"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("rejected"),
    )

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.select(
            "shop_key",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "acks", "rejected",
            F.lit(batch_id).cast("long").alias("batch_id"),
        ).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    query = (
        windows.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = read_outputs(
        spark, out_dir, ("shop_key", "window_start", "window_end", "acks", "rejected", "batch_id"),
        "shop_key STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, acks BIGINT, "
        "rejected BIGINT, batch_id BIGINT",
    )
    current = rows.groupBy("shop_key", "window_start").agg(
        F.max(F.struct("batch_id", "window_end", "acks", "rejected")).alias("_last")
    )
    return current.select(
        "shop_key", "window_start",
        F.col("_last.window_end").alias("window_end"),
        F.col("_last.acks").alias("acks"),
        F.col("_last.rejected").alias("rejected"),
        (F.col("_last.rejected") / F.col("_last.acks")).cast("double").alias("rejection_rate"),
    )
