"""Process-status answers: successful polls, their fields, latest answers, the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.functions import json_fields as J

REPORT_COLUMNS = (
    "shop_key", "process_status_id", "polled_at", "entity_id", "status", "fields",
    "order_id", "item_id", "parcel_number",
)


def is_success(status: Column) -> Column:
    """HTTP status 200 to 299; a null status (no answer) is not a success."""
    return F.coalesce(status.between(200, 299), F.lit(False))


def successful(status_responses: DataFrame) -> DataFrame:
    return status_responses.where(is_success(F.col("http_status")))


def with_fields(statuses: DataFrame) -> DataFrame:
    return statuses.withColumn("fields", J.fields_map(F.col("body")))


def shipment_report(status_responses: DataFrame, shipments: DataFrame) -> DataFrame:
    """Successful answers left-joined to the shipments of the same shop by entity id.

    A missing, null or unknown entity keeps the row with null shipment columns.
    A null entity id can never match, so such rows join on a random key that
    no item id can equal: they spread over all partitions instead of all
    hashing to the one partition of the null key.
    """
    answers = with_fields(successful(status_responses)).select(
        "shop_key", "process_status_id", "polled_at",
        F.col("fields").getItem("entityId").alias("entity_id"),
        F.col("fields").getItem("status").alias("status"),
        "fields",
    )
    sent = shipments.select(
        F.col("shop_key").alias("s_shop_key"), "order_id", "item_id", "parcel_number"
    )
    answers = answers.withColumn("_entity_key", spread_null_key(F.col("entity_id")))
    cond = (
        (answers["shop_key"] == sent["s_shop_key"])
        & (answers["_entity_key"] == sent["item_id"])
        & answers["entity_id"].isNotNull()
    )
    return answers.join(sent, cond, "left").select(*REPORT_COLUMNS)


def spread_null_key(key: Column) -> Column:
    """``key``, or for a null key a random text starting with NUL, spread over all partitions."""
    return F.coalesce(key, F.concat(F.lit("\u0000"), F.rand().cast("string")))


def status_fields(status_responses: DataFrame) -> DataFrame:
    """One row per successful JSON-object answer and top-level key."""
    return successful(status_responses).select(
        "shop_key", "process_status_id", "polled_at",
        F.inline(J.object_fields(F.col("body"))).alias("field", "value", "json"),
    ).drop("json")


def status_key_catalog(status_responses: DataFrame) -> DataFrame:
    """Top-level keys of successful answers, with counts of JSON nulls and nested values."""
    entries = successful(status_responses).select(
        F.inline(J.object_fields(F.col("body"))).alias("field", "value", "json")
    )
    return entries.groupBy("field").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.max(F.col("json").rlike(r"^[\[{]")).alias("nested"),
    )


def latest_process_status(status_responses: DataFrame) -> DataFrame:
    """Per (shop, process id), the latest successful JSON-object answer; ties to the greatest body.

    ``max(struct(polled_at, body))`` aggregates partially before the shuffle.
    """
    objects = successful(status_responses).where(J.is_json_object(F.col("body")))
    latest = objects.groupBy("shop_key", "process_status_id").agg(
        F.max(F.struct("polled_at", "body")).alias("_last")
    )
    fields = J.fields_map(F.col("_last.body"))
    return latest.select(
        "shop_key", "process_status_id",
        F.col("_last.polled_at").alias("polled_at"),
        fields.getItem("status").alias("status"),
        fields.getItem("entityId").alias("entity_id"),
        fields.getItem("errorMessage").alias("error_message"),
    )


def poll_outcomes(poll_list: DataFrame, latest: DataFrame) -> DataFrame:
    """Poll list rows with the latest answer of their id (matched on its numeric value)."""
    last = latest.select(
        F.col("shop_key").alias("l_shop_key"),
        F.col("process_status_id").alias("l_id"),
        F.col("status").alias("last_status"),
        F.col("polled_at").alias("last_polled_at"),
        F.lit(True).alias("_answered"),
    )
    cond = (poll_list["shop_key"] == last["l_shop_key"]) & (
        poll_list["process_id"].try_cast("long") == last["l_id"]
    )
    return poll_list.join(last, cond, "left").drop("l_shop_key", "l_id")


def pending_processes(poll_list: DataFrame, latest: DataFrame) -> DataFrame:
    """Ids without a latest answer or whose latest status is exactly ``PENDING``."""
    rows = poll_outcomes(poll_list, latest)
    return rows.where(F.col("_answered").isNull() | (F.col("last_status") == "PENDING")).select(
        "shop_key", "process_id", "last_status", "last_polled_at"
    )


def status_outcome_summary(poll_list: DataFrame, latest: DataFrame) -> DataFrame:
    """Per shop and outcome, the number of distinct polled ids."""
    outcome = (
        F.when(F.col("_answered").isNull(), F.lit("NO_ANSWER"))
        .when(F.col("last_status").isNull(), F.lit("NO_STATUS"))
        .otherwise(F.col("last_status"))
    )
    return (
        poll_outcomes(poll_list, latest)
        .withColumn("outcome", outcome)
        .groupBy("shop_key", "outcome")
        .agg(F.count_distinct("process_id").alias("processes"))
    )


def failed_polls(poll_list: DataFrame, status_responses: DataFrame) -> DataFrame:
    """Ids that never got a 2xx answer, with the number of polls (0 when never polled)."""
    polls = status_responses.groupBy("shop_key", "process_status_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.max(is_success(F.col("http_status"))).alias("_ok"),
    ).select(
        F.col("shop_key").alias("s_shop_key"),
        F.col("process_status_id").cast("string").alias("s_id"),
        "polls", "_ok",
    )
    cond = (poll_list["shop_key"] == polls["s_shop_key"]) & (poll_list["process_id"] == polls["s_id"])
    joined = poll_list.join(polls, cond, "left")
    return joined.where(~F.coalesce(F.col("_ok"), F.lit(False))).select(
        "shop_key", "process_id", F.coalesce(F.col("polls"), F.lit(0)).cast("long").alias("polls")
    )


def unknown_entity_statuses(report: DataFrame) -> DataFrame:
    """Report rows that name no shipped item of their shop."""
    return report.where(F.col("item_id").isNull()).select(
        "shop_key", "process_status_id", "polled_at", "entity_id"
    )


def unknown_shop_statuses(status_responses: DataFrame, shops: DataFrame) -> DataFrame:
    """Per shop key outside the run's enabled shops: its status answers and process ids.

    Such answers reach the report with no shipment to join, because the
    run never sent anything for that shop; they point at acknowledgements
    or polls taken from another profile.  The anti join is against the
    bounded shop configuration; the counts aggregate partially.
    """
    outside = status_responses.join(shops.select("shop_key"), "shop_key", "left_anti")
    return outside.groupBy("shop_key").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(is_success(F.col("http_status")), F.lit(1))).alias("successful"),
        F.count_distinct("process_status_id").alias("processes"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )
