"""Jobs that follow up on earlier runs: finish them, find lost parcels, tell an item's history.

Each function takes ``(spark, tables_dir)`` and returns the DataFrame of its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.operators import (
    confirmations, matching, recovery, reexports, rescue, resends, shifts, statuses, survival, timeline,
)
from tracklink.plans.context import DEFAULT_PROFILE, RunContext
from tracklink.plans.core import store_shipments
from tracklink.session import scratch_path
from tracklink.sources import manifests, sinks
from tracklink.streaming import overdue


def all_confirmations(ctx: RunContext) -> DataFrame:
    """Acknowledgements of the first run and of every later one."""
    return ctx.tables.submission_acks.unionByName(ctx.tables.resend_acks)


def recovery_run(
    spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE, out_root: str | None = None
) -> DataFrame:
    """Finish an interrupted or partly refused run, confirming nothing twice.

    Writes the requests to send again per shop to ``<out_root>/outbox`` and the
    process ids to ask for to ``<out_root>/poll_list``; both are read from the
    stored actions, so they hold the very rows that are returned.
    """
    ctx = RunContext(spark, tables_dir, profile)
    root = out_root or scratch_path(spark, "recovery")
    shipments = store_shipments(ctx, f"{root}/shipments")
    latest = statuses.latest_process_status(ctx.tables.status_responses)
    # The actions read the processes several times; stored, the answers are parsed once.
    sinks.write_table(recovery.item_processes(all_confirmations(ctx), latest), f"{root}/processes")
    processes = spark.read.parquet(f"{root}/processes")
    sinks.write_table(recovery.recovery_actions(shipments, processes), f"{root}/actions")
    actions = spark.read.parquet(f"{root}/actions")
    sinks.write_outbox(
        actions.where("action = 'send'").select("shop_key", F.col("seq").alias("request_seq"), F.col("payload").alias("body")),
        f"{root}/outbox",
    )
    sinks.write_poll_list(
        actions.where("action = 'poll'").select(
            "shop_key", "process_id", F.col("payload").alias("url"), F.col("seq").alias("poll_seq"), "batch_no"
        ),
        f"{root}/poll_list",
    )
    return actions


def parcel_rescue(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Tracking numbers for items of the backlog whose parcel carries a wrong reference or zip."""
    ctx = RunContext(spark, tables_dir, profile)
    width = manifests.check_required_columns(ctx.lines)
    names = ["parcel_number", "parcel_ref", "recipient_zip", "recipient_name"]
    rows = manifests.manifest_columns(ctx.lines, [*manifests.REQUIRED_COLUMNS, "recipient_name"], names, width)
    lines = rescue.line_keys(rows.join(ctx.arrivals, "file_name"), ctx.tables.order_headers)
    backlog = matching.unmatched_open_items(ctx.open_items, ctx.assignments).select("shop_key", "item_id")
    waiting = ctx.open_items.join(backlog, ["shop_key", "item_id"], "left_semi")
    return rescue.rescue_parcels(waiting, lines).select(
        "shop_key", "item_id", "parcel_number", "file_name", "line_no", "agreements"
    )


def shipment_timeline(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Everything that happened to each open item, numbered in time order, for customer service."""
    ctx = RunContext(spark, tables_dir, profile)
    acks, answers = all_confirmations(ctx), ctx.tables.status_responses
    rows = sum(table.count() for table in (ctx.tables.order_items, ctx.tables.manifest_lines, acks, answers))
    return timeline.shipment_timeline(ctx.open_items, ctx.parcels, ctx.arrivals, acks, answers, rows)


def confirmation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether accepted confirmations carry the tracking number of a parcel of the item's order."""
    ctx = RunContext(spark, tables_dir)
    return confirmations.confirmation_audit(all_confirmations(ctx), ctx.tables.order_items, ctx.rows)


def parcel_known_at_send(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parcel the carrier had last listed for an item's order when each confirmation was sent."""
    ctx = RunContext(spark, tables_dir)
    return confirmations.parcel_known_at_send(all_confirmations(ctx), ctx.tables.order_items, ctx.parcels, ctx.arrivals)


def shipping_survival(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Per shop, the share of items shipped within so many days, items still waiting included."""
    ctx = RunContext(spark, tables_dir, profile)
    backlog = matching.unmatched_open_items(ctx.open_items, ctx.assignments)
    return survival.shipping_survival(ctx.assignments, backlog, ctx.arrivals)


def reexported_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest files whose parcels another file holds, wholly or mostly."""
    return reexports.reexported_files(RunContext(spark, tables_dir).rows)


def rejection_shift_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days with a steady share of refused confirmations per shop, to trace what changed it."""
    return shifts.rejection_shift_points(RunContext(spark, tables_dir).tables.submission_acks)


def overdue_answers_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Accepted confirmations without a final answer in time, from the stored answers read as streams."""
    work = work_dir or scratch_path(spark, "overdue")
    # Streams take a folder or a pattern; a table may be a single file.
    acks, answers = (f"{tables_dir.rstrip('/')}/{name}.parquet*" for name in ("submission_acks", "status_responses"))
    return overdue.overdue_answers(spark, acks, answers, f"{work}/seen", f"{work}/checkpoint")


def resend_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For items confirmed more than once: how often a later send was accepted, per shop and refusal."""
    return resends.resend_outcomes(all_confirmations(RunContext(spark, tables_dir)))
