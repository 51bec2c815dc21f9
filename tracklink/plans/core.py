"""Jobs of the main reconciliation flow over a folder of stored tables.

Each function takes ``(spark, tables_dir)`` and returns the DataFrame of its
result.  Jobs whose result feeds later runs also store it (outbox, poll
list, shipments) below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tracklink.operators import matching, metrics, orders, polling, shops, statuses
from tracklink.operators.orders import OPEN_ITEM_COLUMNS
from tracklink.operators.requests import REQUEST_COLUMNS
from tracklink.plans.context import DEFAULT_PROFILE, RunContext
from tracklink.session import scratch_path
from tracklink.sources import sinks


def enabled_shops(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Clean shop keys of a run profile with their patterns and suffix letters."""
    return RunContext(spark, tables_dir, profile).shops


def open_items(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Open order items per enabled shop with a numeric order id."""
    return RunContext(spark, tables_dir, profile).open_items.select(*OPEN_ITEM_COLUMNS)


def match_candidates(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """All (open item, parcel) pairs with the same order number and recipient zip."""
    return RunContext(spark, tables_dir, profile).candidates


def tracking_assignments(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """The tracking number each open item gets: its first matching parcel per shop."""
    return RunContext(spark, tables_dir, profile).assignments.drop("item_refs")


def store_shipments(ctx: RunContext, path: str | None = None) -> DataFrame:
    """Write the numbered shipments once and return them read back.

    Later steps (outbox, reports, ledgers) then read the stored table instead
    of recomputing the joins and the numbering.
    """
    path = path or scratch_path(ctx.spark, "shipments")
    sinks.write_table(ctx.requests, path)
    return ctx.spark.read.parquet(path)


def shipment_requests(
    spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE, outbox: str | None = None
) -> DataFrame:
    """Ordered confirmation requests per shop; stores the shipments and writes the outbox."""
    ctx = RunContext(spark, tables_dir, profile)
    shipments = store_shipments(ctx)
    sinks.write_outbox(shipments, outbox or scratch_path(spark, "outbox"))
    return shipments.select(*REQUEST_COLUMNS)


def poll_status_list(spark: SparkSession, tables_dir: str, poll_dir: str | None = None) -> DataFrame:
    """Process ids to poll, once each, numbered and batched per shop; writes the list."""
    ctx = RunContext(spark, tables_dir)
    path = poll_dir or scratch_path(spark, "poll_list")
    sinks.write_poll_list(polling.poll_status_list(ctx.tables.submission_acks), path)
    return spark.read.json(path, schema="process_id STRING, url STRING, poll_seq BIGINT, batch_no INT, shop_key STRING").select(
        "shop_key", "process_id", "url", "poll_seq", "batch_no"
    )


def poll_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process ids to poll grouped into ordered batches of up to 100 per shop."""
    acks = RunContext(spark, tables_dir).tables.submission_acks
    return polling.poll_batches(polling.poll_status_list(acks))


def shipment_report(
    spark: SparkSession,
    tables_dir: str,
    profile: str = DEFAULT_PROFILE,
    report_dir: str | None = None,
    run_stamp: str = "run",
) -> DataFrame:
    """Successful status answers joined to the shipments; writes one report per shop."""
    ctx = RunContext(spark, tables_dir, profile)
    report = statuses.shipment_report(ctx.tables.status_responses, ctx.assignments)
    staging = scratch_path(spark, "report_rows")
    sinks.write_reports(report, staging, report_dir or scratch_path(spark, "reports"), run_stamp)
    return sinks.staged_report(report, staging)


def unmatched_open_items(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """The shipping backlog: open items per shop that no parcel matches yet."""
    ctx = RunContext(spark, tables_dir, profile)
    return matching.unmatched_open_items(ctx.open_items, ctx.assignments).select(
        "shop_key", "item_id", "order_ref", "order_id", "placed_at", "zip"
    )


def orders_without_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers without order lines, which the open-items read drops."""
    t = RunContext(spark, tables_dir).tables
    return orders.orders_without_items(t.order_headers, t.order_items)


def unassigned_active_orders(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Active orders with items whose shop name no enabled pattern catches, per name."""
    ctx = RunContext(spark, tables_dir, profile)
    return orders.unassigned_active_orders(ctx.tables.order_headers, ctx.tables.order_items, ctx.shops)


def shop_pattern_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw shop names each configured pattern catches, with their order counts."""
    t = RunContext(spark, tables_dir).tables
    return shops.shop_pattern_coverage(t.shop_settings, t.order_headers)


STALE_AFTER_DAYS = 3


def stale_open_items(
    spark: SparkSession,
    tables_dir: str,
    profile: str = DEFAULT_PROFILE,
    days: int = STALE_AFTER_DAYS,
    as_of=None,
) -> DataFrame:
    """Open items still without a parcel more than ``days`` days after their order was placed.

    The follow-up list for the carrier: rows of the backlog whose placement
    time lies more than ``days`` days before ``as_of``.  ``as_of`` defaults to
    the latest manifest arrival, the last moment the carrier's data covers,
    so the same tables always give the same list; items without a
    placement time cannot age and are left out.  ``age_days`` is the
    fractional age at ``as_of``.
    """
    ctx = RunContext(spark, tables_dir, profile)
    if as_of is None:
        # A scalar subquery: evaluated once by Spark, never collected to the driver.
        now = ctx.tables.manifest_lines.agg(F.max("arrived_at")).scalar()
    else:
        now = F.lit(str(as_of)).cast("timestamp_ntz")
    backlog = matching.unmatched_open_items(ctx.open_items, ctx.assignments)
    age = metrics.lag_hours(F.col("placed_at"), now) / 24.0
    return (
        backlog.where(F.col("placed_at").isNotNull())
        .withColumn("age_days", age)
        .where(F.col("age_days") > days)
        .select("shop_key", "item_id", "order_ref", "order_id", "placed_at", "zip", "age_days")
    )

