"""Diagnostic and reporting jobs over a folder of stored tables.

Manifest-based jobs read the stored manifest lines through the same
header-aligned parser as a manifest folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.operators import (
    acks as ack_ops,
    groups,
    manifest_checks as mc,
    matching,
    metrics,
    order_checks as oc,
    parcels as parcel_ops,
    polling,
    risk,
    statuses,
)
from tracklink.plans.context import DEFAULT_PROFILE, RunContext
from tracklink.session import scratch_path
from tracklink.sources import manifests, sinks


def _ctx(spark, tables_dir, profile=DEFAULT_PROFILE) -> RunContext:
    return RunContext(spark, tables_dir, profile)


# Manifest files --------------------------------------------------------------

def unparsed_references(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Manifest rows whose reference has no usable order number, with the reason; writes them to a quarantine table."""
    rejected = parcel_ops.unparsed_references(_ctx(spark, tables_dir).rows)
    path = quarantine or scratch_path(spark, "unparsed_references")
    sinks.write_table(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def duplicate_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel numbers listed on more than one manifest line."""
    ctx = _ctx(spark, tables_dir)
    return mc.duplicate_parcels(ctx.rows, ctx.arrivals)


def manifest_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest file: header, arrival, line counts, completeness, parsed and dropped rows."""
    ctx = _ctx(spark, tables_dir)
    parcels = parcel_ops.load_parcels(manifests.manifest_rows(ctx.lines, check=False))
    return mc.manifest_file_inventory(ctx.lines, ctx.arrivals, parcels)


def manifest_header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct manifest header layouts with their file and line counts."""
    return mc.manifest_header_variants(_ctx(spark, tables_dir).lines)


def null_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value tokens found in the required manifest columns."""
    return mc.null_token_counts(_ctx(spark, tables_dir).lines)


def parcel_number_format_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest lines whose tracking number is missing or not 14 digits."""
    return mc.parcel_number_format_issues(_ctx(spark, tables_dir).rows)


def file_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between a file's last shipping date and its arrival."""
    ctx = _ctx(spark, tables_dir)
    return mc.file_arrival_delay(ctx.lines, ctx.arrivals)


def multi_parcel_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders shipped in several parcels."""
    return mc.multi_parcel_orders(_ctx(spark, tables_dir).parcels)


def approx_daily_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tracking numbers received per arrival date."""
    ctx = _ctx(spark, tables_dir)
    return mc.daily_parcel_counts(ctx.parcels, ctx.arrivals)


def consolidated_order_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders grouped through shared tracking numbers, directly or through chains."""
    return groups.consolidated_order_groups(_ctx(spark, tables_dir).parcels)


def foreign_item_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels whose reference suffix names an item the order does not have."""
    ctx = _ctx(spark, tables_dir)
    return oc.foreign_item_refs(ctx.parcels, ctx.tables.order_items)


def inactive_orders_with_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that are not open yet appear on carrier manifests."""
    ctx = _ctx(spark, tables_dir)
    return oc.inactive_orders_with_parcels(ctx.tables.order_headers, ctx.tables.order_items, ctx.parcels)


# Orders against parcels -------------------------------------------------------

def orphan_parcels(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Parcels whose order belongs to no open order of any enabled shop."""
    ctx = _ctx(spark, tables_dir, profile)
    return oc.orphan_parcels(ctx.parcels, ctx.open_items)


def zip_mismatch_parcels(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Parcels of open orders whose zip matches none of the order's item zips."""
    ctx = _ctx(spark, tables_dir, profile)
    return oc.zip_mismatch_parcels(ctx.parcels, ctx.open_items)


def overlapping_shop_items(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Open items claimed by several enabled shops."""
    return oc.overlapping_shop_items(_ctx(spark, tables_dir, profile).open_items)


def repeated_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order item ids on more than one order line."""
    return oc.repeated_item_ids(_ctx(spark, tables_dir).tables.order_items)


def item_suffix_disagreements(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Items whose assigned parcel does not name them while another candidate does."""
    ctx = _ctx(spark, tables_dir, profile)
    return oc.item_suffix_disagreements(ctx.open_items, ctx.parcels, ctx.assignments)


def zip_normalized_rematch(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Per shop: how many more items would match with normalized zips."""
    ctx = _ctx(spark, tables_dir, profile)
    return metrics.zip_normalized_rematch(
        ctx.shops, ctx.assignments, oc.normalized_matches(ctx.open_items, ctx.parcels)
    )


def shop_match_rates(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Open, matched and unmatched items per enabled shop."""
    ctx = _ctx(spark, tables_dir, profile)
    return metrics.shop_match_rates(ctx.shops, ctx.open_items, ctx.assignments)


def top_open_eans(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """The 20 articles with the most open order lines."""
    return metrics.top_open_eans(_ctx(spark, tables_dir, profile).open_items)


def approx_top_unmatched_zips(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """The heaviest recipient zips among items still waiting for a parcel."""
    ctx = _ctx(spark, tables_dir, profile)
    return metrics.top_unmatched_zips(matching.unmatched_open_items(ctx.open_items, ctx.assignments))


def daily_shipment_counts(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Shipment requests per shop and placement date."""
    return metrics.daily_shipment_counts(_ctx(spark, tables_dir, profile).requests)


def batch_summary(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Size, sequence range and distinct orders of each batch of 100 requests."""
    return metrics.batch_summary(_ctx(spark, tables_dir, profile).requests)


def ship_lag_by_shop(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Per shop: mean and maximum hours from placement to the winning manifest's arrival."""
    ctx = _ctx(spark, tables_dir, profile)
    return metrics.ship_lag_by_shop(ctx.assignments, ctx.arrivals)


def approx_ship_lag_quantiles(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Per shop: approximate median, 90th and 99th percentile of the manifest lag."""
    ctx = _ctx(spark, tables_dir, profile)
    return metrics.approx_ship_lag_quantiles(ctx.assignments, ctx.arrivals)


def ack_latency_by_shop(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Per shop: hours from the winning manifest's arrival to the first confirmation sent."""
    ctx = _ctx(spark, tables_dir, profile)
    return metrics.ack_latency_by_shop(ctx.assignments, ctx.arrivals, ctx.tables.submission_acks)


# Acknowledgements and statuses --------------------------------------------------

def rejected_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmations refused, unanswered or without a process id."""
    return ack_ops.rejected_submissions(_ctx(spark, tables_dir).tables.submission_acks)


def duplicate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items confirmed more than once per shop."""
    return ack_ops.duplicate_submissions(_ctx(spark, tables_dir).tables.submission_acks)


def latest_process_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest successful status answer per polled process."""
    return statuses.latest_process_status(_ctx(spark, tables_dir).tables.status_responses)


def _poll_and_latest(ctx: RunContext):
    return (
        polling.poll_status_list(ctx.tables.submission_acks),
        statuses.latest_process_status(ctx.tables.status_responses),
    )


def failed_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process ids that never got a successful status answer."""
    ctx = _ctx(spark, tables_dir)
    return statuses.failed_polls(polling.poll_status_list(ctx.tables.submission_acks), ctx.tables.status_responses)


def pending_processes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process ids still waiting for a final answer."""
    return statuses.pending_processes(*_poll_and_latest(_ctx(spark, tables_dir)))


def status_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, polled processes per final outcome."""
    return statuses.status_outcome_summary(*_poll_and_latest(_ctx(spark, tables_dir)))


def status_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful status answers flattened to one row per top-level field."""
    return statuses.status_fields(_ctx(spark, tables_dir).tables.status_responses)


def status_key_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of successful status answers."""
    return statuses.status_key_catalog(_ctx(spark, tables_dir).tables.status_responses)


def _report(ctx: RunContext) -> DataFrame:
    return statuses.shipment_report(ctx.tables.status_responses, ctx.assignments)


def unknown_entity_statuses(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Successful answers naming no item shipped by that shop."""
    return statuses.unknown_entity_statuses(_report(_ctx(spark, tables_dir, profile)))


def unknown_shop_statuses(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Status answers of shops the profile does not enable, per shop key."""
    ctx = _ctx(spark, tables_dir, profile)
    return statuses.unknown_shop_statuses(ctx.tables.status_responses, ctx.shops)


def _ledger(ctx: RunContext) -> DataFrame:
    return ack_ops.item_ledger(
        ctx.requests, ctx.tables.submission_acks, statuses.latest_process_status(ctx.tables.status_responses)
    )


def item_ledger(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """End-to-end state of every assigned shipment."""
    return _ledger(_ctx(spark, tables_dir, profile))


def resend_candidates(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Shipments never sent, refused or failed that can be sent again."""
    return ack_ops.resend_candidates(_ledger(_ctx(spark, tables_dir, profile)))


def report_shops(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Requests, polls and report rows per enabled shop."""
    ctx = _ctx(spark, tables_dir, profile)
    return metrics.report_shops(
        ctx.shops, ctx.assignments, polling.poll_status_list(ctx.tables.submission_acks), _report(ctx)
    )


def rejection_risk_scores(spark: SparkSession, tables_dir: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Unsent shipments scored by the risk that their confirmation is refused."""
    ctx = _ctx(spark, tables_dir, profile)
    unsent = _ledger(ctx).where(F.col("state") == "not_sent")
    return risk.rejection_risk_scores(ctx.tables.submission_acks, unsent)
