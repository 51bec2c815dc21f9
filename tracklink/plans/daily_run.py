"""The whole run for one shop profile, with all of its side outputs.

1. Resolve the profile's shops (an unknown shop fails before anything is written).
2. Read every manifest file of the inbox by header names and write the parcels table.
3. Build the per-shop shipment requests, store the shipments and write the outbox.
4. From the stored acknowledgements, write the poll list of process ids.
5. Join the stored status answers to the shipments and write one report per shop.

The returned rows are the report rows.  Every output is overwritten, so the
same inputs give the same rows and files when run twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tracklink.operators import polling, statuses
from tracklink.plans.context import DEFAULT_CARRIER, DEFAULT_PROFILE, RunContext
from tracklink.sources import manifests, sinks


@dataclass
class RunOutputs:
    root: str

    @property
    def parcels(self) -> str:
        return f"{self.root}/parcels"

    @property
    def shipments(self) -> str:
        return f"{self.root}/shipments"

    @property
    def outbox(self) -> str:
        return f"{self.root}/outbox"

    @property
    def poll_list(self) -> str:
        return f"{self.root}/poll_list"

    @property
    def report_rows(self) -> str:
        return f"{self.root}/report_rows"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"


def daily_shipping_run(
    spark: SparkSession,
    tables_dir: str,
    inbox: str,
    out_root: str,
    profile: str = DEFAULT_PROFILE,
    carrier: str = DEFAULT_CARRIER,
    run_stamp: str = "run",
) -> DataFrame:
    out = RunOutputs(out_root)
    ctx = RunContext(spark, tables_dir, profile, carrier, lines=manifests.read_manifest_folder(spark, inbox))
    ctx.shops  # resolves and validates the profile before any output
    sinks.write_table(ctx.parcels, out.parcels)
    ctx.__dict__["parcels"] = spark.read.parquet(out.parcels)
    sinks.write_table(ctx.requests, out.shipments)
    shipments = spark.read.parquet(out.shipments)
    sinks.write_outbox(shipments, out.outbox)
    sinks.write_poll_list(polling.poll_status_list(ctx.tables.submission_acks), out.poll_list)
    report = statuses.shipment_report(ctx.tables.status_responses, shipments)
    sinks.write_reports(report, out.report_rows, out.reports, run_stamp)
    return sinks.staged_report(report, out.report_rows)
