"""Merged ledgers: merging a batch again changes nothing, and any grouping gives the same table."""

import os

from pyspark.sql import functions as F

from tracklink.plans import ledgers
from tracklink.plans.context import RunContext


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_parcel_master_reruns_and_groupings(spark, data_root, workdir):
    tables = f"{data_root}/sf0.001"
    at_once, halves = os.path.join(workdir, "at_once"), os.path.join(workdir, "halves")
    first = _rows(ledgers.parcel_master_upsert(spark, tables, at_once))
    assert _rows(ledgers.parcel_master_upsert(spark, tables, at_once)) == first

    # Late files first, then all files before them, one of them twice.
    ctx = RunContext(spark, tables)
    rows = ctx.rows.join(ctx.arrivals, "file_name")
    arrived = sorted(r["arrived_at"] for r in ctx.arrivals.collect())
    middle = arrived[len(arrived) // 2]
    ledgers.parcel_master_upsert(spark, tables, halves, since=middle)
    assert _rows(ledgers.read_parcel_master(spark, halves)) != first
    ledgers.merge_manifest_files(rows.where(F.col("arrived_at") < F.lit(middle)), halves)
    ledgers.merge_manifest_files(rows.where(F.col("arrived_at") == F.lit(arrived[0])), halves)
    assert _rows(ledgers.read_parcel_master(spark, halves)) == first


def test_late_acknowledgements_of_a_merged_day_count(spark, data_root, workdir):
    acks = RunContext(spark, f"{data_root}/sf0.001").tables.submission_acks
    path, whole = os.path.join(workdir, "acks"), os.path.join(workdir, "whole")
    ledgers.merge_ack_days(acks.where(F.hour("sent_at") < 12), path)
    ledgers.merge_ack_days(acks, path)
    ledgers.merge_ack_days(acks, whole)
    full = _rows(ledgers.read_ack_ledger(spark, whole))
    assert _rows(ledgers.read_ack_ledger(spark, path)) == full
    ledgers.merge_ack_days(acks, path)
    assert _rows(ledgers.read_ack_ledger(spark, path)) == full
