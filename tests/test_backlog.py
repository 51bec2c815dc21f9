"""The stale backlog with the default and an explicit reference time."""

import datetime as dt

import duckdb

from tracklink.plans import core


def test_explicit_reference_time(spark, data_root):
    tables = f"{data_root}/sf0.01"
    latest = duckdb.sql(f"SELECT max(arrived_at) FROM '{tables}/manifest_lines.parquet'").fetchall()[0][0]
    default = {tuple(r) for r in core.stale_open_items(spark, tables).collect()}
    explicit = {tuple(r) for r in core.stale_open_items(spark, tables, as_of=latest).collect()}
    assert default and default == explicit
    # Long before any order was placed nothing is stale yet.
    assert core.stale_open_items(spark, tables, as_of=dt.datetime(2000, 1, 1)).count() == 0
    # A larger age threshold keeps a subset.
    older = {r["item_id"] for r in core.stale_open_items(spark, tables, days=30).collect()}
    assert older <= {r[1] for r in default}
