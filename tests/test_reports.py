"""Reports of runs without rows and of shops whose key looks like a number."""

import os

import pytest
from pyspark.sql import functions as F

from tracklink.operators.statuses import REPORT_COLUMNS
from tracklink.plans.core import shipment_report
from tracklink.plans.daily_run import daily_shipping_run
from tracklink.sources.sinks import write_reports
from tracklink.sources.tables import TABLE_NAMES, Tables


def _report(spark, where):
    columns = {"shop_key": "'007'", "fields": "map('status', 'SUCCESS')"}
    return spark.sql("SELECT " + ", ".join(f"{columns.get(c, 'CAST(NULL AS STRING)')} AS {c}" for c in REPORT_COLUMNS) + f" WHERE {where}")


def test_no_answers_give_no_report(spark, workdir):
    assert write_reports(_report(spark, "false"), os.path.join(workdir, "s"), os.path.join(workdir, "out"), "t") == []


def test_numeric_shop_keys_stay_text(spark, workdir):
    out = os.path.join(workdir, "out")
    assert write_reports(_report(spark, "true"), os.path.join(workdir, "s"), out, "t") == ["007"]
    assert os.listdir(out) == ["shop_key=007"]


def _daily_run(spark, tables):
    inbox = os.path.join(tables, "inbox")
    os.mkdir(inbox)
    with open(os.path.join(inbox, "a.csv"), "w") as file:
        file.write("parcel_number;parcel_reference1;recipient_zip\n1;1200000007_;6954CK\n")
    return daily_shipping_run(spark, tables, inbox, os.path.join(tables, "out"))


def _tables(spark, data_root, folder, answers):
    """The smallest tables with 007 as the only shop and those of its answers that ``answers`` selects."""
    stored = Tables(spark, f"{data_root}/sf0.001")
    for name in TABLE_NAMES:
        table = stored.read(name)
        if "shop_key" in table.columns:
            table = table.where("shop_key = 'homeline'").withColumn("shop_key", F.lit("007"))
        if name == "run_profiles":
            table = table.where("profile = 'daily'").withColumn("enabled_shops", F.lit("007"))
        if name == "status_responses":
            table = table.where(answers)
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [shipment_report, _daily_run])
def test_jobs_without_successful_answers_return_no_rows(spark, data_root, workdir, job):
    report = job(spark, _tables(spark, data_root, workdir, "http_status >= 300"))
    assert report.columns == list(REPORT_COLUMNS) and report.count() == 0


@pytest.mark.parametrize("job", [shipment_report, _daily_run])
def test_jobs_return_numeric_shop_keys_as_text(spark, data_root, workdir, job):
    rows = job(spark, _tables(spark, data_root, workdir, "true")).select("shop_key").distinct().collect()
    assert [r.shop_key for r in rows] == ["007"]
