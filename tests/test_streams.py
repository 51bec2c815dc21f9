"""Restart behaviour of the manifest inbox streams."""

import datetime as dt
import os

import pytest
from tracklink.streaming import answers

HEADER = "parcel_number;parcel_reference1;recipient_zip"


def _write(folder, name, lines, when):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")
    seconds = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (seconds, seconds))


def _open_items(spark):
    rows = [
        ("s", "1_S", 1, dt.datetime(2024, 1, 1), "a", "1000AA"),
        ("s", "2_S", 2, dt.datetime(2024, 1, 2), "b", "2000BB"),
    ]
    return spark.createDataFrame(
        rows, "shop_key STRING, order_ref STRING, order_id BIGINT, placed_at TIMESTAMP_NTZ, item_id STRING, zip STRING"
    ).selectExpr("*", "'o' AS offer_ref", "'e' AS ean")


def test_rejection_monitor_counts_late_acks(spark, workdir):
    from tracklink.streaming.answers import ACK_SCHEMA, ack_rejection_monitor

    source, out, ckpt = (os.path.join(workdir, n) for n in ("acks", "out", "ckpt"))
    t = dt.datetime(2026, 5, 1, 10, 0)
    ok = '{"processStatusId": "1"}'
    first = [("s", "a", "0001", t + dt.timedelta(minutes=1), 200, ok),
             ("s", "b", "0002", t + dt.timedelta(minutes=20), 500, None)]
    spark.createDataFrame(first, ACK_SCHEMA).write.parquet(os.path.join(source, "part1"))
    # The stream reads parquet files directly in its folder: link the written files up one level.
    for name in os.listdir(os.path.join(source, "part1")):
        if name.endswith(".parquet"):
            os.link(os.path.join(source, "part1", name), os.path.join(source, "1-" + name))

    def run():
        rows = ack_rejection_monitor(spark, source, out, ckpt).collect()
        return sorted((r.window_start, r.acks, r.rejected) for r in rows)

    assert run() == [(t, 1, 0), (t + dt.timedelta(minutes=15), 1, 1)]
    # A late ack for the first window arrives in a later file; a restart without new files changes nothing.
    late = [("s", "c", None, t + dt.timedelta(minutes=5), None, None)]
    spark.createDataFrame(late, ACK_SCHEMA).write.parquet(os.path.join(source, "part2"))
    for name in os.listdir(os.path.join(source, "part2")):
        if name.endswith(".parquet"):
            os.link(os.path.join(source, "part2", name), os.path.join(source, "2-" + name))
    assert run() == [(t, 2, 1), (t + dt.timedelta(minutes=15), 1, 1)]
    assert run() == [(t, 2, 1), (t + dt.timedelta(minutes=15), 1, 1)]


def test_latest_status_survives_a_crash_before_the_commit(spark, workdir):
    """The table was written but the batch not committed: the replay must finish and change nothing."""
    source, table, checkpoint = (os.path.join(workdir, name) for name in ("in", "table", "checkpoint"))
    body = '{"processStatusId": 1, "status": "%s", "entityId": "7"}'  # made up for the test
    for day, status in enumerate(("PENDING", "SUCCESS"), 1):
        spark.sql(
            f"SELECT 'a' shop_key, 1L process_status_id, TIMESTAMP_NTZ '2026-05-0{day} 10:00:00' polled_at, 200 http_status, "
            f"'{body % status}' body"
        ).write.mode("append").parquet(source)
        result = answers.latest_status_stream(spark, source, table, checkpoint).collect()
    commits = os.path.join(checkpoint, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    assert answers.latest_status_stream(spark, source, table, checkpoint).collect() == result
    assert [r.status for r in result] == ["SUCCESS"]
