"""Follow-up jobs on hand-written rows: late answers, restarts, wrong references, unfinished runs."""

from datetime import datetime, timedelta

import pytest

from tracklink.operators.recovery import item_processes, recovery_actions
from tracklink.operators.rescue import line_keys, rescue_parcels
from tracklink.streaming.answers import ACK_SCHEMA, STATUS_SCHEMA
from tracklink.streaming.overdue import overdue_answers

NOON = datetime(2026, 5, 1, 12)


def at(hours):
    return NOON + timedelta(hours=hours)


def accepted(item, process, hours):
    return ("s", item, "P", at(hours), 202, f'{{"processStatusId": "{process}"}}')


def answer(process, hours, status="SUCCESS", code=200):
    return ("s", process, at(hours), code, f'{{"status": "{status}"}}')


def test_overdue_answers_over_restarts(spark, workdir):
    acks, polls = f"{workdir}/acks", f"{workdir}/polls"

    def run():
        rows = overdue_answers(spark, acks, polls, f"{workdir}/seen", f"{workdir}/checkpoint", max_files_per_trigger=1).collect()
        return {(r["process_id"], r["sent_at"], r["settled_at"]) for r in rows}

    def add(folder, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)

    add(acks, [accepted("a", 1, 0), accepted("b", 2, 0), accepted("c", 3, 0), accepted("late", 4, 9)], ACK_SCHEMA)
    add(polls, [answer(1, 1), answer(2, 1, "PENDING"), answer(3, 6), answer(9, 10, code=500)], STATUS_SCHEMA)
    first = {("2", NOON, None), ("3", NOON, at(6))}
    assert run() == first
    assert run() == first  # nothing new
    # An answer polled in time arrives late, an earlier confirmation shows up, and a repeated row changes nothing.
    add(polls, [answer(2, 3), answer(3, 6)], STATUS_SCHEMA)
    add(acks, [accepted("late", 4, 1)], ACK_SCHEMA)
    assert run() == {("3", NOON, at(6)), ("4", at(1), None)}


@pytest.fixture(scope="module")
def shipments(spark):
    rows = [("s", k, item, None if item == "no parcel" else "P", f"body {item}") for k, item in enumerate(
        ["refused", "done", "waiting", "failed", "half", "no parcel", "never"], 1)]
    return spark.createDataFrame(rows, "shop_key string, request_seq long, item_id string, parcel_number string, body string")


def test_recovery_confirms_nothing_twice(spark, shipments):
    acks = [
        ("s", "refused", "P", at(0), 400, "{}"), accepted("done", 1, 0), accepted("done", 11, 1), accepted("waiting", 2, 1),
        accepted("waiting", 2, 1), accepted("failed", 3, 0), accepted("half", 4, 0), accepted("half", 5, 0),
        ("s", "never", "P", at(0), None, None),
    ]
    status = [("s", 1, "FAILURE"), ("s", 11, "SUCCESS"), ("s", 2, "PENDING"), ("s", 3, "TIMEOUT"), ("s", 4, "FAILURE")]
    latest = spark.createDataFrame(status, "shop_key string, process_status_id long, status string")
    actions = recovery_actions(shipments, item_processes(spark.createDataFrame(acks, ACK_SCHEMA), latest), "u/", batch_size=2)
    assert {tuple(r)[1:] for r in actions.collect()} == {
        ("poll", 1, 0, "half", "5", "u/5"), ("poll", 2, 0, "waiting", "2", "u/2"),
        ("send", 1, 0, "refused", None, "body refused"), ("send", 2, 0, "failed", None, "body failed"),
        ("send", 3, 1, "never", None, "body never"),
    }


def test_rescue_needs_two_agreements(spark):
    items = [("s", f"i{k}", 100 + k, "12 34ab", "Élodie", f"van der Berg{k}") for k in range(9)] + [("s", "i0", 100, None, None, " ")]
    waiting = spark.createDataFrame(items, "shop_key string, item_id string, order_id long, zip string, first_name string, surname string")
    lines = [  # reference, zip, name, hours
        ("100", "9999XX", "élodie VANDERBERG0", 1),  # order and name
        ("555_i1", "1234AB", "other", 2), ("101", "1234AB", "Élodie van der Berg1", 3),  # three agreements win over two
        ("typo", "1234AB", "Élodie van der Berg2", 1),  # unreadable order number
        ("103", "9999XX", "someone", 1),  # order alone
        ("108", "1234AB", "Élodie van der Berg4", 1),  # zip and name, but another known order
        ("777", "1234 ab", "Élodievan der Berg5", 5), ("777", "1234 ab", "Élodievan der Berg5", 4),  # unknown order, earliest line
        ("RET_i6", "1234AB", "Élodie van der Berg6", 1),  # a return
        (None, "1234AB", "Elodie van der Berg7", 1),  # accents count
    ]
    rows = [("f", k, f"P{k}", ref, zip_code, name, at(hours)) for k, (ref, zip_code, name, hours) in enumerate(lines)]
    rows.append(("f", 99, None, "100_i0", "1234AB", "Élodie van der Berg0", at(0)))  # no tracking number
    manifest = spark.createDataFrame(
        rows, "file_name string, line_no int, parcel_number string, parcel_ref string, recipient_zip string, recipient_name string, arrived_at timestamp_ntz"
    )
    headers = spark.createDataFrame([(f"{100 + k}_H",) for k in range(9)] + [("X1_H",)], "order_ref string")
    found = rescue_parcels(waiting, line_keys(manifest, headers)).collect()
    assert {(r["item_id"], r["parcel_number"], r["agreements"]) for r in found} == {
        ("i0", "P0", 2), ("i1", "P2", 3), ("i2", "P3", 2), ("i5", "P7", 2), ("i8", "P5", 2)
    }


def test_recovery_parses_the_confirmations_once(spark, workdir, monkeypatch):
    from pyspark.sql import functions as F

    from tracklink.operators import recovery
    from tracklink.plans import followup

    tables = {
        "shop_settings": "shop_key STRING", "run_profiles": "profile STRING", "order_headers": "order_ref STRING",
        "submission_acks": "shop_key STRING, item_id STRING, parcel_number STRING, sent_at TIMESTAMP_NTZ, http_status INT, body STRING",
        "status_responses": "shop_key STRING, process_status_id BIGINT, polled_at TIMESTAMP_NTZ, http_status INT, body STRING",
    }
    tables["resend_acks"] = tables["submission_acks"]
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{workdir}/{name}.parquet")
    shipments = spark.createDataFrame(
        [("s", "a", "0001", 1, "{}")], "shop_key STRING, item_id STRING, parcel_number STRING, request_seq BIGINT, body STRING"
    )
    monkeypatch.setattr(followup, "store_shipments", lambda ctx, path: shipments)
    given, actions = [], recovery.recovery_actions
    monkeypatch.setattr(recovery, "recovery_actions", lambda ships, processes: given.append(processes) or actions(ships, processes))
    found = followup.recovery_run(spark, workdir, out_root=f"{workdir}/out").select("action", "item_id", F.col("seq").cast("int"))
    assert [tuple(row) for row in found.collect()] == [("send", "a", 1)]
    assert given[0].inputFiles() and all("/out/processes/" in name for name in given[0].inputFiles())
