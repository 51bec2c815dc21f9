"""A small hand-built run covering the matching rules end to end."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tracklink.operators.matching import match_candidates, tracking_assignments
from tracklink.operators.orders import open_items
from tracklink.operators.parcels import load_parcels
from tracklink.operators.requests import shipment_requests
from tracklink.sources.manifests import manifest_rows, read_manifest_folder

HEADERS = [
    ("100_N", 1, "north", dt.datetime(2024, 1, 5)),
    ("101_N", 1, "North-2", dt.datetime(2024, 1, 6)),
    ("102_N", 0, "north", dt.datetime(2024, 1, 4)),
    ("103_N", 1, "north", dt.datetime(2024, 1, 3)),
    ("104", 1, "south", None),
    ("105_S", 2, "south", dt.datetime(2024, 1, 2)),
    ("106_S", 1, "south", dt.datetime(2024, 1, 7)),
    ("107_W", 1, "west", dt.datetime(2024, 1, 8)),
    ("108_N", 1, "north", dt.datetime(2024, 1, 1)),
]
ITEMS = [
    ("100_N", "i1", "1000AA"), ("100_N", "i2", "1000AA"), ("101_N", "i3", "2000BB"),
    ("102_N", "i4", "3000CC"), ("104", "i5", None), ("105_S", "i6", "4000DD"),
    ("106_S", "i7", "5000EE"), ("107_W", "i8", "6000FF"), ("108_N", "i1", "7000GG"),
]
A_CSV = """parcel_number;parcel_reference1;recipient_zip
0001;100_i1;1000AA
0002;101_i3;2000 BB
0003;102_i4;3000CC
0004;104;NA
0005;RET_9;1000AA
0006;;1000AA
0007;100.5_x;1000AA
"""
B_CSV = """recipient_zip;weight;parcel_reference1;parcel_number
1000AA;2;100_i2;0008
4000DD;1;105_i6;0009
5000EE;1;0106_i7;
6000FF;1;107_i8;0011
7000GG;1;108_i1;0012
"""


def _inputs(spark, folder):
    for name, text in (("a.csv", A_CSV), ("b.csv", B_CSV)):
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    headers = spark.createDataFrame(HEADERS, "order_ref STRING, active INT, shop STRING, placed_at TIMESTAMP_NTZ")
    items = spark.createDataFrame(
        [(o, i, "01", "A", "B", z, "offer", "123") for o, i, z in ITEMS],
        "order_ref STRING, item_id STRING, salutation STRING, first_name STRING, surname STRING, "
        "zip STRING, offer_ref STRING, ean STRING",
    )
    shops = spark.createDataFrame(
        [("north", "NORTH%", "N"), ("south", "south", "S")], "shop_key STRING, shop_pattern STRING, shop_letter STRING"
    )
    return headers, items, shops


def test_requests_of_the_edge_run(spark, workdir):
    headers, items, shops = _inputs(spark, workdir)
    parcels = load_parcels(manifest_rows(read_manifest_folder(spark, workdir)))
    assert parcels.count() == 9
    opened = open_items(headers, items, shops)
    assert opened.count() == 6
    cands = match_candidates(opened, parcels)
    assert cands.count() == 7
    reqs = shipment_requests(tracking_assignments(cands), "DPD-NL")
    got = sorted(
        (r.shop_key, r.request_seq, r.order_id, r.item_id, r.parcel_number)
        for r in reqs.collect()
    )
    assert got == [
        ("north", 1, 100, "i1", "0001"),
        ("north", 2, 100, "i2", "0001"),
        ("south", 1, 106, "i7", None),
        ("south", 2, 104, "i5", "0004"),
    ]
    body = reqs.where(F.col("item_id") == "i7").collect()[0].body
    assert body == (
        '{"orderItems":[{"orderItemId":"i7"}],"shipmentReference":null,'
        '"transport":{"transporterCode":"DPD-NL","trackAndTrace":null}}'
    )
    assert json.loads(body)["transport"]["trackAndTrace"] is None


def test_non_integer_open_order_fails(spark):
    headers = spark.createDataFrame([("X_1", 1, "north", None)], "order_ref STRING, active INT, shop STRING, placed_at TIMESTAMP_NTZ")
    items = spark.createDataFrame(
        [("X_1", "i1", None, None, None, None, None, None)],
        "order_ref STRING, item_id STRING, salutation STRING, first_name STRING, surname STRING, "
        "zip STRING, offer_ref STRING, ean STRING",
    )
    shops = spark.createDataFrame([("north", "north", "N")], "shop_key STRING, shop_pattern STRING, shop_letter STRING")
    try:
        open_items(headers, items, shops)
    except ValueError as err:
        assert "X_1" in str(err)
    else:
        raise AssertionError("expected a failure for a non-integer order number")
