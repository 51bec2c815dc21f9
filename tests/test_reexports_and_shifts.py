"""Repeated manifest exports and shifts of the refusal rate, on small hand-made rows."""

from datetime import date, datetime, timedelta
from itertools import combinations
from math import log

import numpy as np

from tracklink.operators.reexports import reexported_files
from tracklink.operators.shifts import rejection_shift_points, stretches
from tracklink.streaming.answers import ACK_SCHEMA


def test_reexported_files(spark):
    files = {
        "all": range(100), "copy": range(100), "short": range(5, 10), "four of five": [1, 2, 3, 4, 500],
        "three of five": [1, 2, 3, 501, 502], "own": range(600, 700), "no numbers": [],
    }
    rows = [(name, k, f"P{p}", None if p % 2 else f"{p}_i", "1234AB") for name, parcels in files.items() for k, p in enumerate(parcels)]
    rows += [("short", 90, "P5", None, "1234AB"), ("no numbers", 1, None, "1_i", "1234AB"), ("own", 99, "P1", None, "other zip")]
    schema = "file_name string, line_no int, parcel_number string, parcel_ref string, recipient_zip string"
    found = {tuple(r) for r in reexported_files(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        ("all", "copy", 100, 100, 1.0), ("copy", "all", 100, 100, 1.0),
        ("short", "all", 5, 5, 1.0), ("short", "copy", 5, 5, 1.0),
        ("four of five", "all", 5, 4, 0.8), ("four of five", "copy", 5, 4, 0.8),
    }
    assert reexported_files(spark.createDataFrame([], schema)).isEmpty()


def test_stretches_have_the_least_cost_of_all_cuts():
    def cost(n, r):
        return -sum(k * log(k / n) for k in (r, n - r) if k)

    random = np.random.default_rng(5)
    for penalty in (0.0, 0.5, 3.0, 8.0):
        for _ in range(15):
            sends = random.integers(1, 30, 8)
            refused = random.binomial(sends, random.choice([0.0, 0.1, 0.9], 8))
            ways = []
            for cuts in (c for k in range(8) for c in combinations(range(1, 8), k)):
                edges = [0, *cuts, 8]
                total = sum(cost(sends[a:b].sum(), refused[a:b].sum()) + penalty for a, b in zip(edges, edges[1:]))
                ways.append((round(total, 7), len(edges), edges[:-1]))
            assert stretches(sends, refused, penalty) == min(ways)[2]


def test_rejection_shift_points(spark):
    rows = []  # made up for the test: 20 confirmations a day, all refused from the fifth day on
    for day in range(8):
        for k in range(20):
            sent = datetime(2026, 3, 1) + timedelta(days=day + (day > 2), hours=1, minutes=k)
            ok = ("s", f"i{k}", "P", sent, 202, '{"processStatusId": 7}')
            rows.append(ok if day < 4 else ("s", f"i{k}", None, sent, 400 if k % 2 else None, None))
    rows += rows[:30]
    rows.append(("quiet", None, None, datetime(2026, 3, 1), 202, "{}"))
    found = {tuple(r) for r in rejection_shift_points(spark.createDataFrame(rows, ACK_SCHEMA)).collect()}
    assert found == {
        ("s", date(2026, 3, 1), date(2026, 3, 5), 80, 0, 0.0), ("s", date(2026, 3, 6), date(2026, 3, 9), 80, 80, 1.0),
        ("quiet", date(2026, 3, 1), date(2026, 3, 1), 1, 1, 1.0),
    }
    assert rejection_shift_points(spark.createDataFrame([], ACK_SCHEMA)).isEmpty()
