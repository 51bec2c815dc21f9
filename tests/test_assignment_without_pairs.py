"""Assigning tracking numbers from the first parcel per order and zip equals picking from all pairs."""

import datetime as dt
import random

from tracklink.operators import matching

OPEN_SCHEMA = (
    "shop_key string, order_ref string, order_id long, placed_at timestamp, item_id string, "
    "salutation string, first_name string, surname string, zip string, offer_ref string, ean string"
)
PARCEL_SCHEMA = (
    "file_name string, line_no int, parcel_number string, parcel_ref string, order_id long, "
    "recipient_zip string, item_refs array<string>"
)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_same_rows_as_all_pairs(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2026, 3, 1, 9, 0)
    zips = ["1234AB", "1234 ab", None, "9999ZZ"]
    open_rows, parcel_rows = [], []
    # Order 1 is heavy: many item rows, repeated item ids, and many parcels.
    for i in range(300):
        order_id = 1 if i < 200 else rng.randint(2, 40)
        placed = None if i % 37 == 0 else t0 + dt.timedelta(hours=order_id)
        open_rows.append((
            rng.choice(["a", "b"]), f"{order_id}_x", order_id, placed, f"item{rng.randint(0, 120)}",
            None, None, None, rng.choice(zips), rng.choice(["o1", "o2", None]), rng.choice(["e1", None]),
        ))
    for j in range(400):
        order_id = 1 if j < 250 else rng.randint(1, 45)
        parcel_rows.append((
            f"f{rng.randint(0, 9)}.csv", j, f"{j:014d}", f"{order_id}_r", order_id,
            rng.choice(zips), [f"item{rng.randint(0, 120)}"],
        ))
    items = spark.createDataFrame(open_rows, OPEN_SCHEMA)
    parcels = spark.createDataFrame(parcel_rows, PARCEL_SCHEMA)
    for per_file in (False, True):
        want = matching.tracking_assignments(matching.match_candidates(items, parcels), per_file)
        got = matching.assign_tracking_numbers(items, parcels, per_file)
        assert got.columns == want.columns
        assert _rows(got) == _rows(want)
