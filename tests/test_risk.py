"""Rejection risk scores against a direct computation of the shrunk rates."""

import datetime as dt
import random

import pytest

from tracklink.operators.risk import PRIOR_WEIGHT, rejection_risk_scores

ACK_SCHEMA = "shop_key string, item_id string, parcel_number string, sent_at timestamp, http_status int, body string"
UNSENT_SCHEMA = "shop_key string, item_id string, parcel_number string, request_seq long"


def _trait(parcel):
    if parcel is None:
        return "missing"
    return "valid" if len(parcel) == 14 and parcel.isdigit() else "malformed"


def _rejected(status, body):
    if status is None or not 200 <= status <= 299:
        return True
    return '"processStatusId"' not in (body or "")


def test_scores_match_shrunk_rates(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2026, 4, 1, 8, 0)
    parcels = ["00050000000001", "0005", None, "ABCDEFGHIJKLMN"]
    acks = []
    for i in range(400):
        # Shop "a" carries most acknowledgements; "c" has only a handful.
        shop = rng.choice(["a"] * 6 + ["b"] * 3 + ["c"])
        status = rng.choice([200, 200, 200, 400, 500, None])
        body = rng.choice(['{"processStatusId": "p%d"}' % i, '{}', None])
        acks.append((shop, f"i{i}", rng.choice(parcels), t0 + dt.timedelta(minutes=i), status, body))
    unsent = [
        ("a", "u1", "00050000000002", 1), ("a", "u2", None, 2), ("b", "u3", "xx", 1),
        ("c", "u4", "00050000000003", 1), ("d", "u5", "00050000000004", 1),
    ]
    got = {
        r["item_id"]: r
        for r in rejection_risk_scores(
            spark.createDataFrame(acks, ACK_SCHEMA), spark.createDataFrame(unsent, UNSENT_SCHEMA)
        ).collect()
    }

    labelled = [(s, _trait(p), _rejected(st, b)) for s, _, p, _, st, b in acks]
    global_rate = sum(r for *_, r in labelled) / len(labelled)

    def shrunk(rows, prior):
        return (sum(rows) + PRIOR_WEIGHT * prior) / (len(rows) + PRIOR_WEIGHT)

    assert set(got) == {u[1] for u in unsent}
    for shop, item, parcel, seq in unsent:
        shop_rate = shrunk([r for s, _, r in labelled if s == shop], global_rate)
        trait_rows = [r for s, t, r in labelled if s == shop and t == _trait(parcel)]
        row = got[item]
        assert row["parcel_trait"] == _trait(parcel)
        assert row["basis_acks"] == len(trait_rows)
        assert row["risk"] == pytest.approx(shrunk(trait_rows, shop_rate))
        assert row["request_seq"] == seq
    # A shop without acknowledgements falls back to the global rate.
    assert got["u5"]["risk"] == pytest.approx(global_rate)
