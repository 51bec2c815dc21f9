"""Outcomes of confirmations sent again; the answers are made up for the test."""

import datetime as dt

from tracklink.operators.resends import resend_outcomes

OK = '{"processStatusId": "7"}'


def test_refusals_are_followed_to_later_sends(spark):
    def refused(violations):
        return '{"title": "Error", "detail": "Bad request", "violations": %s}' % violations

    shipped = refused('[3, {"name": "a", "reason": "Already shipped"}, {"reason": "other"}]')
    sends = [
        ("s", "a", 1, 400, shipped), ("s", "a", 1, 400, shipped), ("s", "a", 2, 200, OK),   # accepted later
        ("s", "b", 1, 400, shipped), ("s", "b", 3, 400, refused("[]")),                     # refused again
        ("s", "c", 1, 200, OK), ("s", "c", 2, 400, shipped),                                # no later send
        ("s", "d", 1, 400, shipped), ("s", "d", 1, 200, OK),                                # the same moment
        ("s", "e", 1, None, None), ("s", "e", 2, 400, refused('[{"reason": 5}]')), ("s", "e", 3, 200, OK),
        ("s", None, 1, 400, shipped), ("s", None, 2, 200, OK), ("t", "a", 5, 200, OK),
    ]
    rows = [(shop, item, dt.datetime(2026, 5, day), status, body) for shop, item, day, status, body in sends]
    df = spark.createDataFrame(rows, "shop_key STRING, item_id STRING, sent_at TIMESTAMP_NTZ, http_status INT, body STRING")
    assert {tuple(r) for r in resend_outcomes(df).collect()} == {
        ("s", "http_error", "Already shipped", 2, 1),
        ("s", "http_error", "Bad request", 1, 1),
        ("s", "no_answer", None, 1, 1),
    }
