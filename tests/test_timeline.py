"""The history of open items: missing zips match, equal events count once, and partitions follow the input."""

from tracklink.operators.timeline import ROWS_PER_PARTITION, shipment_timeline


def test_partitions_follow_the_input_and_events_stay_the_same(spark):
    # All orders, parcels and answers are made up for this test.
    open_items = spark.sql(
        "SELECT 'lamps' shop_key, ref order_ref, id order_id, TIMESTAMP_NTZ '2025-01-01 08:00:00' placed_at, item item_id, zip "
        "FROM VALUES ('7_L', 7L, 'a', NULL), ('7_L', 7L, 'a', NULL), ('8_L', 8L, 'b', ''), ('9_L', 9L, 'c', '1234AB') t(ref, id, item, zip)"
    )
    parcels = spark.sql(
        "SELECT 'f' file_name, id order_id, zip recipient_zip, parcel parcel_number "
        "FROM VALUES (7L, NULL, 'p1'), (7L, NULL, 'p1'), (7L, '', 'p2'), (8L, NULL, 'p3'), (8L, '', 'p4'), (9L, '1234ab', 'p5') t(id, zip, parcel)"
    )
    arrivals = spark.sql("SELECT 'f' file_name, TIMESTAMP_NTZ '2025-01-02 08:00:00' arrived_at")
    acks = spark.sql(
        "SELECT 'lamps' shop_key, item item_id, 'p1' parcel_number, TIMESTAMP_NTZ '2025-01-03 08:00:00' sent_at, 202 http_status, "
        "'{\"processStatusId\":\"55\"}' body FROM VALUES ('a'), ('a'), ('x') t(item)"
    )
    answers = spark.sql(
        "SELECT 'lamps' shop_key, 55L process_status_id, TIMESTAMP_NTZ '2025-01-04 08:00:00' polled_at, 200 http_status, "
        "'{\"status\":\"SUCCESS\"}' body"
    )
    expected = [
        ("a", 1, "placed", "7_L"), ("a", 2, "listed", "p1"), ("a", 3, "sent", "202"), ("a", 4, "answered", "SUCCESS"),
        ("b", 1, "placed", "8_L"), ("b", 2, "listed", "p4"), ("c", 1, "placed", "9_L"),
    ]
    for partitions in (1, 6):
        events = shipment_timeline(open_items, parcels, arrivals, acks, answers, (partitions - 1) * ROWS_PER_PARTITION)
        assert sorted((r.item_id, r.event_no, r.event, r.detail) for r in events.collect()) == expected
        assert events.rdd.getNumPartitions() == partitions
