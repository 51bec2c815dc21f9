from pyspark.sql import functions as F

from tracklink.functions import json_fields as J
from tracklink.operators.statuses import status_fields, status_key_catalog

# Response bodies made up for the test.
BODIES = [
    '{"processStatusId":"700"}',
    '{"processStatusId":701}',
    '{"processStatusId":""}',
    '{"processStatusId":null}',
    '{"processStatusId":{"x":1}}',
    "{}",
    "<html>error</html>",
    "[1,2]",
    None,
]


def test_process_ids(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "body STRING")
    got = [r.pid for r in df.select(J.process_id(F.col("body")).alias("pid")).collect()]
    assert got == ["700", "701", None, None, None, None, None, None, None]


def test_fields_map_and_catalog(spark):
    rows = [
        ("s", 1, None, 200, '{"entityId":"i1","status":"SUCCESS","links":[{"rel":"self"}],"n":3,"z":null}'),
        ("s", 2, None, 200, '{"entityId":null,"status":"PENDING"}'),
        ("s", 3, None, 500, '{"entityId":"i9"}'),
        ("s", 4, None, 200, "<html>"),
    ]
    df = spark.createDataFrame(rows, "shop_key STRING, process_status_id BIGINT, polled_at TIMESTAMP_NTZ, http_status INT, body STRING")
    fields = {(r.process_status_id, r.field): r.value for r in status_fields(df).collect()}
    assert fields[(1, "links")] == '[{"rel":"self"}]'
    assert fields[(1, "n")] == "3"
    assert fields[(1, "z")] is None
    assert fields[(2, "entityId")] is None
    assert not any(pid in (3, 4) for pid, _ in fields)
    catalog = {r.field: (r.row_count, r.null_values, r.nested) for r in status_key_catalog(df).collect()}
    assert catalog["entityId"] == (2, 1, False)
    assert catalog["links"] == (1, 0, True)
    assert catalog["z"] == (1, 1, False)


def test_repeated_keys_and_text_after_the_object(spark):
    # Response bodies made up for the test.
    bodies = {
        '{"processStatusId":"1","processStatusId":"2"}': "2",
        '{"processStatusId":"3","links":{"a":1,"a":2}}': "3",
        ' {"processStatusId":4}\n': "4",
        '{"processStatusId":"5"} trailing': None,
        '{"processStatusId":"6"}}': None,
        '{"processStatusId":"7"} {"b":1}': None,
        "{'processStatusId':'8'}": None,
        '{"processStatusId":true}': None,
        '[{"processStatusId":"9"}]': None,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body STRING")
    body = F.col("body")
    rows = df.select("body", J.process_id(body).alias("id"), J.fields_map(body).alias("fields"), J.is_json_object(body).alias("object")).collect()
    assert {r.body: r.id for r in rows} == bodies
    assert rows[0].fields == {"processStatusId": "2"}
    assert [r.object for r in rows] == [True, True, True, False, False, False, False, True, False]


def test_values_keep_their_text(spark):
    # Response bodies made up for the test.
    deep = "[" * 80 + ' {"x" : 1.50}' + "]" * 80
    bodies = {
        '{"a": 1.50, "b":1e5 ,"c":[1, 2],"d":{"k" : "}]", "k": -0.0}\n,"e":"1.50","f":true,"g":null}': {
            "a": "1.50", "b": "1e5", "c": "[1, 2]", "d": '{"k" : "}]", "k": -0.0}', "e": "1.50", "f": "true", "g": None,
        },
        r'{"a\"b": "x\"yé\\", "no": 12345678901234567890123.10, "s": "[1, 2]"}': {
            'a"b': 'x"yé\\', "no": "12345678901234567890123.10", "s": "[1, 2]",
        },
        '{"a": 1.0, "a": {"b": 2.0}, "a": 3.0}': {"a": "3.0"},
        "{ }": {},
        '{"a": "' + "x, " * 100_000 + '", "b": [' + "1.0, " * 100_000 + "2]}": {
            "a": "x, " * 100_000, "b": "[" + "1.0, " * 100_000 + "2]",
        },
        '{"deep": ' + deep + ', "n": 3}': {"deep": deep.replace(" ", "").replace("1.50", "1.5"), "n": "3"},
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body STRING")
    assert {r["body"]: r["fields"] for r in df.select("body", J.fields_map(F.col("body")).alias("fields")).collect()} == bodies


def test_catalog_counts_objects_with_a_repeated_nested_key(spark):
    rows = [("s", 1, None, 200, '{"links":{"a":1,"a":2},"status":"X"}')]  # made up for the test
    df = spark.createDataFrame(rows, "shop_key STRING, process_status_id BIGINT, polled_at TIMESTAMP_NTZ, http_status INT, body STRING")
    assert {tuple(r) for r in status_key_catalog(df).collect()} == {("links", 1, 0, True), ("status", 1, 0, False)}
