from pyspark.sql import functions as F

from tracklink.functions.references import classify_order_number, item_refs, strict_order_id


def _classify(spark, refs):
    df = spark.createDataFrame([(r,) for r in refs], "ref STRING")
    out = df.select("ref", classify_order_number(F.col("ref")).alias("c")).collect()
    return {r["ref"]: (r["c"]["order_id"], r["c"]["reason"]) for r in out}


def test_lenient_decimal_order_numbers(spark):
    got = _classify(spark, ["0012_a", "+12", "12.0_x", "1e3", "9007199254740993_1", "-5", "12.", "1.2e1"])
    assert got["0012_a"] == (12, None)
    assert got["+12"] == (12, None)
    assert got["12.0_x"] == (12, None)
    assert got["1e3"] == (1000, None)
    assert got["9007199254740993_1"] == (9007199254740993, None)
    assert got["-5"] == (-5, None)
    assert got["12."] == (12, None)
    assert got["1.2e1"] == (12, None)


def test_unusable_order_numbers_and_reasons(spark):
    got = _classify(spark, ["12.5_x", "12d", "NaN", "inf", "", "RET_12", "12-34", "9223372036854775808",
                            "9223372036854775807", "1e19", "1e400", "1e-400", "0.0"])
    assert got["12.5_x"] == (None, "fractional")
    assert got["12d"] == (None, "not_numeric")
    assert got["NaN"] == (None, "not_numeric")
    assert got["inf"] == (None, "not_numeric")
    assert got[""] == (None, "not_numeric")
    assert got["RET_12"] == (None, "return")
    assert got["12-34"] == (None, "not_numeric")
    assert got["9223372036854775808"] == (None, "out_of_range")
    assert got["9223372036854775807"] == (9223372036854775807, None)
    assert got["1e19"] == (None, "out_of_range")
    assert got["1e400"] == (None, "out_of_range")
    assert got["1e-400"] == (None, "fractional")
    assert got["0.0"] == (0, None)


def test_null_reference(spark):
    df = spark.createDataFrame([(None,)], "ref STRING")
    row = df.select(classify_order_number(F.col("ref")).alias("c")).collect()[0]
    assert (row["c"]["order_id"], row["c"]["reason"]) == (None, "null_ref")


def test_item_refs(spark):
    df = spark.createDataFrame([("1",), ("1_",), ("1__2",), ("1_a_b",)], "ref STRING")
    got = {r["ref"]: r["refs"] for r in df.select("ref", item_refs(F.col("ref")).alias("refs")).collect()}
    assert got == {"1": [], "1_": [""], "1__2": ["", "2"], "1_a_b": ["a", "b"]}


def test_strict_order_id(spark):
    df = spark.createDataFrame([("12_H",), ("X12_H",), ("12-H",), ("12",), ("TMP_12",)], "ref STRING")
    got = {r["ref"]: r["id"] for r in df.select("ref", strict_order_id(F.col("ref")).alias("id")).collect()}
    assert got == {"12_H": 12, "X12_H": None, "12-H": None, "12": 12, "TMP_12": None}
