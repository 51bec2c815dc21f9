from pyspark.sql import functions as F

from tracklink.operators.polling import poll_batches
from tracklink.operators.sequencing import batch_of, number_within


def test_gapless_numbering_with_a_hot_group(spark):
    # One group holds most rows; numbering must still be 1..n per group in order.
    rows = [("hot", i) for i in range(5000)] + [("cold", i) for i in range(37)] + [("one", 7)]
    df = spark.createDataFrame(rows, "g STRING, k INT").repartition(11)
    out = number_within(df, ["g"], [F.col("k").desc()], "seq", num_partitions=6)
    got = {(r.g, r.k): r.seq for r in out.collect()}
    assert got[("hot", 4999)] == 1 and got[("hot", 0)] == 5000
    assert sorted(v for (g, _), v in got.items() if g == "cold") == list(range(1, 38))
    assert got[("one", 7)] == 1


def test_batch_counts(spark):
    for n, batches in ((1, 1), (100, 1), (101, 2), (201, 3)):
        df = spark.range(1, n + 1).select(F.lit("s").alias("shop_key"), F.col("id").alias("seq"))
        got = df.select(batch_of(F.col("seq"))).distinct().count()
        assert got == batches


def test_poll_batches_flatten_back(spark):
    rows = [("s", f"p{i:04d}", i, (i - 1) // 100) for i in range(1, 251)]
    poll = spark.createDataFrame(rows, "shop_key STRING, process_id STRING, poll_seq BIGINT, batch_no INT")
    batches = {r.batch_no: r for r in poll_batches(poll).collect()}
    assert [batches[b].ids for b in sorted(batches)] == [100, 100, 50]
    flat = [p for b in sorted(batches) for p in batches[b].process_ids]
    assert flat == [f"p{i:04d}" for i in range(1, 251)]
