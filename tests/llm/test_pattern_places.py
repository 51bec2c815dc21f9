"""Places of pattern matches, in crowded texts too."""

import re

from pyspark.sql import functions as F

from tracklink.llm.spans import BLOCK, matches


def test_places_equal_those_of_a_plain_search(spark):
    texts = [None, "", "x", "7", "é7 77", *("a1 " * n + "é" for n in (BLOCK - 1, BLOCK, BLOCK + 1)), "key=12 " * 40_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select("k", matches(F.col("text"), "[0-9]+").alias("m"))
    for row in rows.collect():
        text = texts[row["k"]]
        want = None if text is None else [(m.start(), m.end(), m.group()) for m in re.finditer("[0-9]+", text)]
        assert (None if row["m"] is None else [tuple(m) for m in row["m"]]) == want
