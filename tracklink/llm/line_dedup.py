"""Removal of lines that are spread over many sites (menus, notices, licences).

Each distinct line gets a HyperLogLog sketch of the sites it occurs on; the
sketches of all tasks merge by aggregation.  Lines whose estimate is close to
the threshold are counted exactly.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.llm.storage import stored

SKETCH_LOG_SIZE = 10


def _lines(documents: DataFrame) -> DataFrame:
    """One row per non-blank line: its place and a hash of its text without outer white space."""
    placed = documents.select(
        "doc_id", F.xxhash64("text").alias("_text"), "source", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line")
    )
    line = F.btrim("line", F.lit(" \t\r"))
    return placed.where(line != "").select("doc_id", "_text", "source", "pos", F.xxhash64(line).alias("line"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines that occur on at least ``min_sites`` distinct sources.

    ``lines`` has ``line`` and ``source``; a null source counts as no site.
    """
    # A line with fewer occurrences than sites asked for needs no sketch.
    often = lines.groupBy("line").agg(
        F.count("source").alias("n"), F.min("source").alias("low"), F.max("source").alias("high")
    ).where((F.col("n") >= min_sites) & ((F.col("low") != F.col("high")) | (F.lit(min_sites) < 2)))
    seen = stored(lines.select("line", "source").join(often.select("line"), "line", "left_semi"), "line-sites")
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_LOG_SIZE)))
    estimates = stored(seen.groupBy("line").agg(sites.alias("sites")), "line-spread")
    margin = math.ceil(4 * 1.04 / math.sqrt(1 << SKETCH_LOG_SIZE) * min_sites) + 1
    close = F.abs(F.col("sites") - min_sites) <= margin
    exact = (
        seen.join(estimates.where(close).select("line"), "line", "left_semi").distinct()
        .groupBy("line").agg(F.count("source").alias("sites"))
    )
    return estimates.where(~close).unionByName(exact).where(F.col("sites") >= min_sites).select("line")


def remove_widespread_lines(documents: DataFrame, min_sites: int = 10) -> DataFrame:
    """Cut lines found on at least ``min_sites`` sources out of every text but the first that has them.

    ``documents`` needs ``doc_id``, ``text`` and ``source``.  All columns are
    returned, ``text`` without the lines removed, plus ``n_lines`` and
    ``n_removed`` (replaced if the input has columns of these names).  Lines
    are compared without outer white space; blank lines always stay.  The
    occurrence with the least ``doc_id`` and position is kept, so no line
    vanishes from the corpus.  A text of which no line would be left is a
    copy rather than a carrier of boilerplate and stays whole.  A null text
    stays null with no lines.  Identical rows are treated alike.
    """
    kept = documents.drop("n_lines", "n_removed")
    lines = _lines(kept)
    spread = stored(widespread_lines(lines, min_sites), "widespread-lines")
    found = stored(lines.drop("source").join(spread, "line"), "widespread-places")
    place = F.struct("doc_id", "_text", "pos")
    first = found.groupBy("line").agg(F.min(place).alias("first"))
    cut = (
        found.join(first, "line").where(place != F.col("first"))
        .groupBy(F.col("doc_id").alias("_doc"), F.col("_text").alias("_cut_text"))
        .agg(F.collect_list("pos").alias("_cut"))
    )

    @F.arrow_udf("struct<text string, n_lines int, n_removed int>")
    def without(text: pa.Array, cut: pa.Array) -> pa.Array:
        texts, counts, removed = [], [], []
        for value, positions in zip(text, cut, strict=True):
            value, gone = value.as_py(), set(positions.as_py() or ())
            parts = [] if value is None else value.split("\n")
            left = [part for k, part in enumerate(parts) if k not in gone] if gone else parts
            if not any(part.strip(" \t\r") for part in left):
                left = parts
            texts.append(None if value is None else "\n".join(left) if gone else value)
            counts.append(len(parts))
            removed.append(len(parts) - len(left))
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(counts, pa.int32()), pa.array(removed, pa.int32())],
            ["text", "n_lines", "n_removed"],
        )

    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_cut_text"))
    cleaned = kept.join(cut, same, "left").withColumn("_new", without("text", "_cut"))
    columns = [F.col("_new.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in kept.columns]
    return cleaned.select(*columns, "_new.n_lines", "_new.n_removed")
