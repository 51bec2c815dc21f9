"""Pattern matches with their character positions, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256
_FOUND = "array<struct<start:int,end:int,hit:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` as an array of ``(start, end, hit)``.

    Positions count characters, the end is exclusive.  Splitting the text at
    the same matches gives the lengths of the gaps between them, and the
    running sum of gaps and matches gives the places.  Each step of that sum
    copies what it has collected, so matches are collected in blocks.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    none = F.array().cast(_FOUND)

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["hit"])
        found = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("hit"))
        return F.when(part["hit"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))
        )

    def add_block(done: Column, block: Column) -> Column:
        added = F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("found")), step)
        return _with(added, lambda a: F.struct(
            a["at"].alias("at"), F.concat(done["found"], F.array(a["found"])).alias("found")
        ))

    def located(parts: Column) -> Column:
        last = F.floor((F.size(parts) - 1) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(parts, k * BLOCK + 1, F.lit(BLOCK)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_FOUND}>").alias("found"))
        return F.aggregate(blocks, start, add_block, lambda done: F.flatten(done["found"]))

    return _with(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), located)


def as_spans(found: Column, kind: str, rank: int) -> Column:
    """Matches as sortable spans: by start, then by the rank of their kind."""
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart_from(found: Column, taken: Column) -> Column:
    """The elements of ``found`` that overlap no span of ``taken``."""
    return F.filter(
        found, lambda m: ~F.exists(taken, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    )


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
