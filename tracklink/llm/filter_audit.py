"""What each quality filter removes, alone and after others, in every order of the filters.

A document fails some set of the filters, its mask.  The mask settles which
filter removes the document in each order.  So every mask maps to one big
integer with a field for each step of each order, which is 1 where the
document is removed.  Adding up the integers of a part counts all steps of all
orders at once.  A field has room for any number of rows a table can have, so
no sum runs over into the next field.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.llm.storage import stored

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = [(order, step) for order in ORDERS for step in range(len(FILTERS))]
_FIELD_BYTES = 8
_SPACE = r"[\x20\x09-\x0D]+"
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, one bit each from the lowest.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: more
    than 2 % of the characters are capitals A-Z.  D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, _SPACE, -1), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    tests = (
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 2 * F.length(text),
        text.rlike("[#$%&*|]"),
    )
    return sum((F.when(test, 1 << bit).otherwise(0) for bit, test in enumerate(tests)), F.lit(0))


@cache
def packed_steps(mask: int) -> int:
    """One field per step of each order: 1 where a document that fails ``mask`` is removed."""
    packed = 0
    for field, (order, step) in enumerate(STEPS):
        failed = [bool(mask >> FILTERS.index(name) & 1) for name in order]
        if failed[step] and not any(failed[:step]):
            packed |= 1 << (8 * _FIELD_BYTES * field)
    return packed


def _unpacked(total: int) -> np.ndarray:
    """The fields of a sum, as orders by steps."""
    return np.frombuffer(total.to_bytes(_FIELD_BYTES * len(STEPS), "little"), dtype="<i8").reshape(len(ORDERS), -1)


def _audit_part(masks: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part, from its row count per mask."""
    rows = list(masks[["mask", "n", "good", "toxic"]].itertuples(index=False, name=None))
    removed, good, toxic = (
        _unpacked(sum(int(row[column]) * packed_steps(int(row[0])) for row in rows)) for column in (1, 2, 3)
    )
    failing = {name: sum(n for mask, n, *_ in rows if mask >> bit & 1) for bit, name in enumerate(FILTERS)}
    alone = {name: sum(n for mask, n, *_ in rows if mask == 1 << bit) for bit, name in enumerate(FILTERS)}
    names = np.array([list(order) for order in ORDERS])
    shapley = {name: int(removed[names == name].sum()) for name in FILTERS}

    def of_filter(values: dict[str, int]) -> np.ndarray:
        return np.array([values[name] for name in names.ravel()], dtype=np.int64)

    return pd.DataFrame({
        "part": masks["part"].iloc[0],
        "filter_order": np.repeat(ORDERS, len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
        "kept": (sum(n for _, n, *_ in rows) - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(),
        "redundant": of_filter(failing) - removed.ravel(),
        "unique_fails": of_filter(alone),
        "good_lost": good.ravel(),
        "toxic_lost": toxic.ravel(),
        "shapley": of_filter(shapley),
    })


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Count, per source, what five filters remove at every step of each of their 120 orders.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; ``labels``
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored.  Filters
    A to D judge the text (see ``failed_filters``); E fails a text that a
    smaller ``doc_id`` has too, anywhere in the table.  A null text counts as
    empty, a null source as the part ``''``.  Documents without a label count
    as neither good nor toxic; of repeated labels, one mark of 1 is enough.
    Repeated rows of a ``doc_id`` are counted each.  An empty table gives no rows.

    Each part has 600 rows, with the documents left after the step (``kept``),
    removed by it (``removed``), failing its filter but removed earlier
    (``redundant``), failing no other filter (``unique_fails``), removed though
    good (``good_lost``) or because toxic (``toxic_lost``), and removed by its
    filter in all orders together (``shapley``).
    """
    text = F.coalesce("text", F.lit(""))
    judged = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("content"), failed_filters(text).alias("mask")
    )
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    kinds = ["part", "mask", "good", "toxic"]
    marked = (
        judged.join(marks, F.col("doc_id") == F.col("labelled"), "left").fillna(0, ["good", "toxic"])
        .groupBy("doc_id", "content", *kinds).agg(F.count(F.lit(1)).alias("n"))
    )
    marked = stored(marked, "judged-documents")
    # The first document of each text passes filter E; all others fail it.  Both counts combine before they are
    # shuffled, so a text with very many copies costs a row per task.
    first = marked.groupBy("content").agg(F.min(F.struct("doc_id", *kinds, "n")).alias("first")).select("first.*")
    copies = 1 << FILTERS.index("E")
    passing = first.groupBy(*kinds).agg(F.sum("n").alias("n"))
    failing = marked.groupBy(*kinds).agg(F.sum("n").alias("n")).withColumn("mask", F.col("mask") + copies)
    overcounted = passing.select("part", (F.col("mask") + copies).alias("mask"), "good", "toxic", (-F.col("n")).alias("n"))
    counts = (
        passing.unionByName(failing).unionByName(overcounted).groupBy("part", "mask")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )
    return counts.groupBy("part").applyInPandas(_audit_part, AUDIT_SCHEMA)
