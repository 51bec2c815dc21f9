"""Similarity join of documents on the Jaccard index of their word shingles.

Shingles have one global order.  If two sets are similar enough, their prefixes
in that order share shingles, and the longer the prefixes, the more of them.
The join adapts the prefix of each document to what its candidates would cost:

1. Every document starts with a short prefix that must share several shingles
   with other documents.  Most documents share none and are done.
2. Documents with more candidates get the longest prefix, their whole set,
   of which the share given by the threshold must occur in others of them.
3. The shingles of what is left are ordered by frequency, so that the few shingles that bring
   candidates together are rare ones.  How often they occur elsewhere estimates
   what a document's candidates would cost.
4. With every doubling of that cost the prefix of a document grows by one
   shingle, and a pair has to share as many shingles more in its prefixes.
   Only pairs that do are verified on their whole sets.

Only groups are asked for, not pairs, so candidates are verified against a few
pivots per shingle first; documents found to be connected need no further
comparison.  A group of very many copies therefore costs one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklink.llm.components import connected_components, merge_neighbours
from tracklink.llm.storage import stored
from tracklink.llm.words import mix, sequence_hashes, text_slices, words_of

SHINGLE = 5
PIVOTS = 4
SLICE_BYTES = 1 << 17
SLICE_SHINGLES = 1 << 18
SLOT_SHINGLES = 1 << 21


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text of a batch."""
    for piece in text_slices(column, SLICE_BYTES):
        words = words_of(piece, lower=True)
        grams = sequence_hashes(words.hashes, size)
        for k in range(len(piece)):
            start, end = words.bounds[k], words.bounds[k + 1]
            if end - start >= size:
                hashes = np.sort(grams[start : end - size + 1])
                hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
            elif end > start:  # fewer words: the whole sequence is the only shingle
                hashes = sequence_hashes(words.hashes[start:end], end - start) ^ np.uint64(end - start)
            else:
                hashes = np.zeros(0, dtype=np.uint64)
            yield piece.first + k, hashes


def _set_hash(hashes: np.ndarray, salt: int) -> int:
    """A hash of a set that does not depend on order."""
    return int(mix(hashes ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) if len(hashes) else 0


def _missing(n: int, percent: int) -> int:
    """How many shingles of a set of ``n`` a similar set may lack."""
    return n - -(-n * percent // 100)


def _matches_asked(n: int, percent: int) -> int:
    """How many shingles the first prefix must share: a quarter of those that may be missing."""
    return 1 + _missing(n, percent) // 4


def shares_prefix(x: np.ndarray, y: np.ndarray, matches: int, percent: int) -> bool:
    """Whether the prefixes of two sorted sets share as many shingles as similar sets must.

    A set may lack a known number of shingles of a similar one.  If its prefix
    is longer than that by ``matches``, the first ``matches`` common shingles lie in
    the prefixes of both.
    """
    matches = min(matches, *(len(s) - _missing(len(s), percent) for s in (x, y)))
    x, y = (s[: _missing(len(s), percent) + matches] for s in (x, y))
    return _common(x, y) >= matches


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """How many values two sorted sets have in common."""
    return int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())


def _sets(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, the size of its shingle set, two hashes of the set and its first prefix in hash order."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part, rows, prefixes = batch[first : first + 1024], [], []
                for _, hashes in shingle_sets(part["text"], size):
                    rows.append((len(hashes), _set_hash(hashes, 1), _set_hash(hashes, 2)))
                    length = _missing(len(hashes), percent) + _matches_asked(len(hashes), percent)
                    prefixes.append(hashes[:length].tobytes())
                values = np.array(rows, dtype=np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, values), pa.array(prefixes, pa.binary())],
                    ["doc_id", "n_shingles", "set", "set2", "prefix"],
                )

    return documents.mapInArrow(describe, "doc_id long, n_shingles long, set long, set2 long, prefix binary")


def _shared_elsewhere(sets: DataFrame, slots: int) -> DataFrame:
    """``(name, shared)``: how many shingles of each set another set has too.

    ``sets`` has a long ``name`` and binary ``shingles``; sets of one name are equal,
    and their counts are added up.  Sets that share nothing may have no row.
    Shingles are dealt to ``slots`` groups and travel in blocks, not in rows.
    Those that two sets of a slice share are counted at once, and only two
    entries, of no set, tell the other slices.  So a frequent shingle is sent
    twice per slice, not once per document.  Only 32 bits of a shingle are
    compared within its group, so a few too many may be counted, never too few.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for name, value in zip(batch["name"].to_pylist(), batch["shingles"], strict=True):
                found.append((name, np.frombuffer(value.as_buffer(), np.uint64)))
                held += len(found[-1][1])
                if held >= SLICE_SHINGLES:
                    yield dealt(found)
                    found, held = [], 0
        if held:
            yield dealt(found)

    def dealt(found: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        names = np.repeat(np.array([n for n, _ in found], dtype=np.int64), [len(h) for _, h in found])
        keys = np.concatenate([h for _, h in found])
        order = np.argsort(keys)
        keys, names = keys[order], names[order]
        shared, first = _shared(keys, names)
        own, counts = np.unique(names[shared], return_counts=True)
        told, alone = keys[first & shared], keys[~shared]
        keys = np.concatenate([alone, told, told, own.view(np.uint64)])
        # Two names for each shingle told: whatever set has it elsewhere, another one has it too.
        names = np.concatenate([names[~shared], np.repeat(np.arange(2), len(told)), own])
        counted = np.repeat(np.array([0, -1], np.int32), [len(alone), 2 * len(told)])
        counted = np.concatenate([counted, counts.astype(np.int32)])
        slot = (mix(keys) % np.uint64(slots)).astype(np.int32)
        order = np.argsort(slot, kind="stable")
        starts = np.flatnonzero(np.diff(slot[order], prepend=-1))
        columns = [keys.astype(np.uint32), names, counted]
        blocks = [[part.tobytes() for part in np.split(c[order], starts[1:])] for c in columns]
        return pa.RecordBatch.from_arrays(
            [pa.array(slot[order][starts]), *(pa.array(b, pa.binary()) for b in blocks)], ["slot", "keys", "names", "counted"]
        )

    def count(table: pa.Table) -> pa.Table:
        keys, names, counted = (
            np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("keys", np.uint32), ("names", np.int64), ("counted", np.int32))
        )
        local = counted > 0
        order = np.flatnonzero(~local)
        order = order[np.argsort(keys[order])]
        if len(order):
            order = order[_shared(keys[order], names[order])[0] & (counted[order] == 0)]
        found, at = np.unique(np.concatenate([names[order], names[local]]), return_inverse=True)
        weights = np.concatenate([np.ones(len(order)), counted[local]])
        return pa.table({"name": found, "shared": np.bincount(at, weights, len(found)).astype(np.int64)})

    blocks = sets.mapInArrow(deal, "slot int, keys binary, names binary, counted binary")
    return blocks.groupBy("slot").applyInArrow(count, "name long, shared long").groupBy("name").agg(F.sum("shared").alias("shared"))


def _shared(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: whether another set has the key too, and where each key begins."""
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    starts = np.flatnonzero(first)
    mixed = np.minimum.reduceat(sets, starts) != np.maximum.reduceat(sets, starts)
    return np.repeat(mixed, np.diff(np.append(starts, len(keys)))), first


def _all_shingles(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and its whole set as sorted 64-bit values."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch[first : first + 512]
                sets = [hashes.tobytes() for _, hashes in shingle_sets(part["text"], size)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return documents.mapInArrow(emit, "doc_id long, shingles binary")


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 512):
            part = batch[first : first + 512]
            sets = [np.frombuffer(value.as_buffer(), np.int64) for value in part["shingles"]]
            sizes = [len(s) for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": np.repeat(part["doc_id"].to_numpy(), sizes),
                "n_shingles": np.repeat(np.array(sizes, np.int64), sizes),
                "key": np.concatenate(sets) if sets else np.zeros(0, np.int64),
            })


def _rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(key, doc_id, n_shingles, rest, matches)``: the rarest shingles, of which similar documents share one.

    ``rest`` counts the shingles of the document from this one on.  ``matches``
    is what a pair must share in its prefixes before it is verified: one, and
    one more with every doubling of the candidates that these shingles bring.

    Shingles of one document only take up places of the prefix without a row;
    a document of which too few occur elsewhere has no row at all.
    """
    rows = sets.mapInArrow(_explode, "doc_id long, n_shingles long, key long")
    frequency = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    live = rows.join(frequency, "key")
    asked = F.ceil(F.col("n_shingles") * percent / 100)
    by_document = Window.partitionBy("doc_id")
    return (
        live.withColumn("live", F.count(F.lit(1)).over(by_document))
        .withColumn("rank", F.row_number().over(by_document.orderBy("n", "key")))
        .where(F.col("rank") <= F.col("live") - asked + 1)
        .withColumn("candidates", F.sum(F.col("n") - 1).over(by_document))
        .select(
            "key", "doc_id", "n_shingles", (F.col("live") - F.col("rank") + 1).alias("rest"),
            (1 + F.floor(F.log2("candidates"))).cast("int").alias("matches"),
        )
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose documents ``a`` and ``b`` have similar enough sets.

    Whole sets are compared only if the prefixes share the ``matches`` of the pair.
    """
    columns = pairs.columns

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right, matches in zip(batch["left"], batch["right"], batch["matches"].to_pylist(), strict=True):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                common = _common(x, y) if shares_prefix(x, y, matches, percent) else 0
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    a, b = F.octet_length("left"), F.octet_length("right")
    sized = pairs.join(right, "b").join(left, "a").where(100 * F.least(a, b) >= percent * F.greatest(a, b))
    return sized.mapInArrow(check, pairs.schema)


def _link(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect every group of similar documents.

    Each round takes a few documents of a shingle as pivots and verifies the
    others against them, unless the two are connected already.
    A pivot has then met all documents of its shingle and leaves it.  Four
    times as many pivots follow in each round, until no shingle joins
    documents that are not connected.  Each round merges connected groups by
    one step; links between groups that are left wait for the next round.
    """
    links, between, pivots, kept = None, None, 1, ["key", "doc_id", "n_shingles", "rest", "matches"]
    index = stored(index.withColumn("group", F.col("doc_id")), "shingle-index")
    while True:
        spread = index.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
        index = index.join(spread.select("key"), "key", "left_semi")
        # Pivots come from the largest group of a shingle, which the documents outside it most likely join.
        size = F.count(F.lit(1)).over(Window.partitionBy("key", "group"))
        order = Window.partitionBy("key").orderBy(F.desc("size"), F.xxhash64("group"), F.xxhash64("doc_id"), "doc_id")
        index = index.select(*kept, "group", size.alias("size"))
        index = stored(index.withColumn("rank", F.row_number().over(order)), "shingle-index")
        if index.isEmpty():
            return links
        chosen = index.where(F.col("rank") <= pivots).select(
            "key", F.col("doc_id").alias("b"), *[F.col(c).alias(f"_{c}") for c in ("group", "rank", "n_shingles", "rest", "matches")]
        )
        # At the first shingle that two similar documents share, enough of both must still follow.
        enough = (100 + percent) * F.least("rest", "_rest") >= percent * (F.col("n_shingles") + F.col("_n_shingles"))
        pairs = index.join(chosen, "key").where(
            (F.col("rank") > F.col("_rank")) & (F.col("group") != F.col("_group")) & enough
        )
        # The shorter of the two prefixes says how many shingles both are sure to share.
        matches = F.least("matches", "_matches").alias("matches")
        pairs = pairs.select(F.col("doc_id").alias("a"), "b", "group", "_group", matches).distinct()
        found = stored(_verified(pairs, sets, percent), "similar-pairs")
        links = found.select("a", "b") if links is None else links.unionByName(found.select("a", "b"))
        edges = found.select(F.col("group").alias("a"), F.col("_group").alias("b"))
        merged, between = merge_neighbours(edges if between is None else edges.unionByName(between))
        merged = merged.withColumnRenamed("node", "group")
        index = (
            index.where(F.col("rank") > pivots).select(*kept, "group").join(merged, "group", "left")
            .select(*kept, F.coalesce("into", "group").alias("group"))
        )
        pivots *= PIVOTS


def similar_groups(documents: DataFrame, percent: int = 80, size: int = SHINGLE) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard index of ``percent`` or more.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored.  Words are runs of characters other than ASCII white space, with
    A-Z in lower case.  A text of fewer words has its whole sequence as its
    one shingle; one without words has an empty set and no links.  Returns one
    row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable over links, its own included.  Documents
    with equal sets form one class that is compared once.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sets = stored(_sets(documents, size, percent), "shingle-sets")
    kind = ["set", "set2", "n_shingles"]
    classes = sets.where("n_shingles > 0").groupBy(*kind).agg(F.min("doc_id").alias("class"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes, "shingle-classes")
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    slots = max(4 * partitions, total // SLOT_SHINGLES)

    # Copies count their prefix once each.  The partner may be smaller and be asked for less.
    counted = _shared_elsewhere(sets.select(F.col("set").alias("name"), F.col("prefix").alias("shingles")), slots)
    asked = F.ceil(F.col("n_shingles") * percent / 100)
    least = 1 + F.floor((asked - F.ceil(asked * percent / 100)) / 4)
    costly = classes.join(counted.withColumnRenamed("name", "set"), "set").where(F.col("shared") >= F.col("copies") * least)
    # Stored first, a list of documents is known to be short, and the texts and sets need not be shuffled to meet it.
    costly = stored(costly.select(F.col("class").alias("doc_id"), asked.alias("asked")), "costly-documents")
    whole = stored(_all_shingles(documents.join(costly.select("doc_id"), "doc_id", "left_semi"), size), "shingle-lists")
    counted = _shared_elsewhere(whole.select(F.col("doc_id").alias("name"), "shingles"), slots).withColumnRenamed("name", "doc_id")
    likely = stored(counted.join(costly, "doc_id").where("shared >= asked").select("doc_id"), "likely-documents")
    whole = stored(whole.join(likely, "doc_id", "left_semi"), "shingle-lists")
    links = _link(_rare_prefixes(whole, percent), whole, percent)

    named = sets.join(classes, kind, "left")
    if links is not None:
        named = named.join(connected_components(links).withColumnRenamed("node", "class"), "class", "left")
    else:
        named = named.withColumn("component_id", F.lit(None).cast("long"))
    return named.select("doc_id", "n_shingles", F.coalesce("component_id", "class", "doc_id").alias("component_id"))
