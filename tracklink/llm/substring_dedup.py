"""Removal of word passages that occur earlier in the corpus.

A difference cover picks 4 of every 13 word positions so that for any two
places in two texts there is a shift below 13 that puts both on picked
positions.  Two equal runs of 20 words therefore share an anchor of 8 words that
begins at a picked position in both.  Only anchors are hashed and matched
over the whole corpus; around those that recur, every 20-word window is
compared, which extends the anchors to the full repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.llm.words import Words, mix, sequence_hashes, text_slices, words_of

WINDOW = 20
PERIOD = 13
#: Every distance modulo 13 is a difference of two of these.
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
WHOLE = -1
#: Anchors only lead to windows, so a chance match does no harm and shorter keys save a fifth of their shuffle.
ANCHOR_KEY = np.uint64((1 << 48) - 1)

_ROWS = "key long, doc_id long, pos int, known boolean"


def _later(key: np.ndarray, doc: np.ndarray, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows sorted by key, document and position: the groups of equal keys.

    Returns where each group begins, the group of each row, and which rows
    lie at another place than the first of their group.
    """
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(key))))
    first = starts[group]
    return starts, group, (doc != doc[first]) | (pos != pos[first])


def _reduced(key: np.ndarray, doc: np.ndarray, pos: np.ndarray, mutual: bool) -> pa.RecordBatch:
    """The rows of a slice with one row per key left to compare with other slices.

    What repeats within the slice is known at once and sent under a key of
    its own, so a passage that fills the corpus never meets in one task.
    ``mutual`` asks for the first place of a repeated key as well, not only for
    the later ones; whole texts are always judged by the later ones.
    """
    order = np.lexsort((pos, doc, key)) if np.any(doc[1:] < doc[:-1]) else np.argsort(key, kind="stable")
    key, doc, pos = key[order], doc[order], pos[order]
    starts, group, later = _later(key, doc, pos)
    known = later
    if mutual:
        known = later | (np.bincount(group, later)[group] > 0) & (pos != WHOLE)
    spread = mix(doc[known].view(np.uint64) * np.uint64(31) + pos[known].astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([key[starts], spread]).view(np.int64)),
            pa.array(np.concatenate([doc[starts], doc[known]])),
            pa.array(np.concatenate([pos[starts], pos[known]]), pa.int32()),
            pa.array(np.concatenate([np.zeros(len(starts), bool), np.ones(int(known.sum()), bool)])),
        ],
        ["key", "doc_id", "pos", "known"],
    )


def _repeated(rows: DataFrame, mutual: bool) -> DataFrame:
    """``(doc_id, pos)`` of keys that occur at an earlier place too (``mutual``: at any other place)."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the first place of the last key, and whether it was reported
        for batch in batches:
            key, doc, pos, known = (batch[name].to_numpy(zero_copy_only=False) for name in ("key", "doc_id", "pos", "known"))
            if not len(key):
                continue
            fresh = last is None or last[0] != key[0]
            if not fresh:
                key, doc, pos = (np.concatenate([[value], column]) for value, column in zip(last, (key, doc, pos), strict=False))
                known = np.concatenate([[last[3]], known])
            starts, group, later = _later(key, doc, pos)
            found = later | known
            if mutual:
                found |= (np.bincount(group, later)[group] > 0) & (pos != WHOLE)
            at = starts[-1]
            last = (key[at], doc[at], pos[at], bool(found[at]))
            if not fresh and known[0]:
                found[0] = False  # reported with an earlier batch
            yield pa.RecordBatch.from_pydict({"doc_id": doc[found], "pos": pos[found].astype(np.int32)})

    slots = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(slots, "key").sortWithinPartitions("key", "doc_id", "pos")
    return dealt.mapInArrow(mark, "doc_id long, pos int")


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors at the picked positions of every document, and one key for its whole text."""
    picked = np.zeros(PERIOD, dtype=bool)
    picked[list(COVER)] = True
    for batch in batches:
        docs = batch["doc_id"].to_numpy()
        for piece in text_slices(batch["text"]):
            words = words_of(piece)
            sizes = np.diff(words.bounds)
            ids = docs[piece.first : piece.first + len(piece)]
            document = np.repeat(np.arange(len(piece)), sizes)
            pos = np.arange(len(words.hashes)) - words.bounds[document]
            grams = sequence_hashes(words.hashes, ANCHOR)
            fits = picked[pos % PERIOD] & (pos + ANCHOR <= sizes[document]) & (sizes[document] >= WINDOW)
            at = np.flatnonzero(fits)
            long = np.flatnonzero(sizes >= WINDOW)
            whole = mix(words.hashes * np.uint64(3) + mix(pos.astype(np.uint64)))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(whole, dtype=np.uint64)])
            texts = mix(sums[words.bounds[long + 1]] - sums[words.bounds[long]] + sizes[long].astype(np.uint64))
            if len(at):
                yield _reduced(
                    np.concatenate([grams[at] & ANCHOR_KEY, texts]), np.concatenate([ids[document[at]], ids[long]]),
                    np.concatenate([pos[at], np.full(len(long), WHOLE)]), mutual=True,
                )


def _near_anchor(marks: np.ndarray, count: int) -> np.ndarray:
    """Which of the ``count`` windows of a document contain one of the marked anchors."""
    change = np.zeros(count + 1, dtype=np.int64)
    np.add.at(change, np.maximum(marks - PERIOD + 1, 0), 1)
    np.add.at(change, np.minimum(marks + 1, count), -1)
    return np.cumsum(change[:-1]) > 0


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows around recurring anchors; copies of a whole earlier text need none."""
    for batch in batches:
        docs, marks = batch["doc_id"].to_numpy(), batch["marks"]
        for piece in text_slices(batch["text"]):
            words = words_of(piece)
            grams = sequence_hashes(words.hashes, WINDOW)
            keys, places, owners = [], [], []
            for k in range(len(piece)):
                found = marks[piece.first + k].values
                found = found.to_numpy() if found is not None else np.zeros(0, np.int32)
                start, count = words.bounds[k], words.bounds[k + 1] - words.bounds[k] - WINDOW + 1
                if count > 0 and len(found) and WHOLE not in found:
                    at = np.flatnonzero(_near_anchor(found, count))
                    keys.append(grams[start + at])
                    places.append(at)
                    owners.append(np.full(len(at), docs[piece.first + k]))
            if keys:
                yield _reduced(np.concatenate(keys), np.concatenate(owners), np.concatenate(places), mutual=False)


def _kept_text(piece_data: np.ndarray, words: Words, kept: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Kept words with one space after each, and the number of bytes up to each word."""
    lengths = np.where(kept, words.ends - words.starts + 1, 0)
    change = np.zeros(len(piece_data) + 2, dtype=np.int8)
    change[words.starts[kept]] += 1
    change[words.ends[kept] + 1] -= 1
    data = np.append(piece_data, np.uint8(32))
    data[words.ends] = 32
    return data[np.cumsum(change[:-1], dtype=np.int8) > 0].tobytes(), np.concatenate([[0], np.cumsum(lengths)])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in text_slices(batch["text"]):
            words = words_of(piece)
            gone = np.zeros(len(words.starts) + 1, dtype=np.int64)
            for k in range(len(piece)):
                found = batch["repeats"][piece.first + k].values
                if found is not None and len(found):
                    found = found.to_numpy()
                    start, end = words.bounds[k], words.bounds[k + 1]
                    if WHOLE in found:
                        gone[start] += 1
                        gone[end] -= 1
                    else:
                        np.add.at(gone, start + found, 1)
                        np.add.at(gone, start + found + WINDOW, -1)
            kept = np.cumsum(gone[:-1]) == 0
            data, at = _kept_text(piece.data, words, kept)
            edges = at[words.bounds]
            texts = [data[a : max(a, b - 1)].decode() for a, b in zip(edges, edges[1:], strict=False)]
            left = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
            sizes = np.diff(words.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][piece.first : piece.first + len(piece)], pa.array(sizes), pa.array(sizes - np.diff(left)), pa.array(texts)],
                ["doc_id", "n_words", "n_removed", "text"],
            )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every word covered by a 20-word window that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further up in the
    same one; windows are judged on the texts as they came.  ``documents``
    needs ``doc_id`` (not null) and ``text``; other columns are ignored.
    Words are runs of characters other than ASCII white space and compare
    exactly.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the
    kept words joined by one space.  Null and empty texts have no words.  A row
    that repeats an id together with its text is not earlier than itself, so
    both stay alike.
    """
    # The space keeps the last word of a text apart from the next text of a slice.
    documents = documents.select(F.col("doc_id").cast("long"), F.concat(F.coalesce("text", F.lit("")), F.lit(" ")).alias("text"))
    anchors = _repeated(documents.mapInArrow(_anchors, _ROWS), mutual=True)
    marks = anchors.groupBy("doc_id").agg(F.collect_list("pos").alias("marks"))
    # Both joins below keep all documents, so that Spark shuffles the texts once for the two of them.
    near = documents.join(marks, "doc_id", "left").mapInArrow(_windows, _ROWS)
    copies = marks.where(F.array_contains("marks", WHOLE)).select("doc_id", F.array(F.lit(WHOLE)).alias("repeats"))
    repeats = _repeated(near, mutual=False).groupBy("doc_id").agg(F.collect_list("pos").alias("repeats")).unionByName(copies)
    return documents.join(repeats, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, text string"
    )
