"""Benchmark items hidden in documents, found despite edits.

Edit distance is measured in words.  The CGK random walk turns it into Hamming
distance: a pointer runs over a word sequence and each step writes the
current word and moves on or stays, as a shared hash of step and word says,
so two sequences that differ by an edit soon fall into step again.  Sampling a
few written positions gives a locality-sensitive key, repeated until a share
``recall`` of edited items of every length meets its item.  Keys are computed
for item-sized windows around every place where a document shares a run of
words with an item; an item within the allowed distance always leaves one of
its runs untouched.  The edit distance itself then decides.  Items of lengths
for which no affordable number of keys is enough, and very long ones, are
compared at all of these places, without keys.  Lengths are handled in classes
of one power of two each, so a long item costs the short ones nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.llm.words import mix, sequence_hashes, text_slices, words_of

SAMPLED = 2
MOST_REPEATS = 128
TRIALS = 256
LONGEST_KEYED = 512
ITEM_BYTES = 16 << 20
_FILTER_BITS = 20


def walk_keys(rows: np.ndarray, lengths: np.ndarray, repeats: int) -> np.ndarray:
    """Keys of sampled positions of the random-walk embedding, ``repeats`` per row.

    ``rows`` holds word hashes, of which the first ``lengths`` of a row count.
    Equal lengths sample equal positions, so keys compare between an item and
    its windows.
    """
    count, width = len(rows), rows.shape[1]
    random = np.random.default_rng(7)
    # Places first: then the salts of a narrower array are the first ones of a wider array.
    places = np.sort(random.random((SAMPLED, repeats)), axis=0)
    salts = random.integers(1, 1 << 63, (2 * width, repeats), dtype=np.uint64)
    wanted = (places[:, None, :] * 2 * lengths[None, :, None]).astype(np.int64)
    keys = np.zeros((count, repeats), dtype=np.uint64)
    at = np.zeros((count, repeats), dtype=np.int64)
    row = np.arange(count)[:, None]
    for step in range(2 * width):
        word = np.where(at < lengths[:, None], rows[row, np.minimum(at, width - 1)], np.uint64(0))
        for place in wanted:
            keys = np.where(place == step, mix(keys * np.uint64(31) + word + np.uint64(1)), keys)
        at += (mix(word ^ salts[step]) & np.uint64(1)).astype(np.int64)
    return keys


def edit_distance_within(item: np.ndarray, words: np.ndarray) -> int:
    """Least number of word edits that turn ``item`` into some run of ``words``."""
    ramp = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, dtype=np.int64)
    for k, word in enumerate(item, 1):
        after = np.empty_like(row)
        after[0] = k
        after[1:] = np.minimum(row[:-1] + (words != word), row[1:] + 1)
        row = np.minimum.accumulate(after - ramp) + ramp
    return int(row.min())


@dataclass
class ItemIndex:
    """Benchmark items, their keys and the runs of words by which documents find them.

    ``keyed`` marks the items whose edited copies their keys find often enough,
    and ``octaves`` gives the class of each item's length.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    lengths: np.ndarray
    allowed: np.ndarray
    octaves: np.ndarray
    keyed: np.ndarray
    keys: np.ndarray
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def build_index(ids: list[int], texts: list[str], edit_rate: float, recall: float, min_words: int) -> ItemIndex | None:
    """Index items of at least ``min_words`` words; None if there are none."""
    sequences, numbers = [], []
    for number, text in zip(ids, texts, strict=True):
        for piece in text_slices(pa.array([text])):
            hashes = words_of(piece, lower=True).hashes
            if len(hashes) >= min_words:
                sequences.append(hashes)
                numbers.append(number)
    if not sequences:
        return None
    lengths = np.array([len(s) for s in sequences])
    allowed = np.floor(lengths * edit_rate + 1e-9).astype(np.int64)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for item, sequence in enumerate(sequences):
        # One of allowed + 1 runs side by side escapes every set of allowed edits.
        size = int(lengths[item] // (allowed[item] + 1))
        hashes = sequence_hashes(sequence, size)
        for at in range(0, size * (int(allowed[item]) + 1), size):
            found.setdefault(size, []).append((int(hashes[at]), item, at))
    runs = {}
    for size, entries in found.items():
        entries.sort()
        hashes = np.array([e[0] for e in entries], dtype=np.uint64)
        present = np.zeros(1 << _FILTER_BITS, dtype=bool)
        present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        runs[size] = (hashes, np.array([e[1] for e in entries]), np.array([e[2] for e in entries]), present)
    keyed, repeats = np.zeros(len(sequences), dtype=bool), 1
    octaves = np.where(lengths <= LONGEST_KEYED, np.frexp(lengths)[1], 0)
    for octave in np.unique(octaves[octaves > 0]):
        alike = np.flatnonzero(octaves == octave)
        # Spread over the lengths of the octave, whatever the order of the items.
        rows = alike[np.argsort(lengths[alike], kind="stable")][np.arange(TRIALS) * len(alike) // TRIALS]
        needed = _repeats_for(_padded([sequences[k] for k in rows]), lengths[rows], allowed[rows], recall)
        if needed is not None:
            keyed[alike], repeats = True, max(repeats, needed)
    keys = np.zeros((len(sequences), repeats), dtype=np.uint64)
    for octave in np.unique(octaves[keyed]):
        alike = np.flatnonzero(octaves == octave)
        keys[alike] = walk_keys(_padded([sequences[k] for k in alike]), lengths[alike], repeats)
    return ItemIndex(np.array(numbers), sequences, lengths, allowed, octaves, keyed, keys, runs)


def _padded(sequences: list[np.ndarray]) -> np.ndarray:
    """Word sequences as rows of one width, filled up with zeros."""
    words = np.zeros((len(sequences), max(map(len, sequences))), dtype=np.uint64)
    for row, sequence in zip(words, sequences, strict=True):
        row[: len(sequence)] = sequence
    return words


def _repeats_for(words: np.ndarray, lengths: np.ndarray, allowed: np.ndarray, recall: float) -> int | None:
    """How many keys it takes until a share ``recall`` of items with all allowed edits meets its original.

    None if ``MOST_REPEATS`` keys are not enough.
    """
    random = np.random.default_rng(11)
    edited = np.zeros_like(words)
    for item, out in enumerate(edited):
        sequence = list(words[item, : lengths[item]])
        for _ in range(allowed[item]):
            at, kind = random.integers(len(sequence)), random.integers(3)
            sequence[at : at + (kind != 0)] = [] if kind == 1 else [random.integers(1, 1 << 62, dtype=np.uint64)]
        out[: lengths[item]] = (sequence + [np.uint64(0)] * int(lengths[item]))[: lengths[item]]
    same = walk_keys(edited, lengths, MOST_REPEATS) == walk_keys(words, lengths, MOST_REPEATS)
    share = np.logical_or.accumulate(same, axis=1).mean(axis=0)
    return int(np.argmax(share >= recall)) + 1 if share[-1] >= recall else None


def _leaks(index: ItemIndex, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """``(document, item, first word, edits)`` of a slice; the best place per document and item."""
    places = []
    for size, (known, items, offsets, present) in index.runs.items():
        grams = sequence_hashes(hashes, size)
        at = np.flatnonzero(present[grams >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(known, grams[at], "left"), np.searchsorted(known, grams[at], "right")
        times = high - low
        at, entry = np.repeat(at, times), np.repeat(low, times)
        entry = entry + np.arange(len(entry)) - np.repeat(np.cumsum(times) - times, times)
        document = np.searchsorted(bounds, at, side="right") - 1
        inside = at + size <= bounds[document + 1]
        places.append(np.stack([document, items[entry], at - offsets[entry]], axis=1)[inside])
    places = np.unique(np.concatenate(places), axis=0)
    repeats = index.keys.shape[1]
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for first in range(0, len(places), 4096):
        document, item, start = places[first : first + 4096].T
        met = ~index.keyed[item]
        octaves = np.where(met, 0, index.octaves[item])
        for octave in np.unique(octaves[~met]):
            keyed = np.flatnonzero(octaves == octave)
            lengths, inside = index.lengths[item[keyed]], document[keyed]
            width = np.arange(lengths.max())
            at = start[keyed][:, None] + width
            valid = (at >= bounds[inside][:, None]) & (at < bounds[inside + 1][:, None]) & (width < lengths[:, None])
            windows = np.where(valid, hashes[np.clip(at, 0, len(hashes) - 1)], np.uint64(0))
            met[keyed] = (walk_keys(windows, lengths, repeats) == index.keys[item[keyed]]).any(axis=1)
        for d, i, s in zip(document[met].tolist(), item[met].tolist(), start[met].tolist(), strict=True):
            slack = int(index.allowed[i])
            if best.get((d, i), (slack + 1,))[0] == 0:
                continue
            low, high = max(s - slack, bounds[d]), min(s + int(index.lengths[i]) + slack, bounds[d + 1])
            words = index.words[i]
            # Every word of the item that is not there costs an edit.
            if np.isin(words, hashes[low:high], invert=True).sum() > slack:
                continue
            edits = edit_distance_within(words, hashes[low:high])
            if edits <= slack:
                best[d, i] = min(best.get((d, i), (edits, s)), (edits, s))
    for (d, i), (edits, s) in best.items():
        yield d, i, max(0, int(s - bounds[d])), edits


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.2, recall: float = 0.99, min_words: int = 5
) -> DataFrame:
    """Benchmark items that documents contain with at most ``edit_rate`` word edits per word.

    Returns ``doc_id``, ``item_id``, ``first_word`` (about where the passage
    begins) and ``edits``, one row per document row and item found; documents
    without a leak do not appear.  ``documents`` needs ``doc_id`` and
    ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are
    ignored.  Words are compared without regard to the case of A-Z.  Null and
    empty texts hold nothing, and items of fewer than ``min_words`` words are
    too common to tell anything.  Whole documents are searched.

    The items go to the tasks in blocks of about 16 MB of text; a larger
    benchmark takes several passes over the documents.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = build_index([r["item_id"] for r in rows], [r["text"] for r in rows], edit_rate, recall, min_words)
        leaks = _search(documents, index)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _search(documents: DataFrame, index: ItemIndex | None) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch["text"]) if index is not None else ():
                words = words_of(piece, lower=True)
                rows = list(_leaks(index, words.hashes, words.bounds)) if len(words.hashes) else []
                if rows:
                    document, item, start, edits = (np.array(column) for column in zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array(document + piece.first)), pa.array(index.ids[item]), pa.array(start),
                         pa.array(edits, pa.int32())],
                        ["doc_id", "item_id", "first_word", "edits"],
                    )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, first_word long, edits int"
    )
