"""Best-fit packing of tokenized documents into sequences of fixed length.

The plan is made from the histogram of piece lengths alone, which has at most
one entry per token of a sequence, however many documents there are.  For
each sequence the longest piece left is taken, and a bitset of reachable sums
over the lengths still available finds the fullest combination that fits
beside it (minimum bin slack).  The combination is then removed as often as
the histogram allows.  Spark numbers the pieces of each length, and a piece's
number decides its sequence and place.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tracklink.llm.storage import stored

END_OF_DOCUMENT = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = {"<|endoftext|>": 50256}
#: The public split pattern of this vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoder(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


@cache
def _patient_encoder(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, TOKENIZER))


def _token_ids(folder: str, text: str) -> np.ndarray:
    """The ids of a text.

    The fast encoder gives up on white space of about a million characters in
    a row; the other one, about five times slower, has no such limit.
    """
    try:
        return _encoder(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient_encoder(folder).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def tokenize(documents: DataFrame, capacity: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are dropped and
    a null text counts as empty.  A document's ids are those of its whole text
    and one end mark.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  Only
    longer documents are cut: all their pieces are full but the first.
    ``tokenizer_dir`` defaults to ``TOKENIZER_DIR`` on the executors.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch[first : first + 256]
                rows: dict[str, list] = {name: [] for name in schema.names}
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                    ids = np.append(_token_ids(folder, text.as_py() or ""), END_OF_DOCUMENT)
                    ids = ids.astype("<u4")
                    edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                        for column, value in zip(
                            rows.values(), (doc, piece, start, end - start, ids[start:end].tobytes()), strict=True
                        ):
                            column.append(value)
                yield pa.RecordBatch.from_pydict(rows, schema=schema)

    schema = pa.schema(
        {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    )
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def _fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each used at most as often as it is counted, with the largest sum up to ``room``."""
    reachable, steps, limit = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... copies reach every number of copies
            times = min(times, left)
            steps.append((length, times, reachable))
            reachable |= (reachable << (length * times)) & limit
            left -= times
            times *= 2
        if reachable >> room & 1:
            break
    total, used = reachable.bit_length() - 1, []
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used += [length] * times
            total -= length * times
    return used


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each, covering the histogram exactly."""
    left = {length: count for length, count in histogram.items() if count}
    plan = []
    while left:
        longest = max(left)
        left[longest] -= 1
        used = [longest, *_fullest({k: n for k, n in left.items() if n}, capacity - longest)]
        left[longest] += 1
        uses = {length: used.count(length) for length in used}
        times = min(left[length] // n for length, n in uses.items())
        plan.append((used, times))
        for length, n in uses.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs ``length`` between 1 and ``capacity``; all columns are
    returned, with columns of the two new names replaced.  The pieces of a
    sequence lie side by side from offset 0.  Equal pieces and repeated rows
    each get a place of their own; an empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    kept = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within the task."""
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            length = batch["length"].to_numpy()
            order = np.argsort(length, kind="stable")
            ranks = np.empty(len(length), dtype=np.int64)
            runs = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            ranks[order] = runs + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), task)), pa.array(ranks)], [*batch.schema.names, "_task", "_rank"]
            )

    def with_longs(*names: str) -> T.StructType:
        return T.StructType([*pieces.schema.fields, *(T.StructField(name, T.LongType()) for name in names)])

    numbered = stored(pieces.mapInArrow(number, with_longs("_task", "_rank")), "pieces")
    tasks = numbered.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_task")) - F.col("_n")
    tasks = tasks.select("length", "_task", before.alias("_before"))
    histogram = {r["length"]: r["n"] for r in numbered.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}

    # Per length: from which number on pieces go to which sequences, how many to each, and where.
    ranges: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    taken: dict[int, int] = defaultdict(int)
    sequences = 0
    for used, times in plan_sequences(histogram, capacity):
        offset = 0
        for length in sorted(set(used)):
            n = used.count(length)
            ranges[length].append((taken[length], sequences, n, offset))
            taken[length] += n * times
            offset += n * length
        sequences += times
    places = {length: np.array(rows, dtype=np.int64).T for length, rows in ranges.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for value in np.unique(length):
                rows = np.flatnonzero(length == value)
                first, start, n, at = places[int(value)]
                k = np.searchsorted(first, rank[rows], side="right") - 1
                within = rank[rows] - first[k]
                sequence[rows] = start[k] + within // n[k]
                offset[rows] = at[k] + within % n[k] * value
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"]
            )

    ranked = numbered.join(tasks, ["length", "_task"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    return ranked.select(*kept, "_rank").mapInArrow(place, with_longs("sequence_id", "offset"))


def assemble(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from placed pieces that still carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("length"))
