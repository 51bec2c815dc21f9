"""How the word use of each source differs from that of the other sources of its language.

A first pass counts in how many documents of a language each term occurs and
keeps the terms that are not rare.  The kept terms are dealt into blocks by a
hash.  Each block becomes a minimal acyclic transducer, built from its sorted
terms, and the terms of all texts are streamed through it to count each
source's use.  Counts are then vectors over the ordinals of a block, which
also break ties, since they follow the order of the terms.  A block is small
however many terms a language has, and no task holds more than one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklink.llm.storage import stored
from tracklink.llm.transducer import Transducer
from tracklink.llm.words import TextSlice, mix, span_hashes, text_slices

SLICE_BYTES = 2 << 20
BLOCK_CELLS = 1 << 18
_DEALT = pa.schema({"lang": pa.string(), "block": pa.int32(), "sources": pa.binary(), "n": pa.binary(), "term": pa.string()})
_COUNTS = pa.schema(
    {"lang": pa.string(), "counts": pa.binary(), "totals": pa.list_(pa.int64()), "terms": pa.list_(pa.string())}
)
SCALE_STEPS = 3  # of a factor 1000 each: shares are parts of 10**9

_FOLDED = np.zeros(256, dtype=np.uint8)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of a byte array as text."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


class _Uses:
    """The distinct terms of each group of documents in a slice, with their documents and occurrences."""

    def __init__(self, piece: TextSlice, group: np.ndarray):
        data = _FOLDED[piece.data]
        edges = np.diff(np.concatenate([[False], data > 0, [False]]).astype(np.int8))
        starts, ends = np.flatnonzero(edges[:-1] == 1), np.flatnonzero(edges[1:] == -1) + 1
        # A term never crosses from one document into the next.
        cuts = piece.offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        cuts = cuts[(data[cuts] > 0) & (data[cuts - 1] > 0)]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        document = np.searchsorted(piece.offsets, starts, side="right") - 1
        groups, hashes = group[piece.first + document], span_hashes(data, starts, ends)
        keys = mix(hashes ^ mix(groups.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(keys, kind="stable")
        keys, document = keys[order], document[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        at = np.flatnonzero(new)
        new[1:] |= document[1:] != document[:-1]
        self.documents = np.add.reduceat(new, at, dtype=np.int64) if len(at) else at
        self.n = np.diff(np.append(at, len(keys)))
        one = order[at]
        self.data, self.starts, self.ends, self.groups, self.hashes = data, starts[one], ends[one], groups[one], hashes[one]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice of texts, in how many documents of each language a term occurs."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for piece in text_slices(batch["text"], SLICE_BYTES):
            uses = _Uses(piece, langs.indices.to_numpy())
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(uses.groups)), _strings(uses.data, uses.starts, uses.ends), pa.array(uses.documents)],
                ["lang", "term", "docs"],
            )


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return (hashes % np.uint64(blocks)).astype(np.int32)


def _dealt_terms(blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Kept terms with their blocks, in the columns of ``_dealt_uses``."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.zeros(batch.num_rows, dtype=np.int32)
            for piece in text_slices(batch["term"]):
                block[piece.first :][: len(piece)] = _block(span_hashes(piece.data, piece.offsets[:-1], piece.offsets[1:]), blocks)
            nothing = [pa.nulls(batch.num_rows, kind) for kind in (pa.binary(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(block), *nothing, batch["term"]], list(_DEALT.names))

    return deal


def _dealt_uses(blocks: int, groups: dict[str, list[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The terms of texts by language and block, joined by spaces, with their sources and occurrences beside them.

    ``groups`` numbers the sources of each language.  A frequent term costs a
    slice one entry per source, so no block is much larger than another.
    """
    numbers = {(lang, source): k for lang, sources in groups.items() for k, source in enumerate(sources)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            width = len(sources.dictionary)
            group = langs.indices.to_numpy().astype(np.int64) * width + sources.indices.to_numpy()
            present = np.unique(group)
            names = [(langs.dictionary[int(g // width)].as_py(), sources.dictionary[int(g % width)].as_py()) for g in present]
            number = np.array([numbers[name] for name in names], dtype="<i4")
            for piece in text_slices(batch["text"], SLICE_BYTES):
                uses = _Uses(piece, group)
                if not len(uses.n):
                    continue
                place = uses.groups // width * blocks + _block(uses.hashes, blocks)
                order = np.argsort(place, kind="stable")
                place = place[order]
                first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
                texts = _strings(uses.data, uses.starts[order], uses.ends[order])
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(first, len(place)), pa.int32()), texts), " ")
                source = number[np.searchsorted(present, uses.groups[order])]
                beside = [
                    pa.array([part.tobytes() for part in np.split(values, first[1:])], pa.binary())
                    for values in (source, uses.n[order].astype("<i4"))
                ]
                lang = langs.dictionary.take(pa.array(place[first] // blocks))
                block = pa.array((place[first] % blocks).astype(np.int32))
                yield pa.RecordBatch.from_arrays([lang, block, *beside, joined], list(_DEALT.names))

    return deal


def _recount(groups: dict[str, list[str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of sorted kept terms, each followed by the terms of the texts, to a row with the counts.

    ``counts`` has the sources of the language as rows and the terms of the
    block as columns, in their order; ``totals`` adds up its rows.
    """
    def finished(lang: str, kept: list[bytes], counts: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if counts is not None:
            row = {"lang": lang, "counts": counts.tobytes(), "totals": counts.sum(axis=1), "terms": [term.decode() for term in kept]}
            yield pa.RecordBatch.from_pylist([row], schema=_COUNTS)

    def joined(values: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(values.to_pylist()), "<i4")

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, kept, transducer, counts = ("", -1), [], None, None
        for batch in batches:
            langs, of_text = batch["lang"].dictionary_encode(), np.asarray(batch["sources"].is_valid())
            key = np.stack([langs.indices.to_numpy(), batch["block"].to_numpy(), of_text], axis=1)
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(key)], strict=True):
                if first == last:
                    continue
                here = (batch["lang"][first].as_py(), batch["block"][first].as_py())
                if here != block:
                    yield from finished(block[0], kept, counts)
                    block, kept, transducer, counts = here, [], None, None
                rows = batch.slice(first, last - first)
                if not of_text[first]:
                    kept += rows["term"].cast(pa.binary()).to_pylist()
                    continue
                if not kept:
                    continue
                if transducer is None:
                    transducer, counts = Transducer(kept), np.zeros((len(groups[here[0]]), len(kept)), dtype=np.int64)
                sources, n, at = joined(rows["sources"]), joined(rows["n"]), 0
                for piece in text_slices(rows["term"]):
                    gaps = np.flatnonzero(piece.data == 32)
                    starts, ends = np.union1d(gaps + 1, piece.offsets[:-1]), np.union1d(gaps, piece.offsets[1:])
                    ordinals = transducer.ordinals(piece.data, starts, ends)
                    known = np.flatnonzero(ordinals >= 0)
                    np.add.at(counts, (sources[at + known], ordinals[known]), n[at + known])
                    at += len(starts)
        yield from finished(block[0], kept, counts)

    return recount


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 1) / total)``, exact for totals up to 9 * 10**15."""
    rest, share = counts + 1, np.zeros_like(counts)
    for _ in range(SCALE_STEPS):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest = rest % total
    return share + 1


def _comparison(
    groups: dict[str, list[str]], sizes: dict[str, np.ndarray], kept: dict[str, int], top: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare all sources of a language over the terms of each block."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, matrix, terms in zip(batch["lang"], batch["counts"], batch["terms"], strict=True):
                lang, terms = lang.as_py(), terms.as_py()
                sources, size = groups[lang], sizes[lang]
                counts = np.frombuffer(matrix.as_buffer(), dtype=np.int64).reshape(len(sources), len(terms))
                share = shares(counts, (size + kept[lang])[:, None])
                common = shares(counts.sum(axis=0), int(size.sum()) + kept[lang])
                found = []
                for row, source in enumerate(sources):
                    apart = ((share[row] - share) ** 2 // share).sum(axis=1)
                    found += [(lang, source, "pair", other, int(v)) for other, v in zip(sources, apart, strict=True) if other != source]
                    more = np.flatnonzero((counts[row] > 0) & (share[row] > common))
                    value = (share[row, more] - common[more]) ** 2 // common[more]
                    best = np.lexsort((more, -value))[:top]
                    found += [(lang, source, "term", terms[k], int(v)) for k, v in zip(more[best], value[best], strict=True)]
                if found:
                    columns = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["lang", "source", "part", "item", "value"])

    return compare


def source_divergence(documents: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """Compare the term shares of each source with its language's other sources and with the language.

    ``documents`` needs ``text``, ``lang`` and ``source``, of which nulls read
    as ``''``; other columns are ignored.  Terms are runs of letters and
    non-ASCII characters with A-Z in lower case.  A language keeps the terms
    found in at least ``min_documents`` of its documents.  A term's share in a
    source is ``1 + floor(10**9 * (count + 1) / (all kept terms there + kept
    terms))``; two shares p and q differ by ``floor((p - q)**2 / q)``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has each other source of the language with the differences
    of all kept terms added up (0 if there are none); part ``term`` has the
    ``top`` terms that the source uses more than the language does.  Ranks
    start at 1 for the greatest value; ties follow the byte order of the item.
    Repeated rows count as documents of their own; an empty table gives no rows.
    """
    texts = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    occurring = texts.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, docs long")
    vocabulary = occurring.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents)
    vocabulary = stored(vocabulary.select("lang", "term"), "kept-terms")
    kept = {row["lang"]: row["count"] for row in vocabulary.groupBy("lang").count().collect()}
    # The sources of a language fit anywhere: the result has a row for every two of them.
    groups: dict[str, list[str]] = {}
    pairs = texts.select("lang", "source").distinct().collect()
    for lang, source in sorted((row["lang"], row["source"]) for row in pairs):
        groups.setdefault(lang, []).append(source)
    widest = max(map(len, groups.values()), default=1)
    blocks = 1 + max(kept.values(), default=0) * max(widest, 16) // BLOCK_CELLS

    columns = "lang string, block int, sources binary, n binary, term string"
    dealt = vocabulary.mapInArrow(_dealt_terms(blocks), columns).unionByName(texts.mapInArrow(_dealt_uses(blocks, groups), columns))
    slots = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Kept terms have no sources, so they come first, in byte order.
    order = ["lang", "block", F.col("sources").isNotNull(), F.when(F.col("sources").isNull(), F.col("term"))]
    dealt = dealt.repartition(slots, "lang", "block").sortWithinPartitions(*order)
    counts = stored(
        dealt.mapInArrow(_recount(groups), "lang string, counts binary, totals array<long>, terms array<string>"), "term-counts"
    )
    sizes = {lang: np.zeros(len(sources), dtype=np.int64) for lang, sources in groups.items()}
    totals = counts.select("lang", F.posexplode("totals").alias("number", "n")).groupBy("lang", "number").agg(F.sum("n").alias("n"))
    for row in totals.collect():
        sizes[row["lang"]][row["number"]] = row["n"]

    compared = counts.mapInArrow(
        _comparison(groups, sizes, kept, top), "lang string, source string, part string, item string, value long"
    )
    # The sources of a language without kept terms do not differ.
    alike = texts.select("lang", "source").distinct().where(~F.col("lang").isin(list(kept)))
    other = alike.select("lang", F.col("source").alias("item"))
    alike = alike.join(other, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    compared = compared.unionByName(alike)
    ranking = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(ranking))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
