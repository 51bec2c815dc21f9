"""Near-duplicate vectors by tiled comparison along principal axes.

Vectors are rotated to the principal axes of the whole table, so that most of
a dot product comes from the first few coordinates.  Rows of one label are
sorted along the first axis and cut into tiles; two tiles meet only if their
ranges on that axis lie closer than linked vectors can be apart.  Within a pair
of tiles the dot products grow block of coordinates by block, and the
Cauchy-Schwarz bound on what is left (the product of the suffix norms) drops
a pair as soon as its cosine cannot reach the threshold any more.  What is
left is decided by the exact cosine of the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.llm.components import connected_components
from tracklink.llm.storage import stored

TILE_ROWS = 512
BLOCK = 8
SLACK = 1e-9


def _usable(vectors: DataFrame) -> DataFrame:
    """Labelled vectors with a direction: finite components, at least one of them not zero."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(
        F.col("label").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of extreme values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the eigenvectors of the second moments of all unit vectors.

    Every task sums its own rows; the driver receives the summed moments only,
    ``length**2`` values however many vectors there are.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.asarray(batch["v"].value_lengths())
            for size in np.unique(sizes):
                rows = _unit(_matrix(batch["v"].filter(pa.array(sizes == size))))
                sums[int(size)] = sums.get(int(size), 0.0) + rows.T @ rows
        for size, total in sums.items():
            yield pa.RecordBatch.from_pydict(
                {"size": np.full(size * size, size), "cell": np.arange(size * size), "total": total.ravel()}
            )

    parts = vectors.select("v").mapInArrow(moments, "size long, cell long, total double")
    cells = parts.groupBy("size", "cell").agg(F.sum("total").alias("total")).toPandas()
    axes = {}
    for size, rows in cells.groupby("size"):
        total = np.zeros(size * size)
        total[rows["cell"].to_numpy()] = rows["total"].to_numpy()
        values, columns = np.linalg.eigh(total.reshape(size, size))
        axes[int(size)] = np.ascontiguousarray(columns[:, np.argsort(values)[::-1]])
    return axes


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` whose cosine is at least ``threshold``."""
    a, b = _unit(a), _unit(b)
    ra, rb = a @ axes, b @ axes
    tail_a = np.sqrt(np.maximum(0, np.cumsum(ra[:, ::-1] ** 2, axis=1)[:, ::-1]))
    tail_b = np.sqrt(np.maximum(0, np.cumsum(rb[:, ::-1] ** 2, axis=1)[:, ::-1]))
    size = axes.shape[0]
    dots = ra[:, :BLOCK] @ rb[:, :BLOCK].T
    bound = dots + np.outer(tail_a[:, BLOCK], tail_b[:, BLOCK]) if size > BLOCK else dots
    i, j = np.nonzero(bound >= threshold - SLACK)
    dots = dots[i, j]
    for at in range(BLOCK, size, BLOCK):
        dots = dots + np.einsum("ij,ij->i", ra[i, at : at + BLOCK], rb[j, at : at + BLOCK])
        rest = tail_a[i, at + BLOCK] * tail_b[j, at + BLOCK] if at + BLOCK < size else 0.0
        alive = dots + rest >= threshold - SLACK
        i, j, dots = i[alive], j[alive], dots[alive]
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[exact], j[exact]


def _least_linked(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Per node, the least node of its component in the graph of links ``i - j``."""
    least = np.arange(count)
    while True:
        low = np.minimum(least[i], least[j])
        after = least.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        after = after[after]
        if np.array_equal(after, least):
            return least
        least = after


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``vectors`` holds ``vec_id`` (unique), ``embedding`` and ``label``; other
    columns are ignored.  Returns one row per input row: ``vec_id``,
    ``n_links`` (vectors linked to it directly), ``component_id`` (the least
    ``vec_id`` reachable over links, its own included) and ``kept`` (it is
    that one).  Null or zero vectors, vectors with null or non-finite
    components and rows without a label have no links; vectors of different
    lengths never link.  Copies link like any other pair.  A table without
    links gives every row itself as its component.

    A pair of tiles returns link counts and a spanning set of links, never the
    pairs themselves, so a group of very many copies stays linear in size.
    """
    usable = _usable(
        vectors.select("vec_id", F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("v"))
    )
    axes = principal_axes(usable)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6

    def along_first_axis(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["v"].value_lengths())
            at = np.zeros(len(sizes))
            for size in np.unique(sizes):
                own = sizes == size
                at[own] = _unit(_matrix(batch["v"].filter(pa.array(own)))) @ axes[int(size)][:, 0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes, pa.int32()), pa.array(at)], [*batch.schema.names, "size", "at"]
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tiles of neighbouring rows; the rows arrive sorted by label, length and first coordinate."""
        for batch in batches:
            labels, sizes = batch["label"].to_pylist(), batch["size"].to_pylist()
            at, ids = batch["at"].to_numpy(), batch["vec_id"].to_numpy()
            changes = [k for k in range(1, len(at)) if (labels[k], sizes[k]) != (labels[k - 1], sizes[k - 1])]
            edges = [0, *changes, len(at)]
            out: dict[str, list] = {k: [] for k in ("tile", "label", "size", "low", "high", "ids", "data")}
            for start, end in zip(edges, edges[1:], strict=False):
                for k in range(start, end, tile_rows):
                    last = min(end, k + tile_rows)
                    values = (int(ids[k]), labels[k], sizes[k], at[k], at[last - 1], ids[k:last].tobytes(),
                              _matrix(batch["v"][k:last]).tobytes())
                    for column, value in zip(out.values(), values, strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(out, schema=tile_schema)

    tile_schema = pa.schema({"tile": pa.int64(), "label": pa.string(), "size": pa.int32(), "low": pa.float64(),
                             "high": pa.float64(), "ids": pa.binary(), "data": pa.binary()})
    placed = usable.mapInArrow(
        along_first_axis, "vec_id long, label string, v array<double>, size int, at double"
    )
    order = ["label", "size", "at", "vec_id"]
    tiles = stored(
        placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            cut, "tile long, label string, size int, low double, high double, ids binary, data binary"
        ),
        "vector-tiles",
    )
    # Tile numbers and ranges are joined first; the vectors follow for the pairs that are left.
    span = tiles.select("label", "size", "tile", "low", "high")
    other = span.select("label", "size", F.col("tile").alias("other"), F.col("low").alias("_low"), F.col("high").alias("_high"))
    pairs = span.join(other, ["label", "size"]).where(
        ((F.col("low") < F.col("_low")) | ((F.col("low") == F.col("_low")) & (F.col("tile") <= F.col("other"))))
        & (F.col("_low") - F.col("high") <= reach)
    ).select("size", "tile", "other")
    filled = pairs.join(tiles.select("tile", "ids", "data"), "tile").join(
        tiles.select(F.col("tile").alias("other"), F.col("ids").alias("ids2"), F.col("data").alias("data2")), "other"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tile, second, size = (batch[c][row].as_py() for c in ("tile", "other", "size"))
                ids, ids2 = (np.frombuffer(batch[c][row].as_buffer(), np.int64) for c in ("ids", "ids2"))
                a, b = (np.frombuffer(batch[c][row].as_buffer()).reshape(-1, size) for c in ("data", "data2"))
                i, j = linked_pairs(a, b, axes[size], threshold)
                if tile == second:
                    i, j = i[i < j], j[i < j]
                    nodes = ids
                else:
                    j = j + len(ids)
                    nodes = np.concatenate([ids, ids2])
                if not len(i):
                    continue
                links = np.bincount(i, minlength=len(nodes)) + np.bincount(j, minlength=len(nodes))
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({
                    "a": nodes[linked], "b": nodes[_least_linked(len(nodes), i, j)[linked]], "links": links[linked],
                })

    found = stored(filled.mapInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    groups = connected_components(found).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
