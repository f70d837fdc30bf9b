"""Linking embeddings that point in nearly the same direction.

Several random projections to eight dimensions are each decoded to the
nearest point of the E8 lattice, the densest packing there.  Vectors meet in
the cell of their point and in the neighbouring cells nearest to them, and
their cosine decides.  Within the groups that these links form, all links
are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from .linking import in_tiles

# The scale of the largest cells, and what one copy of a vector costs, in comparisons of two vectors.
COARSEST = 0.6
COPY_WORK = 200

_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered points whose coordinates have an even sum."""
    whole = np.rint(points)
    off = points - whole
    odd = np.flatnonzero(whole.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    whole[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return whole


def e8_points(points: np.ndarray) -> np.ndarray:
    """The nearest points of the E8 lattice: even-sum whole numbers, or these plus a half everywhere."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def _shortest_vectors() -> np.ndarray:
    """The 240 steps from a lattice point to its neighbours."""
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (-1, 1) for b in (-1, 1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs):
        row[i], row[j] = a, b
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.r_[whole, signs[signs.prod(axis=1) > 0] / 2]


_NEIGHBOURS = _shortest_vectors()


def _cells_near(points: np.ndarray, salt: int, probes: int) -> np.ndarray:
    """Hashes of each point's cell and of its ``probes`` nearest neighbouring cells."""
    home = e8_points(points)
    # The distance to a neighbour falls with the step's share of what is left over.
    order = np.argsort(-(points - home) @ _NEIGHBOURS.T, axis=1)[:, :probes]
    cells = np.concatenate([home[:, None], home[:, None] + _NEIGHBOURS[order]], axis=1)
    doubled = (2 * cells).astype(np.int64).astype(np.uint64)
    mixed = np.full(cells.shape[:2], salt, np.uint64)
    for i in range(8):
        mixed = (mixed ^ doubled[:, :, i]) * _ODD[i]
        mixed ^= mixed >> np.uint64(31)
    return mixed.astype(np.int64)


def lattice_cells(vectors: np.ndarray, table: int, scale: float, probes: int) -> np.ndarray:
    """Hashes of each vector's cell in one table and of its ``probes`` nearest neighbouring cells."""
    random = np.random.default_rng((table, vectors.shape[1]))
    points = vectors @ random.standard_normal((vectors.shape[1], 8)) * scale
    return _cells_near(points, table * 65_536 + vectors.shape[1], probes)


def plan_cells(count: int, cosine: float, probes: int, missed: float, trials: int = 4000) -> tuple[float, int]:
    """The ``scale`` and number of tables that link ``count`` vectors with least work.

    Finer cells bring fewer strangers together, but need more tables for the
    same chance that a pair right at the cosine is ``missed``.  Projections of
    such pairs are drawn at random to measure both.
    """
    random = np.random.default_rng(0)
    one, other = random.standard_normal((2, trials, 8))
    other = cosine * one + np.sqrt(max(1 - cosine ** 2, 0)) * other
    best, scale = (np.inf, 0.0, 0), COARSEST
    while True:
        cells = _cells_near(one * scale, 0, probes)
        met = (cells[:, :, None] == _cells_near(other * scale, 0, probes)[:, None]).any(axis=(1, 2)).mean()
        if met == 0:
            return best[1:]
        tables = 1 if met == 1 else int(np.ceil(np.log(missed) / np.log1p(-met)))
        sizes = np.unique(cells, return_counts=True)[1].astype(float)
        strangers = count * (sizes * (sizes - 1)).sum() / (trials * (trials - 1))
        work = tables * (COPY_WORK * (probes + 1) + strangers)
        if work >= best[0]:
            return best[1:]
        best, scale = (work, scale, tables), scale * 1.25


def _directions(batch: pa.RecordBatch, kind: str) -> np.ndarray:
    vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), kind).astype(float)
    vectors = vectors.reshape(batch.num_rows, -1)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _units(kind: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Units of two or more rows with their directions, from batches sorted by unit.

    Directions are computed for many units at a time, since most are small.
    """
    held = []
    for batch in chain(batches, [None]):
        held += [] if batch is None else [batch]
        rows = sum(b.num_rows for b in held)
        if not rows:
            continue
        joined = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        units = joined.column("unit").to_numpy()
        bounds = np.r_[0, 1 + np.flatnonzero(units[1:] != units[:-1]), rows]
        done = rows if batch is None else bounds[-2]
        held = [joined.slice(done)]
        # Vectors of different lengths never share a unit, but may lie side by side.
        width = pa.compute.binary_length(joined.column("vector")).to_numpy()
        edges = np.unique(np.r_[0, 1 + np.flatnonzero(width[1:] != width[:-1]), done])
        for start, end in pairwise(edges[edges <= done]):
            directions = _directions(joined.slice(start, end - start), kind)
            inner = bounds[(bounds >= start) & (bounds <= end)]
            for i in np.flatnonzero(np.diff(inner) > 1):
                yield joined.slice(inner[i], inner[i + 1] - inner[i]), directions[inner[i] - start:inner[i + 1] - start]


def _usable(kind: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors as bytes; null where one can't be compared."""
    for batch in batches:
        packed = []
        for vector in batch.column("embedding").to_pylist():
            values = np.array([] if vector is None or None in vector else vector, kind)
            with np.errstate(over="ignore"):
                norm = np.linalg.norm(values.astype(float))
            packed.append((values + 0.0).tobytes() if 0 < norm < np.inf else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(packed, pa.binary())],
                                         names=["vec_id", "vector"])


def _cells(kind: str, tables: int, scale: float, probes: int,
           batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        width = pa.compute.binary_length(batch.column("vector")).to_numpy()
        for size in np.unique(width):
            same = batch.filter(pa.array(width == size))
            vectors = _directions(same, kind)
            for table in range(tables):
                cells = lattice_cells(vectors, table, scale, probes)
                yield pa.RecordBatch.from_arrays(
                    [*same.columns, pa.array(list(cells), pa.list_(pa.int64()))], names=[*same.schema.names, "cells"])


def first_connected(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, itself included, the first row that links lead to."""
    first = close.argmax(axis=1)
    while True:
        lower = np.where(close, first, len(close)).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _connections(kind: str, cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each linked row of a unit with the first row that links lead to."""
    for unit, vectors in _units(kind, batches):
        close = vectors @ vectors.T >= cosine
        np.fill_diagonal(close, True)
        linked = np.flatnonzero(np.count_nonzero(close, axis=1) > 1)
        if len(linked):
            ids, first = unit.column("vec_id").to_numpy()[linked], first_connected(close[np.ix_(linked, linked)])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[first])], names=["a", "b"])


def _link_counts(kind: str, cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many vectors each row of a unit links with, copies included."""
    for unit, vectors in _units(kind, batches):
        tile = unit.column("tile").to_numpy()
        close = vectors @ vectors.T >= cosine
        if unit.column("across")[0].as_py():
            close &= tile[:, None] != tile
        else:
            np.fill_diagonal(close, False)
        yield pa.RecordBatch.from_arrays([unit.column("vec_id"), pa.array(close @ unit.column("copies").to_numpy())],
                                         names=["vec_id", "links"])


def link_embeddings(vectors: DataFrame, cosine: float = 0.9, missed: float = 1e-5, probes: int = 3,
                    tile_rows: int = 1000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``vectors`` needs ``vec_id`` (long) and ``embedding``; other columns are
    ignored.  Vectors are linked from the given cosine on; each component
    keeps the vector with the smallest id.  Vectors that are null, empty or
    zero, or hold null or non-finite numbers, link with nothing, and so do
    vectors of different lengths; a null id links with nothing either.  Equal
    vectors are compared once for all.

    ``missed`` is the chance that no cell brings a pair right at the cosine
    together; it is counted all the same where other links connect it.  Cells
    get finer and tables more as vectors do, see ``plan_cells``.
    """
    kind = "<f4" if "float" in vectors.schema["embedding"].dataType.simpleString() else "<f8"
    packed = (vectors.select("vec_id", "embedding")
              .mapInArrow(partial(_usable, kind), "vec_id long, vector binary").checkpoint())
    known = packed.filter("vector is not null and vec_id is not null")
    unique = known.groupBy("vector").agg(F.min("vec_id").alias("vec_id"),
                                         F.count_distinct("vec_id").alias("copies")).checkpoint()
    scale, tables = plan_cells(unique.count(), cosine, probes, missed)
    cells = (unique.select("vec_id", "vector")
             .mapInArrow(partial(_cells, kind, tables, scale, probes),
                         "vec_id long, vector binary, cells array<long>")
             .withColumn("cell", F.explode("cells")).drop("cells").checkpoint())

    def by_unit(rows: DataFrame) -> DataFrame:
        return rows.repartition("unit").sortWithinPartitions("unit")

    spread = F.xxhash64("vec_id")
    found = components(by_unit(in_tiles(cells, "cell", spread, tile_rows).select("unit", "vec_id", "vector"))
                       .mapInArrow(partial(_connections, kind, cosine), "a long, b long"))
    members = unique.join(found.withColumnRenamed("node", "vec_id"), "vec_id").checkpoint()
    counts = (by_unit(in_tiles(members, "component", spread, tile_rows)
                      .select("unit", "across", "tile", "vec_id", "vector", "copies"))
              .mapInArrow(partial(_link_counts, kind, cosine), "vec_id long, links long")
              .groupBy("vec_id").agg(F.sum("links").alias("links")))
    groups = (unique.join(members.select("vec_id", "component"), "vec_id", "left").join(counts, "vec_id", "left")
              .select("vector", F.coalesce("component", "vec_id").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (packed.join(groups, (packed["vector"] == groups["vector"]) & packed["vec_id"].isNotNull(), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
