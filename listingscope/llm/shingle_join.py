"""Linking documents that share most of their word shingles.

Documents whose shingle sets have a Jaccard similarity of at least a
threshold are linked.  Sets of similar size that share one of their smallest
shingle hashes meet in a tile.  There, hashed bitmaps bound the overlap from
above by counting differing bits, which rules out most pairs.  What is left
forms clusters, in which sorted arrays of shingle hashes are intersected
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from .batches import runs, small, texts_of
from .linking import MOST_LARGE_KEYS, in_tiles, spanning_links

#: Shingle hashes of a document that serve to find partners, unless all are
#: wanted.  A pair at similarity s has none in common with a chance of at most
#: (1 - s) ** 10.
PROBES = 10
MOST_BITS = 8192
MOST_WORDS = 200_000
#: Shingle hashes that a tile of texts holds, about 16 MB.
TILE_SHINGLES = 2_000_000
#: Tells texts apart, also those that share an id.
_TEXT_KEY = ["doc_id", "text_hash"]
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str, width: int, hashes: _WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``width`` words.

    Words are separated by ASCII blanks, with A-Z in lower case.  A shorter text
    is one shingle; one without words has none.
    """
    if len(hashes) > MOST_WORDS:
        hashes.clear()
    words = text.encode("utf-8", "replace").lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
    for i in range(width):
        total = (total ^ values[i:len(values) - width + 1 + i]) * _STEP
        total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(0xBF58476D1CE4E5B9))


def size_band(size: int, threshold: float) -> int:
    """Linked sets lie in the same band or in neighbouring ones."""
    return int(math.log(size) / -math.log(threshold) + 1e-9)


def bitmap(found: np.ndarray, band: int, threshold: float) -> bytes:
    """A bit for each hash, in a bitmap about as wide as the band's largest sets."""
    largest = threshold ** -(band + 1)
    bits = min(MOST_BITS, 1 << max(6, math.ceil(math.log2(largest))))
    marks = np.zeros(bits, bool)
    marks[(found & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


def needed_probes(size: int, threshold: float) -> int:
    """How many of its smallest hashes a set needs to share one with every set linked to it."""
    return size - math.ceil(threshold * size - 1e-9) + 1


def _sketches(width: int, threshold: float, every_link: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in small(batches):
        sizes, digests, probes, bands, own, above = [], [], [], [], [], []
        for text in texts_of(batch):
            found = shingles(text, width, hashes)
            band = size_band(len(found), threshold) if len(found) else 0
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            probes.append(found[:needed_probes(len(found), threshold) if every_link else PROBES].astype(np.int64))
            bands.append(band)
            own.append(bitmap(found, band, threshold))
            above.append(bitmap(found, band + 1, threshold))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(probes, pa.list_(pa.int64())), pa.array(bands, pa.int32()),
             pa.array(own, pa.binary()), pa.array(above, pa.binary())],
            names=["doc_id", "text_hash", "n_shingles", "digest", "probes", "band", "own_bits", "above_bits"])


def _as_links(ids: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    at = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], names=["a", "b"])


def _possible_links(threshold: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connecting pairs of each unit whose bitmaps allow enough overlap."""
    for unit in runs(batches, "unit"):
        ids, sizes = unit["row"].to_numpy(), unit["n_shingles"].to_numpy()
        bits = np.frombuffer(b"".join(unit["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)

        def allowed(i, others):
            together = sizes[i] + sizes[others]
            differing = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
            # The sets differ in at least as many shingles as their bitmaps in bits.
            return (together - differing) * (1 + threshold) >= 2 * threshold * together - 1e-6

        if pairs := spanning_links(len(ids), allowed):
            yield _as_links(ids, pairs)


def _exact_links(width: int, threshold: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connecting pairs of each unit whose similarity reaches the threshold."""
    hashes = _WordHashes()
    percent = round(100 * threshold)
    for unit in runs(batches, "unit"):
        ids = unit["row"].to_numpy()
        sets = [shingles(text, width, hashes) for batch in small(unit.to_batches(), 100) for text in texts_of(batch)]
        sizes = np.array([len(found) for found in sets])

        def linked(i, others):
            result = np.zeros(len(others), bool)
            close = np.minimum(sizes[others], sizes[i]) * 100 >= percent * np.maximum(sizes[others], sizes[i])
            for k in np.flatnonzero(close):
                other = sets[others[k]]
                at = np.searchsorted(sets[i], other)
                at[at == sizes[i]] = 0
                shared = np.count_nonzero(sets[i][at] == other)
                result[k] = 100 * shared >= percent * (sizes[i] + len(other) - shared)
            return result

        if pairs := spanning_links(len(ids), linked):
            yield _as_links(ids, pairs)


def similar_documents(docs: DataFrame, threshold: float = 0.8, width: int = 5,
                      tile_rows: int = 2000, every_link: bool = False) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own without any.  ``docs`` needs ``doc_id`` (long) and ``text``;
    other columns are ignored.  Documents without words, and null texts, link
    with nothing; a null id gets a null component.  Documents with equal sets
    are compared once for all.  Rows that share an id are documents of their own.

    A link is missed with a chance of about one in ten million.  With
    ``every_link`` none is, for several times the work on long documents.
    """
    return _grouped_rows(docs, threshold, width, tile_rows, every_link).select("doc_id", "n_shingles", "component_id")


def keep_one_of_similar(docs: DataFrame, threshold: float = 0.8, width: int = 5,
                        tile_rows: int = 2000) -> DataFrame:
    """One row of each group of similar documents, one with the group's smallest ``doc_id``.

    Exactly repeated ids and texts count as one row; rows with a null id stay.
    """
    rows = _stored(_grouped_rows(docs, threshold, width, tile_rows).filter("doc_id is not null"))
    chosen = (rows.filter("doc_id = component_id and component is not null")
              .groupBy("component").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("chosen")))
    fates = _stored(rows.join(chosen, "row", "left").groupBy(_TEXT_KEY)
                    .agg(F.max(F.coalesce("chosen", F.col("component").isNull())).alias("stays"),
                         F.count("*").alias("times"))
                    .filter("not stays or times > 1"))
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    kept = keyed.join(_text_keys(fates.filter("not stays")), _TEXT_KEY, "left_anti")
    repeated = fates.filter("stays").select(_TEXT_KEY)
    if not repeated.isEmpty():
        kept = (kept.join(repeated, _TEXT_KEY, "left_anti")
                .unionByName(kept.join(repeated, _TEXT_KEY, "left_semi").dropDuplicates(_TEXT_KEY)))
    return kept.select(*docs.columns)


def _grouped_rows(docs: DataFrame, threshold: float, width: int, tile_rows: int, every_link: bool = False) -> DataFrame:
    """Every row's number, id, text hash, ``component`` (a row number; null without words) and ``component_id``."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    long_links = "a long, b long"
    sketches = docs.mapInArrow(
        partial(_sketches, width, threshold, every_link),
        "doc_id long, text_hash long, n_shingles long, digest binary, probes array<long>, band int, "
        "own_bits binary, above_bits binary")
    # Stored with their numbers, which would not be the same when counted again.
    sketches = _stored(sketches.withColumn("row", F.monotonically_increasing_id()))
    known = sketches.filter("n_shingles > 0 and doc_id is not null")
    first = known.groupBy("digest").agg(F.min("row").alias("first"), F.min("doc_id").alias("least_id"))
    members = _stored(known.select("row", "digest").join(first, "digest").select("row", "first", "least_id"))
    # One row for each probe, in the document's own size band and the one above.
    unique = known.join(first.select("digest", F.col("first").alias("row")), ["digest", "row"], "left_semi")
    probes = (unique.select("row", "n_shingles", F.explode("probes").alias("probe"), "band", "own_bits", "above_bits")
              .select("row", "n_shingles", "probe", F.explode(F.array(
                  F.struct("band", F.col("own_bits").alias("bits")),
                  F.struct((F.col("band") + 1).alias("band"), F.col("above_bits").alias("bits")))).alias("at"))
              .select("row", "n_shingles", F.xxhash64("probe", "at.band").alias("meeting"), "at.bits"))
    possible = (_by_unit(in_tiles(probes, "meeting", F.xxhash64("row"), tile_rows))
                .select("unit", "row", "n_shingles", "bits")
                .mapInArrow(partial(_possible_links, threshold), long_links))
    clusters = _stored(components(possible).withColumnRenamed("node", "row")
                       .join(sketches.select("row", "n_shingles", *_TEXT_KEY), "row"))
    texts = docs.join(_text_keys(clusters), _TEXT_KEY).dropDuplicates(_TEXT_KEY)
    tiled = (in_tiles(clusters, "component", F.xxhash64("row"), tile_rows, "n_shingles", TILE_SHINGLES)
             .select(*_TEXT_KEY, "row", "unit"))
    exact = (_by_unit(texts.join(tiled, _TEXT_KEY).select("unit", "row", "text"))
             .mapInArrow(partial(_exact_links, width, threshold), long_links))
    found = components(exact).withColumnRenamed("node", "first")
    named = found.join(members.filter("row = first").select("first", "least_id"), "first")
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = (members.join(found.join(names, "component"), "first", "left")
              .select("row", F.coalesce("component", "first").alias("component"),
                      F.coalesce("component_id", "least_id").alias("component_id")))
    return (sketches.select("row", *_TEXT_KEY, "n_shingles").join(groups, "row", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))


def _text_keys(rows: DataFrame) -> DataFrame:
    """The keys of stored rows; few are sent to all tasks, so that other texts need not be shuffled."""
    keys = rows.select(_TEXT_KEY)
    return F.broadcast(keys) if keys.count() <= MOST_LARGE_KEYS else keys


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder."""
    return rows.checkpoint()


def _by_unit(rows: DataFrame) -> DataFrame:
    return rows.repartition("unit").sortWithinPartitions("unit")
