"""Packing token sequences of documents into training windows with little padding.

Documents are cut into full windows and smaller pieces.  The pieces are
spread over windows by multiway differencing: every piece starts as a
partial partition of its own, and the two partitions with the largest
imbalance are merged so that the fullest windows of one meet the emptiest of
the other.  The windows end up near-equal; when one exceeds the capacity, the
pieces are spread anew over one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .batches import small, texts_of
from .encoders import read_tokenizer, shared_encoder

PIECES_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                 "sequence_id long, offset long")
SEQUENCES_PER_TASK = 1 << 33


def near_equal_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Item numbers by window, their sums near-equal, by multiway differencing."""
    if not sizes:
        return []
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, item, sums))
    heapq.heapify(heap)
    merges = []
    for merged in range(len(sizes), 2 * len(sizes) - 1):
        _, left, sums = heapq.heappop(heap)
        _, right, other = heapq.heappop(heap)
        sums = sums + other[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]  # only differences between windows matter
        merges.append((merged, left, right, order))
        heapq.heappush(heap, (-int(sums[0]), merged, sums))
    # Undo the merges, last first, to learn which window each item's place became.
    window_at = {heap[0][1]: np.arange(windows)}
    for merged, left, right, order in reversed(merges):
        places = np.empty(windows, np.int64)
        places[order] = window_at.pop(merged)
        window_at[left], window_at[right] = places, places[::-1]
    members = [[] for _ in range(windows)]
    for item in range(len(sizes)):
        members[window_at[item][0]].append(item)
    return members


def fitting_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows of which none exceeds the capacity."""
    windows = -(-sum(sizes) // capacity)
    while True:
        found = near_equal_windows(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in found):
            return [window for window in found if window]
        windows += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048,
                   piece: int = 512, group_windows: int = 128) -> DataFrame:
    """One row per piece: its document, place there, ids, and place in a window.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document's tokens are the ids of its whole text and then ``end_id``; a
    null or empty text gives ``end_id`` alone.  ``ids`` holds little-endian
    unsigned 32-bit numbers.  Repeated rows are packed as often as they occur.

    Each task packs what it reads, ``group_windows`` windows at a time, so
    nothing is shuffled and a task holds one such group.  Pieces of at most
    ``piece`` tokens let windows come out nearly full.
    """
    name, content = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(name, content)
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        full, loose, waiting = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence, full, loose, waiting
            rows = []
            windows = [[i] for i in range(len(full))]
            parts = full + loose
            windows += [[len(full) + i for i in window]
                        for window in fitting_windows([p[2] for p in loose], capacity)]
            for window in windows:
                offset = 0
                for i in window:
                    rows.append((*parts[i], sequence, offset))
                    offset += parts[i][2]
                sequence += 1
            full, loose, waiting = [], [], 0
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = [field.split()[0] for field in PIECES_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

        for batch in small(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                ids = encoder.ids(text) + end
                tokens, start = len(ids) // 4, 0
                while start < tokens:
                    whole = tokens - start >= capacity
                    length = capacity if whole else min(piece, tokens - start)
                    part = (doc_id, start, length, ids[4 * start:4 * (start + length)], tokens)
                    (full if whole else loose).append(part)
                    waiting += 0 if whole else length
                    start += length
                if waiting >= (group_windows - 1) * capacity or len(full) >= 4 * group_windows:
                    yield packed()
        if full or loose:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES_SCHEMA)
