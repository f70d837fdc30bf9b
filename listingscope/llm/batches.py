"""Helpers for jobs that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The column's texts; null counts as empty."""
    return [text or "" for text in batch.column(name).to_pylist()]


def small(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, so that little text is unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_columns(batch: pa.RecordBatch, keep: list[str], **new) -> pa.RecordBatch:
    """The kept columns followed by new ones."""
    arrays = [batch.column(name) for name in keep]
    arrays += [x if isinstance(x, pa.Array) else pa.array(x) for x in new.values()]
    return pa.RecordBatch.from_arrays(arrays, names=[*keep, *new])


def runs(batches: Iterable[pa.RecordBatch], key: str, least: int = 2) -> Iterator[pa.Table]:
    """Runs of at least ``least`` rows with equal ``key``, from batches sorted by it.

    Only the current batch and the run that reaches its end are held.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            if sum(b.num_rows for b in held) >= least:
                yield pa.Table.from_batches(held)
            held = []
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        if len(starts) > 1 and held:
            yield pa.Table.from_batches([*held, batch.slice(0, starts[1])])
            held, starts = [], starts[1:]
        lengths = np.diff(starts)
        for i in np.flatnonzero(lengths >= least):
            yield pa.Table.from_batches([batch.slice(starts[i], lengths[i])])
        held.append(batch.slice(starts[-1]))
    if sum(b.num_rows for b in held) >= least:
        yield pa.Table.from_batches(held)
