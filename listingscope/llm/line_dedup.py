"""Dropping lines that many documents share, such as menus, notices and boilerplate.

Every line becomes a hash, and the hashes are range-partitioned and sorted
with their document and position behind them.  A task then streams over runs
of equal hashes and tells from each run whether the line is common.  What
comes back is a compressed bitmap for each affected document, not text.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .batches import small

BLANKS = " \t\n\x0b\f\r"
_RUN = ["line", "line_more"]
_DOCUMENT = ["document", "document_more"]
_SORTED = [*_RUN, *_DOCUMENT, "position"]


def _hashes(names: list[str], *columns: Column) -> list[Column]:
    """Two hashes that together tell contents apart at any corpus size."""
    return [F.xxhash64(*columns).alias(names[0]), F.xxhash64(F.lit(1), *columns).alias(names[1])]


def _common_lines(min_docs: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of common lines, from rows sorted by line, document and position.

    A run at either end of the task's rows may go on in a neighbouring task.
    Such a run is ``open``: all of it while it has too few documents here, and
    its first row in any case.
    """
    task = TaskContext.get().partitionId()
    held = [np.empty(0, np.int64)] * len(_SORTED)
    counted, at_start = 0, True

    def rows(data, mask, first, docs, is_open):
        n = int(mask.sum())
        columns = [pa.array(column[mask]) for column in data]
        columns += [pa.array(first[mask]), pa.array(np.broadcast_to(docs, mask.shape)[mask]),
                    pa.array(np.full(n, is_open)), pa.array(np.full(n, task, np.int32))]
        return pa.RecordBatch.from_arrays(columns, names=[*_SORTED, "first", "docs", "open", "task"])

    def runs(data):
        new_run = np.r_[True, (np.diff(data[0]) != 0) | (np.diff(data[1]) != 0)]
        new_doc = new_run | np.r_[True, (np.diff(data[2]) != 0) | (np.diff(data[3]) != 0)]
        docs = np.add.reduceat(new_doc.astype(np.int64), np.flatnonzero(new_run))
        docs[0] += counted
        return new_run, np.cumsum(new_run) - 1, docs

    for batch in batches:
        if not batch.num_rows:
            continue
        data = [np.r_[h, batch.column(name).to_numpy()] for h, name in zip(held, _SORTED)]
        first, run, docs = runs(data)
        last = run == run[-1]
        common, of_row = docs[run] >= min_docs, docs[run]
        edge = (run == 0) & at_start & ~last
        yield rows(data, common & ~(first & (edge | last)), first, of_row, False)
        yield rows(data, edge & (first | ~common), first, of_row, True)
        stays = last & (first | ~common)
        held = [column[stays] for column in data]
        at_start = at_start and run[-1] == 0
        counted = int(docs[-1]) - 1 if docs[-1] >= min_docs else 0
    if len(held[0]):
        first, run, docs = runs(held)
        yield rows(held, np.ones(len(run), bool), first, docs[run], True)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for positions in batch.column("positions").to_pylist():
            keep = np.ones((max(positions) // 8 + 1) * 8, bool)
            keep[positions] = False
            bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(name) for name in _DOCUMENT] + [pa.array(bitmaps, pa.binary())],
            names=[*_DOCUMENT, "keep_bitmap"])


def common_line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                        keep_first: bool = False) -> DataFrame:
    """Keep bitmaps of the documents that hold a line found in ``min_docs`` documents or more.

    Lines are compared without blanks at their ends and without regard to
    ASCII case; those with fewer than ``min_chars`` characters left stay.  With
    ``keep_first`` each common line survives at its first place, in order of
    the document hashes.  A bitmap has a set bit for each line that stays; it ends
    soon after the last dropped line, and is packed and zlib-compressed.  Documents are known
    by two hashes of id and text (``document``, ``document_more``), so exact
    repeats of a row count as one document and get the same bitmap.
    """
    work_dir(docs.sparkSession)
    lines = (docs.select(*_hashes(_DOCUMENT, F.col("doc_id"), F.col("text")),
                         F.posexplode(F.split("text", "\n", -1)).alias("position", "content"))
             .withColumn("content", F.translate(F.btrim("content", F.lit(BLANKS)),
                                                string.ascii_uppercase, string.ascii_lowercase))
             .filter(F.length("content") >= min_chars)
             .select(*_hashes(_RUN, F.col("content")), *_DOCUMENT, F.col("position").cast("long")))
    fields = ", ".join(f"{name} long" for name in _SORTED)
    found = (lines.repartitionByRange(*_SORTED[:-1]).sortWithinPartitions(*_SORTED)
             .mapInArrow(lambda batches: _common_lines(min_docs, batches),
                         f"{fields}, first boolean, docs long, open boolean, task int")
             .checkpoint())
    # Runs cut by a border between tasks: a few rows for each task.
    opened = found.filter("open")
    common = (opened.groupBy(*_RUN, "task").agg(F.max("docs").alias("docs"))
              .groupBy(*_RUN).agg(F.sum("docs").alias("docs"), F.min("task").alias("first_task"))
              .filter(F.col("docs") >= min_docs))
    closed = found.filter("not open")
    opened = opened.drop("docs").join(common, _RUN)
    if keep_first:
        closed = closed.filter("not first")
        opened = opened.filter("not (first and task = first_task)")
    return (closed.select(*_DOCUMENT, "position").union(opened.select(*_DOCUMENT, "position"))
            .groupBy(*_DOCUMENT).agg(F.collect_list("position").alias("positions"))
            .mapInArrow(_compressed, "document long, document_more long, keep_bitmap binary"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                      keep_first: bool = False) -> DataFrame:
    """The documents without their common lines, with ``n_lines`` and ``n_dropped``.

    All columns stay, but for earlier ones of these two names.  A null or
    empty text is one empty line; a null text stays null.
    """
    bitmaps = common_line_bitmaps(docs, min_docs, min_chars, keep_first)
    bitmaps = bitmaps.select(*(F.col(name).alias(f"_kept_{name}") for name in bitmaps.columns))
    kept = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    keys = _hashes(_DOCUMENT, docs["doc_id"], docs["text"])
    joined = docs.join(bitmaps, (keys[0] == bitmaps[bitmaps.columns[0]])
                       & (keys[1] == bitmaps[bitmaps.columns[1]]), "left")
    schema = docs.select(*kept).schema.add("n_lines", "long").add("n_dropped", "long")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts, lines, dropped = [], [], []
            for text, bitmap in zip(batch.column("text").to_pylist(),
                                    batch.column("_kept_keep_bitmap").to_pylist()):
                lines.append((text or "").count("\n") + 1)
                dropped.append(0)
                if bitmap:
                    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
                    parts = text.split("\n")
                    stay = [part for part, bit in zip(parts, keep) if bit] + parts[len(keep):]
                    dropped[-1] = len(parts) - len(stay)
                    text = "\n".join(stay)
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                names=[*kept, "n_lines", "n_dropped"])

    return joined.select(*(docs[name] for name in kept), "_kept_keep_bitmap").mapInArrow(apply, schema)
