"""Counting the words of a corpus, added up inside each task before anything is shuffled."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .batches import small, texts_of

#: Distinct words that a task holds before it hands them on.
MOST_WORDS = 400_000


def _count(words_of: Callable[[str], list[bytes]], by: list[str],
           batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple, tuple[Counter, Counter]] = {}

    def handed_on() -> Iterator[pa.RecordBatch]:
        for group, (times, docs) in found.items():
            arrays = [pa.array([value] * len(times), pa.string()) for value in group]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(list(times), pa.binary()).cast(pa.string()), pa.array(list(times.values()), pa.int64()),
                 pa.array([docs[word] for word in times], pa.int64())], names=[*by, "word", "times", "docs"])
        found.clear()

    for batch in small(batches):
        groups = zip(*(batch.column(name).to_pylist() for name in by)) if by else [()] * batch.num_rows
        for group, text in zip(groups, texts_of(batch)):
            if not (words := words_of(text)):
                continue
            if group not in found:
                found[group] = Counter(), Counter()
            times, docs = found[group]
            times.update(words)
            docs.update(set(words))
        if sum(len(times) for times, _ in found.values()) > MOST_WORDS:
            yield from handed_on()
    yield from handed_on()


def count_words(docs: DataFrame, words_of: Callable[[str], list[bytes]], by: list[str]) -> DataFrame:
    """``by``, ``word``, ``times`` and ``docs`` (documents with the word) for parts of the corpus.

    ``docs`` has the string columns ``by`` and ``text``.  A word has a row from each task that met it; sum them.
    """
    kept = "".join(f"`{name}` string, " for name in by)
    return docs.select(*by, "text").mapInArrow(
        partial(_count, words_of, by), f"{kept}word string, times long, docs long")


def most_frequent(counts: DataFrame, most: int) -> list[str]:
    """The most frequent words, at most ``most``: all that reach the lowest power of two that so few reach."""
    work_dir(counts.sparkSession)
    totals = counts.groupBy("word").agg(F.sum("times").alias("times")).withColumn(
        "level", F.floor(F.log2("times") + 1e-9)).checkpoint()
    least, found = 0, 0
    for level, words in totals.groupBy("level").count().orderBy(F.desc("level")).collect():
        found += words
        if found > most:
            least = level + 1
            break
    return [row.word for row in totals.filter(F.col("level") >= least).select("word").collect()]
