"""Drawing the documents that look most like a target collection.

Words, and pairs of words if wanted, are hashed into buckets by CRC-32.  The
ratio of a bucket's share in the target to its share in the documents is its
gain, and a document's weight is its mean gain.  Random noise added to the
weights turns the highest scores into a sample drawn by importance.

The most frequent words come with their CRC states, and the most frequent
pairs with their buckets, so only rare ones are hashed where they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import with_positions
from ..session import work_dir
from .batches import small, texts_of
from .decontamination import words_of
from .vocabulary import count_words, most_frequent

#: Frequent words and frequent pairs that every task gets.
HEAD = 20_000


class FeatureBuckets:
    """Buckets of a text's words and, with ``longest`` 2, of its pairs of neighbouring words."""

    def __init__(self, words: list[str], pairs: list[str], longest: int, buckets: int):
        self.states = {word.encode(): crc32(word.encode()) for word in words}
        self.pairs = {pair.encode(): crc32(pair.encode()) % buckets for pair in pairs}
        self.longest, self.buckets = longest, buckets

    def __call__(self, words: list[bytes]) -> np.ndarray:
        known = self.states.get
        states = [known(word) or crc32(word) for word in words]
        found = np.array(states, np.int64) % self.buckets
        if self.longest == 1:
            return found
        known, size = self.pairs.get, self.buckets
        pairs = [crc32(b" " + second, state) % size if (bucket := known(first + b" " + second)) is None else bucket
                 for first, second, state in zip(words, words[1:], states)]
        return np.concatenate([found, np.array(pairs, np.int64)])


def _pairs_of(text: str) -> list[bytes]:
    words = words_of(text)
    return [first + b" " + second for first, second in zip(words, words[1:])]


def feature_buckets(docs: DataFrame, longest: int, buckets: int, head: int = HEAD) -> FeatureBuckets:
    """The hashing of features, with the most frequent ones of ``docs`` looked up."""
    if longest not in (1, 2):
        raise ValueError(f"features have one or two words: {longest}")
    words = most_frequent(count_words(docs, words_of, []), head)
    return FeatureBuckets(words, most_frequent(count_words(docs, _pairs_of, []), head) if longest == 2 else [], longest, buckets)


def _bucket_totals(docs: DataFrame, features) -> np.ndarray:
    """How many features all texts have in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = features.value
        total = np.zeros(hashed.buckets, np.int64)
        for batch in small(batches):
            for text in texts_of(batch):
                total += np.bincount(hashed(words_of(text)), minlength=hashed.buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    result = np.zeros(features.value.buckets, np.int64)
    for row in sums.collect():
        result[row.bucket] = row.n
    return result


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> list[int]:
    """A thousand times the logarithm of how much larger each bucket's share is in the target."""
    size, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return [math.floor(1000 * math.log((t + 1.0) * (all_documents + size) / ((s + 1.0) * (all_target + size))))
            for s, t in zip(documents.tolist(), target.tolist())]


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, head: int = HEAD) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``rank`` numbers the drawn ones from 1 on: ``percent`` of the documents
    with at least ``min_words`` words, those with the highest scores, ties to
    the smaller ``doc_id``.  It is null for the others.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored.  Null texts have no words and weight 0.  Rows that
    share an id are documents of their own with the same noise; a null id is
    written as nothing and comes first among ties.
    """
    spark = docs.sparkSession
    work_dir(spark)
    features = spark.sparkContext.broadcast(feature_buckets(docs, longest, buckets, head))
    gains = spark.sparkContext.broadcast(np.array(
        bucket_gains(_bucket_totals(docs, features), _bucket_totals(target, features)), np.int64))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            counts, sizes, weights = [], [], []
            for text in texts_of(batch):
                words = words_of(text)
                found = features.value(words)
                counts.append(len(words))
                sizes.append(len(found))
                weights.append(int(gains.value[found].sum()) // len(found) if len(found) else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (counts, sizes, weights))],
                names=["doc_id", "n_words", "n_features", "weight"])

    draw = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(draw, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))
    weighed = (docs.select("doc_id", "text")
               .mapInArrow(weigh, docs.select("doc_id").schema.add("n_words", "long").add("n_features", "long").add("weight", "long"))
               .withColumn("score", F.col("weight") + noise)
               .withColumn("short", F.col("n_words") < min_words).checkpoint())
    drawn = weighed.filter("not short").count() * percent // 100
    placed = with_positions(weighed.withColumn("last", -F.col("score")), ["short", "last", "doc_id"])
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank"))
