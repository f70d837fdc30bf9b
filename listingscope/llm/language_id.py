"""Language identification learned from labelled documents.

A document is its character bigrams and trigrams, hashed and weighted by
TF-IDF.  Sparse multinomial logistic regression is trained on them by
follow-the-regularised-leader with elastic-net penalties, and its
probabilities are calibrated with a temperature on examples kept apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import small, texts_of, with_columns

BUCKETS = 1 << 15
UNKNOWN = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed bigram and trigram of the text's characters occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA77) + codes[2:]
    hashed = np.concatenate([pairs * np.uint32(0xC2B2AE3D), triples * np.uint32(0x27D4EB2F)])
    return np.bincount(hashed >> np.uint32(17), minlength=BUCKETS)


@dataclass
class LanguageModel:
    """Languages, bucket weights (inverse document frequency included), biases and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str) -> tuple[str, float]:
        """The language and its calibrated probability; ``und`` and 0 without a letter."""
        if not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        features = ngram_counts(text) * self.idf
        scores = features @ self.weights / max(np.sqrt(features @ features), 1e-12) + self.bias
        share = _softmax(scores / self.temperature)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 3,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights (bucket by class) and biases from examples of buckets, values and class.

    Each weight follows the leader of all past gradients under an L1 and an L2
    penalty, with a learning rate of its own; most weights stay exactly zero.
    """
    pulled = np.zeros((BUCKETS + 1, classes))
    squares = np.zeros((BUCKETS + 1, classes))

    def leader(at):
        z = pulled[at]
        rate = (beta + np.sqrt(squares[at])) / alpha + l2
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / rate

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            buckets, values, label = examples[i]
            at, x = np.r_[buckets, BUCKETS], np.r_[values, 1.0]
            w = leader(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            grown = squares[at] + gradient ** 2
            pulled[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * w
            squares[at] = grown
    weights = leader(np.arange(BUCKETS + 1))
    return weights[:-1], weights[-1]


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each bucket occurs, over all of them, and their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in small(batches):
            for text in texts_of(batch):
                found[:-1] += ngram_counts(text) > 0
                total += 1
        found[-1] = total
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(found)],
                                         names=["bucket", "documents"])

    rows = (docs.select("text").mapInArrow(count, "bucket long, documents long")
            .groupBy("bucket").agg(F.sum("documents").alias("documents")).toPandas())
    found = np.zeros(BUCKETS + 1, np.int64)
    found[rows["bucket"]] = rows["documents"]
    return found[:-1], int(found[-1])


def train_language_model(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """A model from ``text`` and ``lang`` of labelled documents (null labels are skipped).

    Document frequencies cover every labelled document.  The weights are fitted
    on a sample of about ``per_language`` documents of each language, drawn by
    a hash of their ids; every fifth of these serves to calibrate.
    """
    labelled = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([UNKNOWN], np.ones(BUCKETS), np.zeros((BUCKETS, 1)), np.zeros(1))
    languages = sorted(counts)
    frequencies, total = _document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + frequencies)) + 0.1
    rates = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))))
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
                             < rates[F.col("lang")] * 1_000_000)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            buckets, values = [], []
            for text in texts_of(batch):
                features = ngram_counts(text) * idf
                at = np.flatnonzero(features)
                buckets.append(at.astype(np.int32))
                values.append((features[at] / max(np.sqrt(features @ features), 1e-12)).astype(np.float32))
            yield with_columns(batch, ["doc_id", "lang"], buckets=pa.array(buckets, pa.list_(pa.int32())),
                               values=pa.array(values, pa.list_(pa.float32())))

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInArrow(featurise, f"doc_id {kind}, lang string, buckets array<int>, values array<float>").toPandas()
    rows = rows.sort_values("doc_id", ignore_index=True)
    examples = [(np.asarray(b, int), np.asarray(v, float), languages.index(lang))
                for b, v, lang in zip(rows["buckets"], rows["values"], rows["lang"])]
    apart = examples[::5] if len(examples) >= 50 else examples
    weights, bias = train_ftrl([x for i, x in enumerate(examples) if i % 5 or len(examples) < 50], len(languages))
    scores = np.array([v @ weights[b] + bias for b, v, _ in apart]).reshape(-1, len(languages))
    truth = np.array([label for *_, label in apart], int)

    def loss(temperature: float) -> float:
        return -np.log(_softmax(scores / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = min(np.geomspace(0.05, 20, 121), key=loss) if len(truth) else 1.0
    return LanguageModel(languages, idf, weights, bias, float(temperature))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` (0 to 1), from whole texts alone.

    Null texts and texts without a letter get ``und`` and 0.  All columns
    stay, but for earlier ones of these two names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [name for name in docs.columns if name not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [shared.value.predict(text) for text in texts_of(batch)]
            yield with_columns(batch, kept, lang_pred=pa.array([lang for lang, _ in found], pa.string()),
                               score=pa.array([score for _, score in found], pa.float64()))

    return docs.select(*kept).mapInArrow(
        predict, docs.select(*kept).schema.add("lang_pred", "string").add("score", "double"))
