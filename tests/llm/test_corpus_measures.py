"""Fingerprints, the audit of sources and importance sampling against plain models, on invented rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from listingscope.llm import importance, source_audit, spot_signatures, vocabulary
from tests.llm import models


def invented(words: int, seed: int, extra: str = "") -> str:
    """Text of made-up words with English function words in between."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "a"]) if rng.random() < 0.3 else
                    "".join(rng.choices("bdkmé", k=rng.randint(1, 3))) for _ in range(words)) + extra


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    texts = [None, "", " ?! ", "One", "one", "the", "the OF a the", "Salt, the\nSEA", "the salt. Of the sea",
             "the " * 30_000 + "salt sea", "x\x00the y_z w ^ the ^a b", "кошка the спит 日本", invented(20_000, 1)]
    return dict(enumerate(texts + [invented(40 + i, i % 25, " end") for i in range(60)]))


def test_signatures(spark, texts):
    rows = spark.createDataFrame(list(texts.items()), "signatures long, text string")
    found = spot_signatures.add_signatures(rows.withColumnRenamed("signatures", "doc_id").withColumn("unit", F.lit(1)))
    assert found.columns == ["doc_id", "text", "unit", "signatures"]
    found = {r.doc_id: r.signatures for r in found.collect()}
    plain = {k: models.signatures(t, spot_signatures.ANCHORS) for k, t in texts.items()}
    assert {k: len(s) for k, s in found.items()} == {k: len(s) for k, s in plain.items()}
    hashes = {}
    for k, own in found.items():
        assert own == sorted(set(own))
        assert hashes.setdefault(plain[k], own) == own
    assert len({tuple(own) for own in found.values()}) == len(set(plain.values()))


def test_likeness_is_the_jaccard_similarity(spark, texts):
    rows = spot_signatures.add_signatures(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    sets = {k: models.signatures(t, spot_signatures.ANCHORS) for k, t in texts.items()}
    pairs = rows.alias("a").join(rows.alias("b"), F.expr("abs(a.doc_id - b.doc_id) in (0, 1, 25)"))
    found = pairs.select("a.doc_id", "b.doc_id", spot_signatures.likeness(F.col("a.signatures"), F.col("b.signatures"))).collect()
    for a, b, likeness in map(tuple, found):
        share = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert likeness == pytest.approx(share if share >= 0.1 else 0), (a, b)
    assert sum(0 < r[2] < 1 for r in found) > 20
    assert spot_signatures.add_signatures(rows.drop("signatures").limit(0)).count() == 0


def test_source_audit(spark):
    rng = random.Random(4)
    rows = [(invented(rng.choice([3, 60, 300]), rng.randrange(40)), rng.choice(["en", "de", None]),
             rng.choice(["x", "x", "x", "é", "z", None, ""])) for _ in range(120)]
    rows += [rows[0], rows[0], (None, "en", "silent"), ("", "none", "x"), ("!", "none", "y"), (None, None, None), ("Ab aB", "one", "x")]
    docs = spark.createDataFrame([(*row, "w", 1) for row in rows], "text string, lang string, source string, word string, times int")
    found = source_audit.audit_sources(docs.repartition(3), min_docs=3, top_terms=9).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == models.divergences(rows, 3, 9)
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("columns", [8, 1024])
def test_joint_tables_are_exact_in_blocks_of_any_size(monkeypatch, columns):
    monkeypatch.setattr(source_audit, "MOST_COLUMNS", columns)
    counts = np.random.default_rng(3).integers(0, 60, (200, 4)) ** 2
    sizes, whole = [int(n) + 200 for n in counts.sum(axis=0)], np.zeros((4, 4), np.int64)
    source_audit._divergences(counts, sizes, whole)
    share = [[1 + 10 ** 9 * (int(n) + 1) // size for n in column] for column, size in zip(counts.T, sizes)]
    assert whole.tolist() == [[sum((p - q) ** 2 // q for p, q in zip(a, b)) for b in share] for a in share]


@pytest.mark.parametrize("longest, head", [(1, 5), (2, 5), (2, 10_000)])
def test_importance_sample(spark, texts, longest, head):
    target = [texts[20], "SALT sea", None, ""]
    docs = spark.createDataFrame([(k, t, 1, "s") for k, t in texts.items()], "doc_id long, text string, position int, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(docs.repartition(3), wanted, 30, 20, longest, 500, head=head).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == models.drawn(texts, target, 30, 20, longest, 500, 2024)
    assert sum(r.rank is not None for r in found) > 10


def test_importance_sample_of_odd_tables(spark, texts):
    docs = spark.createDataFrame([(None, texts[20]), (3, texts[20]), (3, texts[20]), (4, None)], "doc_id long, text string")
    found = importance.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3] and len(found) == 4
    assert importance.resample(docs.limit(0), docs).count() == 0


def test_most_frequent_words(spark):
    counts = spark.createDataFrame([("a", 5), ("a", 4), ("b", 8), ("c", 3), ("d", 1), ("é", 2)], "word string, times long")
    assert [sorted(vocabulary.most_frequent(counts, most)) for most in (1, 2, 4, 9)] == [
        [], ["a", "b"], ["a", "b", "c", "é"], ["a", "b", "c", "d", "é"]]
    assert vocabulary.most_frequent(counts.limit(0), 3) == []
