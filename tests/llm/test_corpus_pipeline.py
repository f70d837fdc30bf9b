"""The stages of the corpus pipeline on small invented corpora."""

from __future__ import annotations

import random

import corpus_pipeline
from listingscope.llm.shingle_join import similar_documents

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def made_up_page(seed: int, lines: int = 6) -> str:
    """Lines of invented words, made up for the tests."""
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(9)) for _ in range(lines))


def table(spark, texts: dict[int, str | None], lang: str | None = "en"):
    return spark.createDataFrame([(i, text, lang, len(text or "")) for i, text in texts.items()], SCHEMA)


def test_a_group_of_many_copies_keeps_its_content_once(spark):
    copied, notice = made_up_page(1), "All rights reserved"
    texts = {i: copied for i in range(12)} | {i: f"{made_up_page(i)}\n{notice}" for i in range(20, 35)}
    lines = corpus_pipeline.without_common_lines(spark, table(spark, texts), "")
    kept = {r.doc_id: r for r in corpus_pipeline.without_near_duplicates(spark, lines, "").collect()}
    assert [r.text for i, r in kept.items() if i < 12] == [copied]
    assert set(kept) >= set(range(20, 35))
    assert sum(notice in r.text for r in kept.values()) == 1
    assert all(r.n_chars == len(r.text) and r.text.strip() for r in kept.values())


def test_documents_without_language_labels_stay(spark):
    texts = {1: made_up_page(1), 2: "12 !?", 3: None, 4: "é"}
    kept = corpus_pipeline.keep_known_languages(spark, table(spark, texts, lang=None), "")
    assert {r.doc_id: r.text for r in kept.collect()} == {1: texts[1], 4: "é"}


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    copied, alone, twice = made_up_page(1), made_up_page(2), made_up_page(3)
    rows = [(1, copied), (5, copied), (5, alone), (7, twice), (7, twice), (8, None), (None, alone)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(tuple(r) for r in similar_documents(docs).filter("doc_id < 8").select("doc_id", "component_id").collect())
    assert found == [(1, 1), (5, 1), (5, 5), (7, 7), (7, 7)]
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, copied), (5, alone), (7, twice), (8, None), (None, alone)], key=str)


def test_whole_pipeline(spark, tmp_path):
    passage = " ".join(made_up_page(99).split()[:20])
    texts = {i: made_up_page(i) for i in range(8)} | {20: made_up_page(1), 21: f"{made_up_page(21)}\n{passage}", 22: passage, 23: None}
    for name, docs in (("some", table(spark, texts)), ("none", table(spark, {1: None}).limit(0))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert {r.doc_id for r in packed} == {*range(8), 21}
    size = {r.doc_id: r.doc_tokens for r in packed}
    assert size[21] < 1.3 * max(size[i] for i in range(8))
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
