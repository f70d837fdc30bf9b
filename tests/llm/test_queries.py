"""Every column of the corpus queries against plain models, over the odd copy of the tables."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import pytest

from listingscope.llm import queries
from listingscope.llm.encoders import Encoder, read_tokenizer
from tests.llm import models


@pytest.fixture(scope="module")
def tables(spark, odd):
    return {name: [r.asDict() for r in spark.read.parquet(f"{odd}/{name}.parquet").collect()]
            for name in ("documents", "benchmark", "pages")}


def rows(df, *columns: str) -> list[str]:
    return sorted(map(repr, map(tuple, df.select(*columns).collect())))


def expected(found) -> list[str]:
    return sorted(map(repr, found))


def test_token_counts(spark, odd, tables):
    encoder = Encoder(*read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    counts = [(d["doc_id"], len((d["text"] or "").encode()), len(encoder.ids(d["text"] or "")) // 4) for d in tables["documents"]]
    assert rows(queries.token_counts(spark, odd), "doc_id", "n_bytes", "n_tokens", "over_limit") == expected(
        (*count, count[2] > 4096) for count in counts)


def test_personal_data(spark, odd, tables):
    found = []
    for d in tables["documents"]:
        spans = models.base_spans(d["text"])
        counts = [sum(span.startswith(kind) for span in spans.split(",")) for kind in ("email", "ip", "card", "phone")]
        found.append((d["doc_id"], *counts, models.sha(spans)))
    assert any(row[1] != row[2] for row in found)
    assert rows(queries.personal_data(spark, odd), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected(found)


def test_common_lines(spark, odd, tables):
    kept = models.kept_lines({d["doc_id"]: d["text"] for d in tables["documents"]}, 10)
    assert rows(queries.common_lines(spark, odd), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected(
        (doc, lines, dropped, models.sha(text)) for doc, (lines, dropped, text) in kept.items())


def test_packed_sequences(spark, odd, tables):
    encoder = Encoder(*read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    ids = {d["doc_id"]: encoder.ids(d["text"] or "") + b"\x01\0\0\0" for d in tables["documents"]}
    ends, sequences = defaultdict(int), defaultdict(int)
    pieces = queries.packed_sequences(spark, odd).collect()
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id]) // 4
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start:4 * ends[r.doc_id]])
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
    assert {doc: 4 * end for doc, end in ends.items()} == {doc: len(own) for doc, own in ids.items()}
    assert max(sequences.values()) <= 2048 and sum(sequences.values()) > 0.95 * 2048 * len(sequences)


def test_balanced_shards(spark, odd, tables):
    placed = queries.balanced_shards(spark, odd)
    assert rows(placed, "doc_id", "size", "text_crc32", "law", "grown_shard") == expected(
        (d["doc_id"], len(text) + 8, zlib.crc32(text), "bytes", None)
        for d in tables["documents"] for text in [(d["text"] or "").encode()])
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert sorted(slots) == list(range(24)) and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_judged_urls(spark, odd, tables):
    rules = [(host, path, verdict) for host, path, verdict in queries.URL_RULES]
    assert rows(queries.judged_urls(spark, odd), "page_id", "host", "path", "rule", "verdict") == expected(
        (p["page_id"], *models.judge(p["url"], rules)) for p in tables["pages"])


def test_benchmark_hits(spark, odd, tables):
    items = {b["item_id"]: b["text"] for b in tables["benchmark"]}
    assert len(items) == len({(b["item_id"], b["text"]) for b in tables["benchmark"]})
    documents = tables["documents"][:300]
    found = [(d["doc_id"], *models.benchmark_hits(d["text"], items)) for d in documents]
    wanted = {repr((doc, words, hit, len(own), models.sha(",".join(own)), hit > 0)) for doc, words, hit, own in found}
    assert wanted <= set(rows(queries.benchmark_hits(spark, odd), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"))


def test_near_duplicates(spark, odd, tables):
    groups = models.similar({d["doc_id"]: d["text"] for d in tables["documents"]})
    assert rows(queries.near_duplicates(spark, odd), "doc_id", "n_shingles", "component_id") == expected(
        (doc, *found) for doc, found in groups.items())


def test_source_divergences(spark, odd, tables):
    texts = [(d["text"], d["lang"], d["source"]) for d in tables["documents"]]
    assert set(map(tuple, queries.source_divergences(spark, odd).collect())) == models.divergences(texts, 3, 200)


def test_benchmark_like_documents(spark, odd, tables):
    scores = models.drawn({d["doc_id"]: d["text"] for d in tables["documents"]}, [b["text"] for b in tables["benchmark"]],
                          10, 20, 1, 10_000, 2024)
    assert rows(queries.benchmark_like_documents(spark, odd), "doc_id", "n_features", "weight", "score", "rank") == expected(
        (doc, *found) for doc, found in scores.items())
