"""Corpus jobs over a folder of Parquet tables, each returning a compact digest of its operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import read_table
from .decontamination import find_benchmark_passages
from .embedding_links import link_embeddings
from .importance import resample
from .language_id import identify_languages, train_language_model
from .line_dedup import drop_common_lines
from .packing import pack_documents
from .personal_data import KINDS, find_personal_data, spans_as_text
from .sharding import reshard, write_affected_shards
from .shingle_join import similar_documents
from .source_audit import audit_sources
from .token_counts import count_tokens
from .url_rules import RULES_SCHEMA, judge_urls

TOKEN_LIMIT = 4096
SHARDS = 24
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None,
                 cache_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the context length.

    Without ``cache_path`` the run starts a cache of its own; name a lasting
    folder to encode only what earlier runs have not seen.
    """
    counts = count_tokens(read_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model", tokenizers),
                          cache_path or run_dir(spark, "token-counts") + "/cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data and credentials in every document."""
    def count(kind: str) -> Column:
        number = KINDS.index(kind)
        return F.size(F.filter("certain", lambda span: span["kind"] == number)).cast("long").alias(f"n_{kind}")

    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(spans_as_text(F.col("certain")), 256).alias("base_sha256"),
                        spans_as_text(F.array_sort(F.concat("certain", "added"))).alias("spans"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    kept = drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens in training sequences of at most 2048."""
    pieces = pack_documents(read_table(spark, folder, "documents"),
                            _tokenizer("word_bpe_49k.json", tokenizers), end_id=1, capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents stored by source, moved to 24 shards of near-equal size with few bytes moved."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    by_source = F.pmod(F.xxhash64("source"), F.lit(SHARDS))
    placed = reshard(docs, by_source, dict.fromkeys(range(SHARDS), 1.0), row_bytes=8)
    path = run_dir(spark, "shards") + "/affected"
    affected = write_affected_shards(placed, path)
    if affected:  # the other shards keep their files
        placed = spark.read.parquet(path).unionByName(placed.filter(~F.col("shard").isin(affected)))
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked from a cosine of 0.9 on, and one kept for each component."""
    return link_embeddings(read_table(spark, folder, "embeddings"), cosine=0.9)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train_language_model(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL, allowed or blocked by host and path rules."""
    return judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, RULES_SCHEMA))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_benchmark_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                                    read_table(spark, folder, "benchmark"), size=10)
    items = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", F.col("n_words").cast("long"), F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share four fifths of their five-word shingles, by component."""
    return similar_documents(read_table(spark, folder, "documents"), threshold=0.8, width=5)


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How every source's words differ from other sources and from its language."""
    return audit_sources(read_table(spark, folder, "documents"), min_docs=3, top_terms=200)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10)
