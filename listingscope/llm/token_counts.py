"""Token counts of documents, remembered by content in a stored cache.

Counting is the same work for equal texts and an unchanged tokenizer, so
counts are kept in a Parquet table keyed by the digests of both.  A run
encodes only texts the cache lacks, each distinct text once, appends them,
and reads every document's count back by digest.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import exists
from .batches import small, texts_of, with_columns
from .encoders import read_tokenizer, shared_encoder

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty, with 0 bytes and 0 tokens.  Repeated rows and null
    ids each keep a row of their own.  ``cache_path`` is a folder on storage
    that all executors share; it is created when missing and only added to.
    """
    spark = docs.sparkSession
    name, content = read_tokenizer(tokenizer_path)
    version = hashlib.sha256(content).hexdigest()

    def cached() -> DataFrame:
        stored = (spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
                  if exists(spark, cache_path) else spark.createDataFrame([], CACHE_SCHEMA))
        # Two jobs may have added the same text at once.
        return (stored.filter(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    misses = (texts.join(cached(), "digest", "left_anti")
              .groupBy("digest").agg(F.first("text").alias("text")))

    def encode(batches):
        encoder = shared_encoder(name, content)
        for batch in small(batches):
            counts = [len(encoder.ids(text)) // 4 for text in texts_of(batch)]
            yield with_columns(batch, ["digest"], n_tokens=counts)

    (misses.mapInArrow(encode, "digest binary, n_tokens long")
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
     .write.mode("append").parquet(cache_path))
    return (texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
            .join(cached(), "digest", "left").select("doc_id", "n_bytes", "n_tokens"))
