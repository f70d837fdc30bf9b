"""Preparing a document corpus for training, from raw documents to packed token sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
its predecessor kept and the folder of tables, and all but the last return
documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingscope.llm.decontamination import remove_benchmark_passages
from listingscope.llm.language_id import UNKNOWN, identify_languages, train_language_model
from listingscope.llm.line_dedup import BLANKS, drop_common_lines
from listingscope.llm.packing import pack_documents
from listingscope.llm.shingle_join import keep_one_of_similar
from listingscope.session import run_dir
from listingscope.sources.tables import read_table


#: Rows that go to Python at a time.  Spark's 10,000 whole texts would take hundreds of megabytes in every process.
BATCH_ROWS = "1000"


def _in_small_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches that suit whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the changed text, where there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a letter in their text; null texts and those without a letter go.

    Text in a language that no label names stays too, as it does without any labels.
    """
    _in_small_batches(spark)
    model = train_language_model(docs)
    known = F.col("score") > 0 if model.languages == [UNKNOWN] else F.col("lang_pred") != UNKNOWN
    return identify_languages(docs, model).filter(known).select(*docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that ten or more documents share stay at their first place only.

    So one of many copies keeps its content; documents left without any go.
    """
    _in_small_batches(spark)
    found = drop_common_lines(docs, min_docs=10, keep_first=True)
    emptied = (F.col("n_dropped") > 0) & (F.btrim("text", F.lit(BLANKS)) == "")
    return _with_length(found.filter(~emptied).select(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    _in_small_batches(spark)
    return keep_one_of_similar(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark; those that mostly consist of them go."""
    _in_small_batches(spark)
    return _with_length(remove_benchmark_passages(docs, read_table(spark, folder, "benchmark")))


def packed_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048, one row for each piece of a document."""
    _in_small_batches(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, end_id=1, capacity=2048)


STAGES = [
    ("languages", keep_known_languages),
    ("common lines", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    work = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
