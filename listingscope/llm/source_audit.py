"""How the words of each source differ from those of other sources in the same language.

Every source has a smoothed share for each term of its language.  The
divergence between two sources sums a price over all terms, and the price of a
term depends only on how often either source has it: its two count levels.  So
terms are laid out in blocks as a matrix with one indicator column for each
(source, level), and the product of its transpose with itself tells how many
terms stand at each pair of levels.  These joint tables are then priced.  All
arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .vocabulary import count_words

SHARES = 1_000_000_000
#: Terms of a matrix, and indicator columns multiplied at a time.
MOST_TERMS = 4096
MOST_COLUMNS = 1024

# Letters are A-Z (which become a-z), a-z and everything beyond ASCII.
_LETTER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: str) -> list[bytes]:
    """The text's runs of letters in UTF-8."""
    return text.encode("utf-8", "replace").translate(_LETTER_BYTES).split()


def _divergences(counts: np.ndarray, sizes: list[int], total: np.ndarray) -> None:
    """Add the divergences over a block of terms to ``total``.

    ``counts`` has a row for each term and a column for each source, ``sizes``
    what each source's counts are divided by.
    """
    columns = []
    for source, size in enumerate(sizes):
        levels, level = np.unique(counts[:, source], return_inverse=True)
        columns.append((source, levels, level))
    width = sum(len(levels) for _, levels, _ in columns)
    if width > MOST_COLUMNS and len(counts) > 32:
        half = len(counts) // 2  # fewer terms have fewer levels
        _divergences(counts[:half], sizes, total)
        _divergences(counts[half:], sizes, total)
        return
    owner = np.concatenate([np.full(len(levels), source) for source, levels, _ in columns])
    share = np.concatenate([[1 + SHARES * (int(n) + 1) // sizes[source] for n in levels] for source, levels, _ in columns])
    ones = np.zeros((len(counts), width), np.float32)
    start = 0
    for _, levels, level in columns:
        ones[np.arange(len(counts)), start + level] = 1
        start += len(levels)
    for a in range(0, width, MOST_COLUMNS):
        for b in range(0, width, MOST_COLUMNS):
            left, right = slice(a, a + MOST_COLUMNS), slice(b, b + MOST_COLUMNS)
            joint = (ones[:, left].T @ ones[:, right]).astype(np.int64)  # exact: far below 2 ** 24
            p, q = share[left, None], share[None, right]
            priced = joint * ((p - q) ** 2 // q)
            rows, row_starts = np.unique(owner[left], return_index=True)
            cols, col_starts = np.unique(owner[right], return_index=True)
            total[np.ix_(rows, cols)] += np.add.reduceat(np.add.reduceat(priced, row_starts, 0), col_starts, 1)


def _compare(groups: dict[str, list[tuple[str, int]]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergences between all sources of a language over the task's terms, sorted by language and frequency."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        ends = batch.column("sources").offsets.to_numpy()
        entries = batch.column("sources").flatten()
        sources, times = entries.field("source").to_pylist(), entries.field("times").to_numpy()
        ends = ends - ends[0]
        cuts = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
        for start, stop in zip(cuts, cuts[1:]):
            if start == stop:
                continue
            lang = langs[start]
            numbers = {source: i for i, (source, _) in enumerate(groups[lang])}
            sizes = [size for _, size in groups[lang]]
            if lang not in totals:
                totals[lang] = np.zeros((len(sizes), len(sizes)), np.int64)
            rows = max(1, min(MOST_TERMS, (1 << 22) // len(sizes)))
            for first in range(start, stop, rows):
                last = min(first + rows, stop)
                inside = slice(ends[first], ends[last])
                counts = np.zeros((last - first, len(sizes)), np.int64)
                row = np.repeat(np.arange(last - first), np.diff(ends[first:last + 1]))
                counts[row, [numbers[source] for source in sources[inside]]] = times[inside]
                _divergences(counts, sizes, totals[lang])
    for lang, total in totals.items():
        names = [source for source, _ in groups[lang]]
        for i, source in enumerate(names):
            others = np.flatnonzero(np.arange(len(names)) != i)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(others), pa.string()), pa.array([source] * len(others), pa.string()),
                 pa.array([names[j] for j in others], pa.string()), pa.array(total[i, others])],
                names=["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    Part ``pair`` compares a source with each other source of its language:
    ``value`` sums ``(p - q) ** 2 // q`` over the language's terms, where ``p``
    and ``q`` are the two sources' smoothed shares in billionths.  Part
    ``term`` lists the ``top_terms`` terms that the source uses more than its
    language does, valued likewise.  Terms in fewer than ``min_docs`` documents
    of a language do not count.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls in them count as
    empty and other columns are ignored.  Repeated rows are documents of their
    own.  Sources without terms are compared too; a language without terms has
    pairs of value 0.
    """
    work_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    # Dealt by language and term, which serves both groupings.
    terms = (count_words(docs, terms_of, ["lang", "source"]).repartition("lang", "word")
             .groupBy("lang", "word", "source").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
             .groupBy("lang", "word").agg(F.sum("docs").alias("docs"), F.sum("times").alias("all_times"),
                                          F.collect_list(F.struct("source", "times")).alias("sources"))
             .filter(F.col("docs") >= min_docs).drop("docs")
             .sortWithinPartitions("lang", "all_times").checkpoint())
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("all_times").alias("lang_times"))
    used = terms.select("lang", "word", "all_times", F.inline("sources"))
    groups = (docs.select("lang", "source").distinct().join(langs, "lang", "left")
              .join(used.groupBy("lang", "source").agg(F.sum("times").alias("n_times")), ["lang", "source"], "left")
              .na.fill(0, ["n_terms", "lang_times", "n_times"]).checkpoint())
    # One row for each source.  The result has one for each pair of them, so this list stays small beside it.
    sizes: dict[str, list[tuple[str, int]]] = {}
    for row in groups.select("lang", "source", F.col("n_times") + F.col("n_terms")).filter("n_terms > 0").collect():
        sizes.setdefault(row[0], []).append((row[1], row[2]))
    shared = docs.sparkSession.sparkContext.broadcast(sizes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare(shared.value, batches)

    compared = (terms.select("lang", "sources")
                .mapInArrow(compare, "lang string, source string, item string, value long")
                .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .filter("source != item").join(compared, ["lang", "source", "item"], "left").na.fill(0, ["value"])
             .withColumn("rank", F.row_number().over(
                 Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))))

    def share(times: str, size: str) -> F.Column:
        return F.expr(f"1 + cast({SHARES} as decimal(10, 0)) * ({times} + 1) div ({size} + n_terms)")

    priced = (used.join(groups, ["lang", "source"])
              .select("lang", "source", F.col("word").alias("item"), share("times", "n_times").alias("p"),
                      share("all_times", "lang_times").alias("q"))
              .filter("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q")).drop("p", "q")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
              .filter(F.col("rank") <= top_terms))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(columns)
            .union(priced.withColumn("part", F.lit("term")).select(columns)))
