"""Finding and removing benchmark passages in training documents.

The benchmark's windows of consecutive words form a set of hashes that every
process gets; documents are scanned window by window against it, and hits are
verified word by word.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType

from ..session import work_dir
from .batches import small, with_columns

#: Columns that a scan adds.
FOUND = ("n_words", "hit_words", "items")

# Words are runs of digits, ASCII letters (A-Z become a-z) and everything beyond ASCII.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """The text's words in UTF-8."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = total * _STEP + words[i:len(words) - size + 1 + i]
    return total


class BenchmarkWindows:
    """Windows of ``size`` consecutive words of benchmark items, and who has them.

    An item with fewer words is one window as a whole; one without words has
    none.  Windows are kept as sorted hashes with their places in one long
    array of all items' words.
    """

    def __init__(self, items: list[tuple], size: int):
        self.numbers: dict[bytes, int] = {}
        self.items, texts = [], []
        for item_id, text in items:
            words = words_of(text or "")
            if words:
                self.items.append(item_id)
                texts.append(np.fromiter((self.numbers.setdefault(w, len(self.numbers) + 1) for w in words), np.uint32, len(words)))
        self.words = np.concatenate(texts) if texts else np.empty(0, np.uint32)
        self.starts = np.cumsum([0, *map(len, texts)])[:-1]
        found: dict[int, list] = defaultdict(list)
        for start, ids in zip(self.starts.tolist(), texts):
            width = min(size, len(ids))
            found[width].append((_window_hashes(ids, width), start))
        self.windows = {}
        for width, parts in found.items():
            hashes = np.concatenate([part for part, _ in parts])
            places = np.concatenate([np.arange(start, start + len(part), dtype=np.int64) for part, start in parts])
            order = np.argsort(hashes, kind="stable")
            self.windows[width] = hashes[order], places[order]

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurring window, and the items whose windows occur."""
        number = self.numbers.get
        ids = np.fromiter((number(w, 0) for w in words), np.uint32, len(words))
        hit, items = np.zeros(len(words) + 1, np.int64), set()
        known = np.r_[0, np.cumsum(ids > 0)]
        for width, (keys, places) in self.windows.items():
            starts = np.flatnonzero(known[width:] - known[:-width] == width)
            if not len(starts):
                continue
            hashes = _window_hashes(ids, width)[starts]
            first = np.searchsorted(keys, hashes)
            found = keys[np.minimum(first, len(keys) - 1)] == hashes
            starts, first, hashes = starts[found], first[found], hashes[found]
            last = np.searchsorted(keys, hashes, "right")
            for start, low, high in zip(starts.tolist(), first.tolist(), last.tolist()):
                at = places[low:high]
                same = (self.words[at[:, None] + np.arange(width)] == ids[start:start + width]).all(axis=1)
                if same.any():
                    hit[start] += 1
                    hit[start + width] -= 1
                    items.update(np.unique(np.searchsorted(self.starts, at[same], "right") - 1).tolist())
        return np.cumsum(hit)[:-1] > 0, {self.items[i] for i in items}


_built: dict[str, BenchmarkWindows] = {}


def _windows(key: str, items, size: int) -> BenchmarkWindows:
    """The process's windows for one benchmark, built by its first task."""
    if key not in _built:
        _built.clear()
        _built[key] = BenchmarkWindows(items.value, size)
    return _built[key]


def _scan(docs: DataFrame, benchmark: DataFrame, size: int, most_share: float | None = None) -> DataFrame:
    """``find_benchmark_passages`` for a benchmark that fits a task.

    With ``most_share`` the passages are cut out, and documents with a larger share of hit words left out.
    """
    items = [tuple(row) for row in benchmark.select("item_id", "text").filter("text is not null").distinct().collect()]
    shared, key = docs.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex
    kept = [name for name in docs.columns if name not in FOUND]
    kind = benchmark.schema["item_id"].dataType
    schema = docs.select(*kept).schema
    schema = schema.add("n_words", "long").add("hit_words", ArrayType(IntegerType())).add("items", ArrayType(kind))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(key, shared, size)
        for batch in small(batches):
            counts, hits, items, texts = [], [], [], batch.column("text").to_pylist()
            for i, text in enumerate(texts):
                words = words_of(text or "")
                hit, found = windows.scan(words)
                at = np.flatnonzero(hit).astype(np.int32)
                counts.append(len(words))
                hits.append(at)
                items.append(sorted(found, key=str))
                if most_share is not None and 0 < len(at) <= most_share * len(words):
                    texts[i] = without_passages(text, at.tolist())
            if most_share is not None:
                batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield with_columns(batch, kept, n_words=pa.array(counts, pa.int64()),
                               hit_words=pa.array(hits, pa.list_(pa.int32())),
                               items=pa.array(items, pa.list_(to_arrow_type(kind))))

    found = docs.select(*kept).mapInArrow(scan, schema)
    return found if most_share is None else found.filter(F.size("hit_words") <= most_share * F.col("n_words"))


def _parts(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """The benchmark's items, dealt to parts of about so many bytes of text."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // part_bytes)
    if count <= 1:
        return [benchmark]
    return [benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == part) for part in range(count)]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                            part_bytes: int = 64 << 20) -> DataFrame:
    """The documents with ``n_words``, ``hit_words`` (positions) and ``items`` (occurring item ids).

    ``docs`` needs ``text`` and keeps all its columns; columns of those three
    names are replaced.  ``benchmark`` needs ``item_id`` and ``text``.  Null
    texts have no words.  Every process holds the benchmark's windows; when it
    has more than ``part_bytes`` of text, the documents are scanned for one
    part after the other and the hits put together.
    """
    parts = _parts(benchmark, part_bytes)
    if len(parts) == 1:
        return _scan(docs, benchmark, size)
    work_dir(docs.sparkSession)
    # Stored with their numbers, which would not be the same when counted again.
    rows = docs.drop(*FOUND).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    found = [_scan(rows.select("_row", "text"), part, size).drop("text").checkpoint() for part in parts]
    hits = reduce(DataFrame.unionByName, (part.filter(F.size("hit_words") > 0) for part in found))
    merged = hits.groupBy("_row").agg(*(F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
                                        for name in ("hit_words", "items")))
    none = [F.coalesce(name, F.array().cast(merged.schema[name].dataType)).alias(name) for name in ("hit_words", "items")]
    counts = found[0].select("_row", "n_words").join(merged, "_row", "left").select("_row", "n_words", *none)
    return rows.join(counts, "_row").drop("_row")


def without_passages(text: str, hit_words: list[int]) -> str:
    """The text without the hit words and what stands between neighbouring ones."""
    data = text.encode("utf-8", "replace")
    plain = data.translate(_WORD_BYTES)
    hit, out, kept_to, end, number = set(hit_words), [], 0, 0, 0
    cut = False
    for number, word in enumerate(plain.split()):
        start = plain.index(word, end)
        if number in hit:
            if not cut:
                out.append(data[kept_to:start])
            cut, kept_to = True, start + len(word)
        else:
            cut = False
        end = start + len(word)
    out.append(data[kept_to:])
    return b"".join(out).decode("utf-8")


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                              most_share: float = 0.5, part_bytes: int = 64 << 20) -> DataFrame:
    """The documents without benchmark passages; those that mostly consist of them go.

    A document loses the words of every occurring window.  When these are more
    than ``most_share`` of its words, the whole document is left out.  All
    columns stay; documents without hits keep their text as it is.  A benchmark
    of more than ``part_bytes`` of text is removed part by part.
    """
    columns = docs.columns
    names = {name: f"_own_{name}" for name in FOUND if name in columns}  # the scan's own columns have these names
    docs = docs.withColumnsRenamed(names)
    for part in _parts(benchmark, part_bytes):
        docs = _scan(docs, part, size, most_share).drop(*FOUND)
    return docs.withColumnsRenamed({own: name for name, own in names.items()}).select(*columns)
