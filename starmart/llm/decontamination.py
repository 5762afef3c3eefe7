"""Find benchmark passages in documents by searching for all their word windows at once.

Wu-Manber search over words instead of characters. All windows of a test item (``window``
consecutive words) are searched together: a shift table says, for the last two words under the
cursor, how far the cursor may jump without missing any window; only where it may not move,
the windows that end in these two words are looked up and compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import lists, text_runs
from starmart.llm.storage import stored
from starmart.llm.words import PLAIN_WORDS, Words, mix, split_words

WINDOW = 10
#: Windows searched in one pass over the documents (about 150 bytes each on every worker);
#: a larger benchmark takes more passes.
PASS_WINDOWS = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20
#: Cursors advance side by side over stretches of so many words.
_STRETCH = 256


def _words_text(words: Words, first: int, last: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[first:last], words.ends[first:last], strict=True))


def _suffix(hashes: np.ndarray, ends: np.ndarray, block: int) -> np.ndarray:
    code = hashes[ends]
    if block == 2:
        code = mix(code * _STEP + hashes[ends - 1])
    return (code >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


class WindowSearch:
    """Shift table and suffix buckets for windows of one length."""

    def __init__(self, size: int, windows: dict[bytes, set], hashes: list[np.ndarray]):
        self.size, self.block = size, min(2, size)
        flat = np.concatenate(hashes)
        ends = np.arange(size - 1, len(flat), size)
        self.shift = np.full(1 << _TABLE_BITS, size - self.block + 1, np.int64)
        for back in range(size - self.block, -1, -1):  # smaller shifts overwrite larger ones
            self.shift[_suffix(flat, ends - back, self.block)] = back
        # Buckets by suffix; the rest of the window is compared by hash before its words are.
        self.buckets: dict[tuple[int, int], list[tuple[bytes, set]]] = defaultdict(list)
        for key, (text, items) in zip(self._keys(flat, ends), windows.items(), strict=True):
            self.buckets[key].append((text, items))
        self.known = np.unique(np.array([k[1] for k in self.buckets], np.uint64))

    def _whole(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        whole = np.zeros(len(ends), np.uint64)
        for back in range(self.size):
            whole = whole * _STEP + hashes[ends - back]
        return mix(whole)

    def _keys(self, hashes: np.ndarray, ends: np.ndarray):
        return zip(_suffix(hashes, ends, self.block).tolist(), self._whole(hashes, ends).tolist(), strict=True)

    def find(self, words: Words) -> Iterator[tuple[int, set]]:
        """(position of the first word, items) of each occurrence."""
        first, last = words.first[:-1] + self.size - 1, words.first[1:]
        n = np.maximum(0, -(-(last - first) // _STRETCH))
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(first, n) + nth * _STRETCH
        stop = np.minimum(at + _STRETCH, np.repeat(last, n))
        stays = []
        while len(at):
            jump = self.shift[_suffix(words.hashes, at, self.block)]
            stays.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        ends = np.concatenate(stays) if stays else np.zeros(0, np.int64)
        ends = ends[np.isin(self._whole(words.hashes, ends), self.known)] if len(ends) else ends
        for end, key in zip(ends.tolist(), self._keys(words.hashes, ends), strict=True):
            for text, items in self.buckets.get(key, ()):
                if text == _words_text(words, end - self.size + 1, end + 1):
                    yield end - self.size + 1, items


def build_searches(items: list[tuple[object, str | None]], window: int = WINDOW) -> list[WindowSearch]:
    """Searches for every window of the items; an item of fewer words is one shorter window."""
    words = split_words(pa.array([t for _, t in items], pa.string()), PLAIN_WORDS)
    found: dict[int, dict[bytes, set]] = defaultdict(dict)
    hashes: dict[int, list[np.ndarray]] = defaultdict(list)
    for (item, _), a, b in zip(items, words.first[:-1], words.first[1:], strict=True):
        size = min(window, b - a)
        for at in range(a, b - size + 1) if size else ():
            text = _words_text(words, at, at + size)
            if text not in found[size]:
                found[size][text] = set()
                hashes[size].append(words.hashes[at:at + size])
            found[size][text].add(item)
    return [WindowSearch(int(size), own, hashes[size]) for size, own in found.items()]


def _scan(searches):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = searches.value
        for batch in batches:
            for at, texts in text_runs(batch.column(1)):
                words = split_words(texts, PLAIN_WORDS)
                edge = np.zeros(len(words.hashes) + 1, np.int64)
                items: dict[int, set] = defaultdict(set)
                for search in own:
                    for first, found in search.find(words):
                        edge[first] += 1
                        edge[first + search.size] -= 1
                        items[int(np.searchsorted(words.first, first, "right")) - 1] |= found
                hit = np.flatnonzero(np.cumsum(edge) > 0)
                row = np.searchsorted(words.first, hit, "right") - 1
                named = [sorted(items.get(i, ())) for i in range(len(texts))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(np.diff(words.first), pa.int64()),
                     lists(hit - words.first[row], np.bincount(row, minlength=len(texts)), pa.int64()), pa.array(named, pa.list_(pa.string())), batch.column(2).slice(at, len(texts))],
                    ["id", "n_words", "hits", "items", "content"])
    return run


def _passes(benchmark: DataFrame, item_col: str, text_col: str, pass_windows: int) -> Iterator[list[tuple[str, str]]]:
    """The items in groups of about ``pass_windows`` words."""
    group, size = [], 0
    for r in benchmark.select(F.col(item_col).cast("string"), text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        group.append((r[0] if r[0] is not None else "", r[1]))
        size += len(r[1].split())
        if size >= pass_windows:
            yield group
            group, size = [], 0
    yield group


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", window: int = WINDOW, pass_windows: int = PASS_WINDOWS) -> DataFrame:
    """(id, n_words, hits, items) of every document: positions of hit words and ids of found items, as strings.

    Words are runs of letters and digits, A-Z lower-cased. A null or empty text has no words; a
    null item text is no pattern and a null item id counts as an empty one. An empty benchmark
    hits nothing. Repeated rows stay as often as they occur. Other columns are ignored.

    Each pass is written before the next begins, so memory holds the tables of one pass only.
    """
    spark = documents.sparkSession
    kind = documents.schema[id_col].dataType.simpleString()
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("content"))
    schema = f"id {kind}, n_words long, hits array<long>, items array<string>, content long"
    passes = []
    for items in _passes(benchmark, item_col, text_col, pass_windows):
        searches = spark.sparkContext.broadcast(build_searches(items, window))
        passes.append(stored(source.mapInArrow(_scan(searches), schema), "benchmark-pass"))
        searches.destroy()
    found = passes[0]
    if len(passes) > 1:
        for other in passes[1:]:
            found = found.unionAll(other)
        # Rows with the same id and text have the same hits; each is in every pass once.
        merged = found.groupBy("id", "content").agg(
            F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), (F.count("*") / len(passes)).cast("int").alias("copies"))
        found = merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return found.select(F.col("id").alias(id_col), "n_words", "hits", "items")
