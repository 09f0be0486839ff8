"""Find benchmark passages in training documents with a positional index.

A benchmark item is cut into windows of consecutive words.  Every task indexes
the words of its own documents: for each word that is rare enough to anchor a
window, a sorted list of the positions where it stands.  A window is looked up
from its rarest word: that word's list, shifted by the word's place in the
window, gives possible starts, which are intersected with the shifted lists of
the next rarest words; the words that are left decide at last.  The index is
split by document, so nothing but word counts is shuffled and a passage shared
by many documents needs no special care.

Benchmark items are held in memory in blocks of bounded size; the documents
pass through all blocks, however many there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import read_table, utf8

WINDOW = 10
LISTS = 3  # position lists intersected before the remaining words are compared
SLACK = 2  # places by which a word may be off in a proximity match
NEAR_SHARE = 0.8  # of a window's words that a proximity match needs
BLOCK_CHARS = 20_000_000  # benchmark text held in memory at once
CANDIDATES = 2_000_000  # starts tested at once

# Word bytes: digits, letters (lower-cased) and everything outside ASCII.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                   else 32 for b in range(256))
SPANS = "array<struct<item:bigint,first:int,last:int>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Windows:
    """The distinct windows of some items, as word ids with their rarest words first."""

    def __init__(self, items: list[tuple[int, bytes]], width: int = WINDOW):
        owners: dict[tuple, set[int]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            if words:
                for i in range(max(1, len(words) - width + 1)):
                    owners[tuple(words[i:i + width])].add(item)
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(owners)))}
        self.words = np.full((len(owners), width), -2, np.int64)
        for row, window in enumerate(owners):
            self.words[row, :len(window)] = [self.ids[w] for w in window]
        self.length = (self.words != -2).sum(axis=1)
        self.owners = [sorted(x) for x in owners.values()]

    def rank(self, counts: np.ndarray) -> None:
        """Order each window's places by the corpus counts of their words."""
        rarity = np.where(self.words == -2, np.iinfo(np.int64).max, counts[self.words])
        self.places = np.argsort(rarity, axis=1, kind="stable")
        by_anchor = np.argsort(np.take_along_axis(self.words, self.places[:, :1], 1)[:, 0],
                               kind="stable")
        self.words, self.places = self.words[by_anchor], self.places[by_anchor]
        self.length = self.length[by_anchor]
        self.owners = [self.owners[i] for i in by_anchor]
        self.anchor = np.take_along_axis(self.words, self.places[:, :1], 1)[:, 0]
        listed = np.take_along_axis(self.words, self.places[:, :LISTS], 1)
        self.listed = np.zeros(len(self.ids) + 1, bool)  # the last stands for unknown words
        self.listed[listed[listed >= 0]] = True


class Index:
    """Positions of the anchoring words in one batch of documents."""

    def __init__(self, texts: list[bytes], windows: Windows):
        self.windows = windows
        split = [words_of(t) for t in texts]
        self.sizes = np.array([len(x) for x in split])
        # A gap after each document keeps windows and near matches inside it.
        self.begins = np.cumsum(np.r_[0, self.sizes + WINDOW])[:-1]
        self.text = np.full(int(self.sizes.sum() + WINDOW * (len(split) + 1)), -1, np.int64)
        for begin, words in zip(self.begins.tolist(), split):
            self.text[begin:begin + len(words)] = np.fromiter(
                map(windows.ids.get, words, repeat(-1)), np.int64, len(words))
        places = np.flatnonzero(windows.listed[self.text])
        self.lists = np.sort(self.text[places] << 40 | places)

    def has(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether each place is in its word's list."""
        key = word << 40 | place
        at = np.searchsorted(self.lists, key)
        return self.lists[np.minimum(at, len(self.lists) - 1)] == key

    def starts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Possible (window, start) pairs from each window's rarest word, in slices."""
        w = self.windows
        low = np.searchsorted(self.lists, w.anchor << 40)
        count = np.searchsorted(self.lists, (w.anchor + 1) << 40) - low
        ends = np.cumsum(count)
        for since in range(0, int(ends[-1]) if len(ends) else 0, CANDIDATES):
            n = np.arange(since, min(since + CANDIDATES, int(ends[-1])))
            window = np.searchsorted(ends, n, side="right")
            entry = self.lists[low[window] + n - (ends[window] - count[window])]
            start = (entry & (1 << 40) - 1) - w.places[window, 0]
            inside = start >= 0
            yield window[inside], start[inside]

    def exact(self, window: np.ndarray, start: np.ndarray) -> np.ndarray:
        w, left = self.windows, np.arange(len(window))
        for k in range(1, w.words.shape[1]):
            place = w.places[window[left], k]
            word = w.words[window[left], place]
            at = start[left] + place
            same = self.has(word, at) if k < LISTS else self.text[np.minimum(at, len(self.text) - 1)] == word
            left = left[same | (word == -2)]
        return left

    def near(self, window: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether most words of the window stand within SLACK places of theirs."""
        w, found = self.windows, np.zeros(len(window), int)
        for k in range(w.words.shape[1]):
            word, hit = w.words[window, k], np.zeros(len(window), bool)
            for off in range(-SLACK, SLACK + 1):
                hit |= self.text[np.clip(start + k + off, 0, len(self.text) - 1)] == word
            found += hit & (word >= 0)
        return found >= np.ceil(NEAR_SHARE * w.length[window])

    def matches(self) -> tuple[list[list[dict]], list[list[int]]]:
        """For each document: spans of exact matches, and items only matched nearly."""
        spans: list[list[dict]] = [[] for _ in self.sizes]
        near: list[set[int]] = [set() for _ in self.sizes]
        found = []
        for window, start in self.starts():
            exact = self.exact(window, start)
            found.append(np.stack([window[exact], start[exact]]))
            close = np.flatnonzero(self.near(window, start))
            docs = np.searchsorted(self.begins, start[close], side="right") - 1
            for doc, one in set(zip(docs.tolist(), window[close].tolist())):
                near[doc].update(self.windows.owners[one])
        if found:
            window, start = np.concatenate(found, axis=1)
            order = np.argsort(start, kind="stable")
            docs = np.searchsorted(self.begins, start, side="right") - 1
            open_spans: dict[tuple[int, int], dict] = {}
            for i in order.tolist():
                doc, first = int(docs[i]), int(start[i] - self.begins[docs[i]])
                last = first + int(self.windows.length[window[i]]) - 1
                for item in self.windows.owners[window[i]]:
                    span = open_spans.get((doc, item))
                    if span and first <= span["last"] + 1:
                        span["last"] = max(span["last"], last)
                    else:
                        span = open_spans[doc, item] = {"item": item, "first": first, "last": last}
                        spans[doc].append(span)
        return spans, [sorted(n - {s["item"] for s in e}) for n, e in zip(near, spans)]


def count_words(docs: DataFrame, ids: dict[bytes, int]) -> np.ndarray:
    """How often each benchmark word occurs in all documents."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids) + 1, np.int64)
        for batch in batches:
            words = chain.from_iterable(map(words_of, batch.column(0).to_pylist()))
            total += np.bincount(np.fromiter(map(ids.get, words, repeat(len(ids))), np.int64),
                                 minlength=len(ids) + 1)
        some = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["w", "n"])

    counts = np.zeros(len(ids), np.int64)
    for w, n in docs.select("t").mapInArrow(work, "w bigint, n bigint").groupBy("w").sum("n").collect():
        counts[w] = n
    return counts


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", id_column: str = "doc_id",
               item_text: str = "text", item_id: str = "item_id",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Where benchmark items occur in each document.

    Returns ``id_column``, the columns in ``keep``, ``n_words``, ``spans`` (item,
    first and last word of every stretch covered by the item's windows) and
    ``near_items`` (items with most words of a window in place, its rarest word
    included, but no exact match).  An item shorter than a window is one window.  Null and empty texts
    have no words and match nothing; an item with a null id is left out.
    """
    items = items.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("bigint").alias("i"), utf8(item_text).alias("t"))
    size = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    frame = docs.select(id_column, *keep, utf8(text).alias("t"), F.lit(0).alias("n_words"),
                        F.array().cast(SPANS).alias("spans"),
                        F.array().cast("array<bigint>").alias("near_items"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block)
        windows = Windows([(r.i, bytes(r.t)) for r in own.collect()])
        windows.rank(count_words(frame, windows.ids))
        frame = frame.mapInArrow(matcher(docs.sparkSession.sparkContext.broadcast(windows)),
                                 frame.schema)
    return frame.drop("t")


def matcher(shared):
    """Add one block's matches to the columns of ``find_items``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = Index(batch.column("t").to_pylist(), shared.value)
            spans, near = index.matches()
            more = {"n_words": index.sizes.astype(np.int32),
                    "spans": [a + b for a, b in zip(batch.column("spans").to_pylist(), spans)],
                    "near_items": [a + b for a, b in zip(batch.column("near_items").to_pylist(), near)]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(more[f.name], f.type) if f.name in more else batch.column(f.name)
                 for f in batch.schema], schema=batch.schema)
    return work


def hit_words(spans):
    """Number of words in the union of the spans."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.first, s.last)))
    start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("last"))
    return F.aggregate(ordered, start, lambda s, x: F.struct(
        (s.n + F.greatest(F.lit(0), x.last - F.greatest(s.last + 1, x.first) + 1)).alias("n"),
        F.greatest(s.last, x.last).alias("last")), lambda s: s.n.cast("bigint"))


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with the benchmark items found in it."""
    found = find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.array_distinct(F.transform("spans", lambda s: s.item.cast("string")))
    return (found.withColumn("items", F.array_sort(items)).withColumn("n_hit", hit_words(F.col("spans")))
            .select("doc_id", F.col("n_words").cast("bigint").alias("n_words"), "n_hit",
                    F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"),
                    F.size("near_items").cast("bigint").alias("n_near_items")))
