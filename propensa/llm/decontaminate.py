"""Find passages of benchmark items in a corpus.

Every window of ten words of an item is searched for in an FM-index that each
batch of documents gets. Only stretches of words whose neighbouring pairs all
occur in some item are indexed: no other word can lie in an occurrence. The
located occurrences of a document are merged into spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm.common import stored
from propensa.llm.fm_index import FMIndex
from propensa.llm.words import words_of

WINDOW = 10
#: Characters of benchmark text that are searched for in one pass over the corpus.
BLOCK_CHARS = 20_000_000
PAIR_BITS = 24
HITS = "struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>>"
BREAK = 1  # what stands between indexed stretches


class Phrases:
    """The distinct windows of some benchmark items, with the items that hold each."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.vocabulary = {w: n for n, w in enumerate(dict.fromkeys(chain.from_iterable(words for _, words in items)), BREAK + 1)}
        owners: dict[tuple[int, ...], set[str]] = {}
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        for item, words in items:
            ids = [self.vocabulary[w] for w in words]
            if len(ids) > 1:
                known = np.array(ids)
                self.pairs[self._pair(known[:-1], known[1:])] = True
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[i : i + window]), set()).update([item] if item is not None else [])
        self.owners = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.windows = np.array([(0,) * (window - len(w)) + w for w in owners], np.int64).reshape(-1, window)

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 1_000_003 + right) & ((1 << PAIR_BITS) - 1)

    def stretches(self, words: np.ndarray) -> np.ndarray:
        """Positions of the words that an occurrence may hold."""
        known = words > BREAK
        linked = known[:-1] & known[1:]
        linked[linked] = self.pairs[self._pair(words[:-1][linked], words[1:][linked])]
        starts = np.flatnonzero(known & ~np.concatenate(([False], linked)))
        ends = np.flatnonzero(known & ~np.concatenate((linked, [False]))) + 1
        return _ranges(starts, ends, int(self.lengths.min()))

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, window) of each occurrence in ``words``, by an index of the stretches that may hold one."""
        none = np.zeros(0, np.int64)
        if not len(self.windows) or not len(words) or not len(at := self.stretches(words)):
            return none, none
        gap = np.flatnonzero(np.diff(at) != 1) + 1
        index, origin = FMIndex(np.insert(words[at], gap, BREAK)), np.insert(at, gap, -1)
        low, high = index.search(self.windows)
        which = np.repeat(np.arange(len(low)), high - low)
        return origin[index.locate(_ranges(low, high))], which


def _ranges(starts: np.ndarray, ends: np.ndarray, least: int = 1) -> np.ndarray:
    """All whole numbers in the given ranges that hold at least ``least`` of them."""
    size = ends - starts
    starts, size = starts[size >= least], size[size >= least]
    return np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())


def find_phrases(texts: list[str | None], phrases: Phrases) -> pd.DataFrame:
    """For each text: its number of words, merged (start, end) word spans of occurrences, and the items found."""
    get, unknown = phrases.vocabulary.get, repeat(0)
    ids, sizes = [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        ids.append(np.fromiter(map(get, words, unknown), np.int32, len(words)))
        ids.append(np.zeros(1, np.int32))
    words = np.concatenate(ids).astype(np.int64) if ids else np.zeros(0, np.int64)
    first = np.cumsum([0, *(n + 1 for n in sizes)])
    at, which = phrases.occurrences(words)
    spans, items = [[] for _ in texts], [set() for _ in texts]
    if len(at):
        edge = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + phrases.lengths[which], minlength=len(words) + 1)
        covered = np.concatenate(([0], np.cumsum(edge) > 0)).astype(np.int8)
        starts, ends = np.flatnonzero(np.diff(covered) == 1), np.flatnonzero(np.diff(covered) == -1)
        for doc, start, end in zip(np.searchsorted(first, starts, "right") - 1, starts, ends):
            spans[doc].append((int(start - first[doc]), int(end - first[doc])))
        for doc, w in np.unique(np.stack((np.searchsorted(first, at, "right") - 1, which)), axis=1).T:
            items[doc].update(phrases.owners[w])
    return pd.DataFrame({"n_words": np.array(sizes, np.int64), "spans": spans, "items": [sorted(x) for x in items]})


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _search(phrases: Broadcast) -> Callable[..., Column]:
    """A function of (text, earlier hits) that adds the occurrences of ``phrases``."""
    @F.pandas_udf(HITS)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in batches:
            hits = find_phrases(texts.tolist(), phrases.value)
            for i, (spans, items) in enumerate(zip(earlier["spans"], earlier["items"])):
                if spans is not None and len(spans):
                    hits.at[i, "spans"] = hits.at[i, "spans"] + [(s["start"], s["end"]) for s in spans]
                    hits.at[i, "items"] = sorted({*hits.at[i, "items"], *items})
            hits["spans"] = hits["spans"].map(_merged)
            yield hits

    return search


def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a column ``benchmark_hits``: word count, spans of words and item ids found in ``text``.

    Words are compared in lower case. An item shorter than ``window`` words is
    searched for as a whole. The benchmark (item_id, text) is taken in blocks of
    bounded size, each with one pass over the corpus; the spans of all passes are
    merged. A null text has no words, an item without words is never found, and
    a null item id is not listed though its spans count. Items with equal ids are
    one item. An existing column ``benchmark_hits`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = total // block_chars + 1
    found = docs.withColumn("benchmark_hits", F.lit(None).cast(HITS))
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(Phrases([(r.item, words_of(r.text)) for r in rows], window))

        found = found.withColumn("benchmark_hits", _search(phrases)("text", "benchmark_hits"))
        if block + 1 < n_blocks:
            found = stored(found, "benchmark-hits")
    return found
