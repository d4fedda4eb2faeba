"""Toxicity scores from a recurrent network that reads overlapping windows of words.

A document is as toxic as its most toxic window. The network is trained on one
window of each labelled example, the one whose words speak most for toxicity, and
on a few more of each clean example. How much a word, or a group of five letters in it, does so comes from counts over the
examples, without the example itself, and is one of the network's inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.common import stored
from propensa.llm.gru import GROUPS, WindowClassifier, Words, sigmoid
from propensa.llm.words import words_of

WINDOW, STRIDE = 48, 32
#: Labelled documents that training uses at most, taken in hash order.
MAX_EXAMPLES = 10_000
#: Counts are kept by hash: so many slots for words and as many for letter groups.
SLOTS = 1 << 18
LETTERS = 5
#: Words with an embedding of their own are held by so many examples at least.
MIN_EXAMPLES = 30
#: Further windows of a clean example, evenly spread over its text.
CLEAN_WINDOWS = 3
CHUNK = 4096  # windows read at once
PART = 1 << 20  # characters of texts split into words at once; a longer text is taken alone or with shorter ones
SPELLED = 50_000  # words spelled at once


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of each word; slots of its letter groups, which may start or end with its edge, and their words."""
    if len(words) > SPELLED:
        parts = [spell(words[k : k + SPELLED]) for k in range(0, len(words), SPELLED)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), np.concatenate([p[2] + k * SPELLED for k, p in enumerate(parts)])
    text = np.frombuffer(b" ".join([b"", *words, b""]) + b" " * LETTERS, np.uint8).astype(np.uint64)
    edge = text[: len(text) - LETTERS + 1] == 32
    number = np.cumsum(text == 32)
    mixed = np.zeros(len(edge), np.uint64)
    for k in range(LETTERS):
        mixed = (mixed ^ text[k : k + len(edge)]) * np.uint64(0x9E3779B97F4A7C15)
    slots = (mixed >> np.uint64(64 - 18)).astype(np.int64)
    inner = np.flatnonzero(number[LETTERS - 2 : len(edge) + LETTERS - 2] == number[: len(edge)])
    inner = inner[text[inner + 1] != 32]
    power = np.cumprod(np.full(max(map(len, words), default=0) + 1, 0x9E3779B97F4A7C15, np.uint64))
    starts = np.flatnonzero(text == 32)[: len(words)]
    letters = text[: starts[-1] + len(words[-1]) + 1].copy() if words else text[:0]
    whole = np.add.reduceat(letters * power[np.arange(len(letters)) - np.repeat(starts, np.diff([*starts, len(letters)]))], starts) if words else letters
    whole = ((whole ^ (whole >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - 18)).astype(np.int64)
    return whole, slots[inner], number[inner + 1] - 1


@dataclass
class Tendency:
    """How many toxic (row 1) and clean (row 0) examples hold each slot; letter groups follow the words."""

    counts: np.ndarray
    totals: np.ndarray

    def evidence(self, slots: np.ndarray, own: np.ndarray | int | None = None) -> np.ndarray:
        """Between -1 and 1. ``own``: label of the example that is left out of the counts."""
        clean, toxic = self.counts[:, slots]
        if own is not None:
            toxic, clean = toxic - (own == 1), clean - (own == 0)
        share = self.totals[1] / self.totals.sum()
        expected = (toxic + clean) * share
        return np.tanh((toxic - expected) / np.sqrt(np.maximum(expected, 0) * (1 - share) + 3) / 5).astype(np.float32)

    def inputs(self, words: list[bytes], own: np.ndarray | int | None = None) -> Words:
        """Network inputs of distinct words; the strongest letter group speaks for a word."""
        whole, groups, owner = spell(words)
        best = np.full(len(words), -1, np.float32)
        of_group = own[owner] if isinstance(own, np.ndarray) else own
        if len(owner):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best[owner[starts]] = np.maximum.reduceat(self.evidence(SLOTS + groups, of_group), starts)
        common = self.counts[:, whole].sum(axis=0) >= MIN_EXAMPLES
        return Words(np.where(common, whole % 4096 + 1, 0), groups % GROUPS, owner, np.stack((self.evidence(whole, own), np.where(best > -1, best, 0)), axis=1))


def _windows(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, text) of the windows over texts that lie one after the other; an empty text has one."""
    count = np.maximum(np.ceil((sizes - WINDOW) / STRIDE), 0).astype(np.int64) + 1
    text = np.repeat(np.arange(len(sizes)), count)
    return first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)), text


def _numbered(split: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words, all words by number, and how many each text has."""
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    number = dict(zip(dict.fromkeys(chain.from_iterable(split)), range(sizes.sum())))
    return list(number), np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int32, sizes.sum()), sizes


@dataclass
class ToxicityModel:
    tendency: Tendency | None
    network: WindowClassifier | None
    share: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores of the texts, in parts whose memory doesn't depend on how many there are."""
        if self.network is None or not texts:
            return np.full(len(texts), self.share)
        part = np.cumsum([len(t or "") for t in texts]) // PART
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        return np.concatenate([self._score_part(texts[start:end]) for start, end in pairwise(edges)])

    def _score_part(self, texts: list[str | None]) -> np.ndarray:
        distinct, ids, sizes = _numbered([words_of(t) for t in texts])
        x, ends = self.network.vectors(self.tendency.inputs(distinct)), np.cumsum(sizes)
        starts, owner = _windows(ends - sizes, sizes)
        ids, best = np.append(ids, np.int32(len(distinct))), np.full(len(texts), -np.inf)
        for k in range(0, len(starts), CHUNK):
            text = owner[k : k + CHUNK]
            at = starts[k : k + CHUNK] + np.arange(WINDOW)[:, None]
            at = np.where(at < ends[text], at, len(ids) - 1)
            np.maximum.at(best, text, self.network.forward(x, ids[at])[0])
        return sigmoid(best)


def _count(examples: DataFrame) -> Tendency:
    """Count the examples that hold each slot: partial counts of each batch, then one sum per slot."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = np.zeros((2, 2 * SLOTS), np.int64)
            for text, label in zip(rows["text"], rows["label"]):
                whole, groups, _ = spell(list(dict.fromkeys(words_of(text))))
                counts[label, np.unique(whole)] += 1
                counts[label, SLOTS + np.unique(groups)] += 1
            held = np.flatnonzero(counts.any(axis=0))
            yield pd.DataFrame({"slot": held, "clean": counts[0, held], "toxic": counts[1, held]})

    found = examples.mapInPandas(partial, "slot long, clean long, toxic long").groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    counts, totals = np.zeros((2, 2 * SLOTS)), np.zeros(2)
    counts[:, found["slot"]] = found[["clean", "toxic"]].to_numpy().T
    for r in examples.groupBy("label").count().collect():
        totals[r.label] = r["count"]
    return Tendency(counts, totals)


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on up to ``MAX_EXAMPLES`` of the labelled documents; ``labels`` has (doc_id, label) with label 0 or 1.

    Without examples of both classes the model gives every text the smoothed
    share of toxic examples.
    """
    chosen = labels.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    examples = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "label"), "toxicity-examples")
    tendency = _count(examples)
    share = float((tendency.totals[1] + 1) / (tendency.totals.sum() + 2))
    if not tendency.totals.min():
        return ToxicityModel(None, None, share)
    shared = examples.sparkSession.sparkContext.broadcast(tendency)

    @F.pandas_udf("array<binary>")
    def telling(texts: pd.Series, own: pd.Series) -> pd.Series:
        out = []
        for text, label in zip(texts, own):
            distinct, ids, sizes = _numbered([words_of(text)])
            speaks = np.concatenate(([0], np.cumsum(shared.value.inputs(distinct, label).evidence.max(axis=1)[ids])))
            starts, _ = _windows(np.zeros(1, np.int64), sizes)
            best = starts[np.argmax(speaks[np.minimum(starts + WINDOW, len(ids))] - speaks[starts])]
            spread = starts[np.linspace(0, len(starts) - 1, CLEAN_WINDOWS).astype(int)] if label == 0 else []
            out.append([b" ".join(distinct[i] for i in ids[k : k + WINDOW]) for k in dict.fromkeys([best, *spread])])
        return pd.Series(out)

    sample = examples.select("doc_id", "label", F.posexplode(telling("text", "label")).alias("nth", "words")).toPandas().sort_values(["doc_id", "nth"], kind="stable")
    y = sample["label"].to_numpy()
    # A word's evidence leaves out the example itself, so a word has one number for each label.
    numbers: tuple[dict[bytes, int], dict[bytes, int]] = ({}, {})
    ids = np.full((WINDOW, len(y)), -1, np.int32)
    for k, (window, label) in enumerate(zip(sample["words"], y)):
        own = numbers[label]
        words = [own.setdefault(w, len(own)) for w in bytes(window).split()]
        ids[: len(words), k] = words
    del sample
    clean = len(numbers[0])
    ids = np.where(ids < 0, clean + len(numbers[1]), ids + clean * (y == 1))
    network = WindowClassifier(4096)
    network.train(tendency.inputs([*numbers[0], *numbers[1]], np.repeat([0, 1], [clean, len(numbers[1])])), ids, y.astype(np.float32))
    return ToxicityModel(tendency, network, share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` between 0 and 1, that of the most toxic window of ``text``.

    All windows of a text are read, however long it is. A null or empty text is
    one empty window. An existing column ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    return docs.withColumn("toxicity", score("text"))
