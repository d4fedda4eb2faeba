"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts with the same set of n-grams form one class, of which one stands for all.
MinHash signatures are cut into bands; texts that share a band are candidates.
Groups of candidates are then compared on their full sets of n-grams. Links are
counted and thinned out to trees inside each task, so a large group of copies
never turns into a row for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.common import stored
from propensa.llm.links import TASK, comparison_tasks, components, join_labels
from propensa.llm.words import word_hashes

MIX = np.uint64(0x9E3779B97F4A7C15)
#: n-grams that one comparing task holds, about.
TASK_GRAMS = 1_000_000


def band_plan(similarity: float, recall: float, budget: int = 128) -> tuple[int, int]:
    """(bands, rows): the most rows in a band with which ``budget`` hashes still find pairs at ``similarity`` with chance ``recall``."""
    for rows in range(budget, 0, -1):
        bands = 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= budget:
            return bands, rows
    raise ValueError(f"{budget} hashes can't reach a recall of {recall}")


def gram_set(text: str | None, n: int) -> np.ndarray:
    """Hashes of the distinct n-grams of a text; a text of fewer words is one n-gram."""
    words = word_hashes(text)
    grams = np.zeros(max(min(len(words), 1), len(words) - n + 1), np.uint64)
    for k in range(min(n, len(words))):
        grams = (grams ^ words[k : k + len(grams)]) * MIX
        grams ^= grams >> np.uint64(31)
    return np.unique(grams)


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature."""
    factors = np.random.default_rng(1).integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * rows, ~np.uint64(0))
    for k in range(0, len(grams), 4096):
        np.minimum(least, (grams[k : k + 4096, None] * factors).min(axis=0), out=least)
    out = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        out = (out ^ column) * MIX
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def linked(sets: list[np.ndarray], similarity: float, part: int = 512, columns: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), both ways round, of sets with at least the given Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[gram] > 1
    owner, gram = owner[shared], np.unique(gram[shared], return_inverse=True)[1]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    edges = np.searchsorted(gram, np.arange(0, (gram[-1] if len(gram) else -1) + columns + 1, columns))
    for low in range(0, len(sets), part):
        common = np.zeros((min(part, len(sets) - low), len(sets)), np.float32)
        for start, end in zip(edges[:-1], edges[1:]):
            there = np.zeros((len(sets), columns), np.float32)
            there[owner[start:end], gram[start:end] % columns] = 1
            common += there[low : low + part] @ there.T
        either = sizes[low : low + part, None] + sizes - common
        i, j = np.nonzero(common >= similarity * either - 1e-6 * either)
        yield i[i + low != j] + low, j[i + low != j]


def link_texts(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """(doc_id, class_id, n_links, kept) for each row of ``docs`` (doc_id, text).

    Two texts are linked if their sets of word n-grams have a Jaccard similarity
    of at least ``similarity``. ``n_links`` counts the other rows linked directly;
    ``class_id`` is the smallest doc_id that links lead to, itself included, and
    ``kept`` marks the row that stands for its class.

    Null texts and texts without words are linked with nothing. A text of fewer
    than n words is one n-gram. Repeated rows are linked with each other, and of
    rows with equal doc_id and class all or none are kept. A null doc_id has a
    null class and is kept. Other columns are ignored.
    """
    bands, rows = band_plan(similarity, recall)

    @F.pandas_udf("struct<grams:int,same:string,bands:array<long>>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            grams = gram_set(text, n)
            same = f"{int(grams.sum(dtype=np.uint64)):016x}{int(np.bitwise_xor.reduce(grams * MIX ^ (grams >> np.uint64(17)))):016x}" if len(grams) else None
            out.append((len(grams), same, band_hashes(grams, bands, rows) if len(grams) else None))
        return pd.DataFrame(out, columns=["grams", "same", "bands"])

    signed = stored(docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), "text-signatures")
    classes = stored(
        signed.where("same is not null and doc_id is not null").groupBy("same")
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.max("grams").alias("grams"), F.min_by("bands", "doc_id").alias("bands")),
        "text-classes",
    )
    banded = classes.select("first", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("first").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    groups = components(banded.join(buckets, "band").select(F.col("first").alias("a"), "b"), "text-candidates")
    members = groups.join(classes.drop("bands", "same"), F.col("node") == F.col("first")).select("first", "component", "copies", "grams")
    tasks = comparison_tasks(members, "component", "first", "grams", TASK_GRAMS)
    texts = docs.select("doc_id", "text").join(members.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby("component"):
            ids, copies, chunk = group["first"].to_numpy(), group["copies"].to_numpy(), group["_chunk"].to_numpy()
            labels, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            within = group["_low"].iloc[0] == group["_high"].iloc[0]
            order = np.argsort(ids)
            ids, copies, chunk = ids[order], copies[order], chunk[order]
            for i, j in linked([gram_set(group["text"].iloc[k], n) for k in order], similarity):
                if not within:  # pairs inside a chunk have a task of their own
                    i, j = i[chunk[i] != chunk[j]], j[chunk[i] != chunk[j]]
                links += np.bincount(i, copies[j], len(ids)).astype(np.int64)
                join_labels(labels, i, j)
            out.append(pd.DataFrame({"a": ids, "b": ids[labels], "links": links})[links > 0])
        return pd.concat(out)

    found = stored(
        tasks.join(texts, F.col("first") == F.col("doc_id")).select("first", "component", "copies", "_chunk", "text", *TASK)
        .groupBy(*TASK).applyInPandas(compare, "a long, b long, links long"),
        "text-links",
    )
    groups = components(found.select("a", "b"), "text-groups")
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    by_class = (
        classes.select("same", "first", "copies").join(counts, F.col("first") == F.col("a"), "left").join(groups, F.col("first") == F.col("node"), "left")
        .select("same", F.coalesce("component", "first").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    )
    class_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id"))
    return signed.select("doc_id", "same").join(by_class, "same", "left").select(
        "doc_id", class_id.alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce(F.col("doc_id") == class_id, F.lit(True)).alias("kept")
    )
