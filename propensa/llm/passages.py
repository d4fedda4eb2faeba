"""Remove passages that an earlier document already has.

A byte goes if a string of 50 bytes that covers it also starts in a document with
a smaller id. To find such strings without comparing all of them, each window of
50 bytes is filed under the 20 bytes in it with the smallest hash. Neighbouring
windows mostly share that key, so a text falls into runs of windows; equal windows
always have equal keys. Runs under a key that one document alone holds are dropped
early. Of equal runs all but the first document's go as a whole. What is left are
runs at the edges of shared passages: they differ but may hold equal windows. Each is
cut down to the stretch around the key on which it agrees with others. The suffixes of
all different stretches are sorted in tasks of bounded size, which puts equal windows
side by side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.common import stored
from propensa.llm.suffix_groups import sorted_suffixes

LENGTH, KEY = 50, 20
SPAN = LENGTH - KEY + 1  # keys in a window, and windows in a run at most
PIECE = 1 << 16  # bytes that are cut into runs at once; their arrays fit the processor's cache
#: Rounds in which runs are compared, each taking its share of the keys. Only one round's runs lie on disk at a time.
ROUNDS = 2
#: Runs whose suffixes one task sorts, about.
TASK_RUNS = 2000
PLACE_BITS = 40  # of a place: offset in the text; above it a mark of the text

_RANDOM = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSE = (np.cumprod(np.full(PIECE, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
RUNS = "key long, content long, doc long, place long, form int, copy boolean"
RUN = ("key", "content", "place", "form", "held")


def _least_ahead(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    n, reach = len(x) - width + 1, 1
    while 2 * reach <= width:
        x, reach = np.minimum(x[:-reach], x[reach:]), 2 * reach
    return np.minimum(x[:n], x[width - reach : width - reach + n])


def window_runs(text: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, ...]:
    """(key, content hash, first window, form) of the runs in up to ``PIECE`` bytes; no window has two owners.

    The form is the number of windows, below 32, and 32 times the place of the key in the first one.
    """
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    values = _RANDOM[text]
    grams, reach, joined, width = values, 1, None, 0
    for bit in range(KEY.bit_length()):
        if KEY >> bit & 1:
            joined = grams if joined is None else joined[: len(grams) - width] * np.uint64(pow(_BASE, reach, 1 << 64)) + grams[width:]
            width += reach
        if 2 * reach <= KEY:
            grams = grams[:-reach] * np.uint64(pow(_BASE, reach, 1 << 64)) + grams[reach:]
        reach *= 2
    keys = (joined ^ (joined >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    low = np.uint64(PIECE - 1)
    least = (_least_ahead((keys & ~low) | np.arange(len(keys), dtype=np.uint64), SPAN) & low).astype(np.int64)
    whole = owner[: len(least)] == owner[LENGTH - 1 :]
    first = np.flatnonzero(whole & np.concatenate(([True], (least[1:] != least[:-1]) | ~whole[:-1])))
    last = np.flatnonzero(whole & np.concatenate(((least[1:] != least[:-1]) | ~whole[1:], [True])))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _POWERS[: len(text)], dtype=np.uint64)))
    content = (sums[last + LENGTH] - sums[first]) * _INVERSE[first]
    # 40 and 56 bits of them: fewer bytes to shuffle, and still 96 bits for each pair of runs.
    return (keys[least[first]] >> np.uint64(24)).view(np.int64), (content >> np.uint64(8)).view(np.int64), first, last - first + 1 + 32 * (least[first] - first)


def _runs_of(ids: np.ndarray, texts: list[str], turn: int) -> pd.DataFrame:
    """Runs of a batch of texts whose keys have their ``turn`` in this round. Equal runs of a later document are marked as copies and spread by a key of their own."""
    order = np.argsort(ids, kind="stable")
    pieces: list[tuple[int, int, np.ndarray]] = []
    marks = []
    for k in order:
        raw = texts[k].encode("utf-8", "surrogatepass")
        marks.append(zlib.crc32(raw) & 0xFFFFF)
        pieces += [(len(marks) - 1, at, np.frombuffer(raw, np.uint8)[at : at + PIECE]) for at in range(0, max(1, len(raw) - LENGTH + 1), PIECE - LENGTH + 1)]
    parts, block, size = [], [], 0
    for piece in [*pieces, None]:
        if block and (piece is None or size + len(piece[2]) > PIECE):
            sizes = [len(p[2]) for p in block]
            number = np.repeat(np.arange(len(block)), sizes)
            runs = window_runs(np.concatenate([p[2] for p in block]), number)
            key, content, first, form = (column[runs[0] % ROUNDS == turn] for column in runs)
            of = number[first]
            doc, at = np.array([p[0] for p in block])[of], np.array([p[1] for p in block])[of] + first - (np.cumsum(sizes) - sizes)[of]
            parts.append((key, content, doc, at, form))
            block, size = [], 0
        if piece is not None:
            block.append(piece)
            size += len(piece[2])
    key, content, doc, at, form = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.int64),) * 5
    _, earliest, same = np.unique(key * 31 + content, return_index=True, return_inverse=True)
    docs = ids[order][doc] if len(doc) else doc
    copy = docs > docs[earliest[same]]
    place = np.array(marks, np.int64)[doc] << PLACE_BITS | at if len(doc) else at
    return pd.DataFrame({"key": np.where(copy, (place * 0x5851F42D4C957F2D >> 24) & 0xFFFFFF, key), "content": content, "doc": docs, "place": place, "form": form, "copy": copy})


def _reach(keys: np.ndarray, beside: list[bytes]) -> np.ndarray:
    """How many first bytes of ``beside`` each run has in common with another run under its key, at least."""
    wide = np.array(beside, f"S{LENGTH - KEY}").view(np.uint8).reshape(len(beside), -1)
    rows = np.concatenate((keys.astype(">i8").view(np.uint8).reshape(-1, 8), wide), axis=1)
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")
    rows = rows[order]
    differ = np.concatenate((rows[1:] != rows[:-1], np.ones((len(rows) - 1, 1), bool)), axis=1).argmax(1) - 8  # the nearest in order agree most
    most = np.full(len(rows), -1)
    most[order[1:]] = differ
    most[order[:-1]] = np.maximum(most[order[:-1]], differ)
    return np.minimum(most, [len(b) for b in beside])


def _common_stretches(runs: pd.DataFrame) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """(row, stretch, its place in the run) of each run that may hold a window of another one.

    Runs under a key are aligned at it. An equal window lies within the bytes on either
    side of the key on which a run agrees with others, so the rest is cut off.
    """
    keys, texts, at = runs["key"].to_numpy(np.int64), [bytes(t) for t in runs["text"]], runs["at"].to_numpy(np.int64)
    left = _reach(keys, [t[:a][::-1] for t, a in zip(texts, at)])
    right = _reach(keys, [t[a + KEY :] for t, a in zip(texts, at)])
    rows = np.flatnonzero((left >= 0) & (left + right >= LENGTH - KEY))
    return rows, [texts[k][at[k] - left[k] : at[k] + KEY + right[k]] for k in rows], (at - left)[rows]


def _first_holders(stretches: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch begins in their concatenation, and for each place there the first document that holds its window."""
    first = np.cumsum([0, *map(len, stretches)])
    text = b"".join(stretches)
    holder = np.repeat(docs, np.diff(first))
    end = np.repeat(first[1:], np.diff(first))
    order = np.array(sorted_suffixes(text), np.int64)
    order = order[order + LENGTH <= end[order]]
    if len(order):
        windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), LENGTH)[order]
        starts = np.flatnonzero(np.concatenate(([True], (windows[1:] != windows[:-1]).any(1))))
        holder[order] = np.repeat(np.minimum.reduceat(holder[order], starts), np.diff([*starts, len(order)]))
    return first, holder


def _shared_windows(runs: pd.DataFrame) -> pd.DataFrame:
    """Which windows of each run an earlier document's run also holds, as bits; where a key is split, a hash of each other window."""
    split, docs = runs["_split"].iloc[0], runs["doc"].to_numpy(np.int64)
    if split:  # the others under a split key may be in other tasks
        rows, stretches, skipped = np.arange(len(runs)), [bytes(t) for t in runs["text"]], np.zeros(len(runs), np.int64)
    else:
        rows, stretches, skipped = _common_stretches(runs)
    number, distinct = pd.factorize(np.array(stretches, object))
    earliest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(earliest, number, docs[rows])
    first, holder = _first_holders(list(distinct), earliest)
    found = []
    for k, u, skip in zip(rows, number, skipped):
        earlier = holder[first[u] : first[u + 1] - LENGTH + 1] < docs[k]
        places = np.flatnonzero(earlier)
        if len(places):
            found.append((k, int((1 << places + skip).sum()), None))
        if split:
            found += [(k, 1 << int(i), int.from_bytes(blake2b(distinct[u][i : i + LENGTH], digest_size=8).digest(), "big", signed=True)) for i in np.flatnonzero(~earlier)]
    of = runs.iloc[[k for k, _, _ in found]]
    return pd.DataFrame({"key": of["key"].to_numpy(), "content": of["content"].to_numpy(), "doc": of["doc"].to_numpy(), "bits": [b for _, b, _ in found], "window": pd.array([w for _, _, w in found], "Int64")})


def _cut(text: str | None, places: np.ndarray | None, bits: np.ndarray | None) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed spans and what is left. ``places``: where runs start; ``bits``: their windows to remove."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    mine = np.zeros(0, bool) if places is None else places >> PLACE_BITS == zlib.crc32(raw) & 0xFFFFF
    if not mine.any():
        return len(raw), 0, 0, raw
    at, bits = places[mine] & (1 << PLACE_BITS) - 1, bits[mine]
    row, offset = np.nonzero(bits[:, None] >> np.arange(SPAN) & 1)
    starts = np.bincount(at[row] + offset, minlength=len(raw) + 1) > 0
    run = np.cumsum(starts)
    gone = run[: len(raw)] - np.concatenate((np.zeros(LENGTH, np.int64), run))[: len(raw)] > 0
    return len(raw), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), np.frombuffer(raw, np.uint8)[~gone].tobytes()


def remove_repeated(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes; ``kept`` holds those that stay, which may part the bytes
    of a character. Strings are judged on the input, and matches never cross
    documents. A null text is empty. Rows with equal doc_id don't affect each
    other, and a row with a null doc_id neither loses nor causes anything. Texts of
    fewer than 50 bytes stay whole. Other columns are ignored.
    """
    def compared(turn: int) -> DataFrame:
        def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                yield _runs_of(rows["doc_id"].to_numpy(np.int64), rows["text"].tolist(), turn)

        found = texts.mapInPandas(cut, RUNS).withColumn("_low", F.min("doc").over(by_key)).withColumn("_high", F.max("doc").over(by_key))
        return stored(found.where("copy or _low < _high").drop("_low", "_high"), "passage-runs")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts, held = [np.zeros((0, 5), np.int64)], []
            for doc, text, *columns in rows.itertuples(index=False):
                raw = text.encode("utf-8", "surrogatepass")
                runs = np.array(columns)
                key, content, place, form, shared = runs[:, runs[2] >> PLACE_BITS == zlib.crc32(raw) & 0xFFFFF]
                first = place & (1 << PLACE_BITS) - 1
                held += [raw[a:b] for a, b in zip(first, first + form % 32 + LENGTH - 1)]
                parts.append(np.stack((key, content, np.full(len(key), doc), shared, form // 32), axis=1))
            yield pd.DataFrame(np.concatenate(parts), columns=["key", "content", "doc", "held", "at"]).assign(text=held)

    @F.pandas_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def without(texts: pd.Series, places: pd.Series, bits: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_cut, texts, places, bits), columns=["n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    by_key = Window.partitionBy("key")
    runs = reduce(DataFrame.union, map(compared, range(ROUNDS)))
    firsts = stored(runs.where("not copy").groupBy("key", "content").agg(F.min_by(F.struct("doc", "place", "form"), F.struct("doc", "place")).alias("first")).select("key", "content", "first.*"), "passage-firsts")
    several = firsts.groupBy("key").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    wanted = firsts.join(several, "key").groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct(*RUN)).alias("runs"))
    edges = stored(texts.join(wanted, "doc_id").select("doc_id", "text", *[F.col(f"runs.{c}").alias(c) for c in RUN]).mapInPandas(pieces, "key long, content long, doc long, held long, at int, text binary"), "passage-edges").dropDuplicates(["key", "content"])
    tasks = edges.count() // TASK_RUNS + 1
    split = F.col("held") > TASK_RUNS
    shared = stored(
        edges.withColumn("_split", split)
        .withColumn("_task", F.when(split, F.col("key")).otherwise(F.pmod(F.xxhash64("key"), F.lit(tasks))))
        .withColumn("_part", F.when(split, F.pmod(F.xxhash64("content"), F.ceil(F.col("held") / TASK_RUNS))).otherwise(0))
        .groupBy("_split", "_task", "_part").applyInPandas(_shared_windows, "key long, content long, doc long, bits long, window long"),
        "passage-windows",
    )
    open_ = shared.where("window is not null")
    owners = open_.groupBy("window").agg(F.min("doc").alias("owner"))
    late = open_.join(owners, "window").where("owner < doc").select("key", "content", "bits")
    bits = shared.where("window is null").select("key", "content", "bits").union(late).groupBy("key", "content").agg(F.bit_or("bits").alias("bits"))
    judged = firsts.select("key", "content", F.col("doc").alias("first")).join(bits, ["key", "content"], "left")
    whole = F.expr("shiftleft(1L, form % 32) - 1")
    gone = stored(
        runs.where("not copy").join(judged, ["key", "content"]).select("doc", "place", F.when(F.col("doc") > F.col("first"), whole).otherwise(F.col("bits")).alias("bits")).where("bits <> 0")
        .union(runs.where("copy").select("doc", "place", whole.alias("bits")))
        .groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("place", "bits")).alias("places")),
        "passage-places",
    )
    return docs.select("doc_id", "text").join(gone, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", without("text", "places.place", "places.bits").alias("r")).select("doc_id", "r.*")
