"""Pack tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and the cost of attention
within its documents, which is the sum of their squared lengths. Pieces are taken
from the longest down. Each goes to the open sequence that suits it best among
those where it keeps within all three, and opens a new one where there is none.

Tasks pack disjoint shares of the pieces. The sequences that they leave part empty
are then packed anew, as if each were one piece, so that the split into tasks costs
next to nothing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.common import stored

LENGTH = 2048
END = 0  # id after each document
#: How byte-level vocabularies of this kind split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that one task packs, about.
TASK_PIECES = 8192
#: Relative weight of tokens, documents and attention in the choice of a sequence.
WEIGHTS = (1.0, 0.01, 0.01)
#: Sequences that tasks leave with more than this share of tokens aren't packed anew.
FULL = 0.9
PIECES = "doc_id long, piece int, start long, length int, ids binary"


def cut_into_pieces(docs: DataFrame, ranks: str, length: int = LENGTH) -> DataFrame:
    """(doc_id, piece, start, length, ids): each text's token ids and a closing ``END``, in pieces of ``length`` at most.

    ``ranks`` is the file of a byte-level vocabulary, with a token in base64 and its id in
    each line. In ``ids``, an id takes four bytes, the lowest first. Only documents of
    more than ``length`` ids are cut, and of their pieces only the first may be shorter.
    What looks like a special token is ordinary text. A null text is empty, and a null
    doc_id stays. Other columns are ignored.
    """
    with open(ranks, "rb") as lines:
        vocabulary = lines.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        encoding = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        for rows in batches:
            out = []
            for doc, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                ids = np.array([*encoding.encode_ordinary(text or ""), END], "<u4")
                first = (len(ids) - 1) % length + 1
                starts = [0, *range(first, len(ids), length)]
                out += [{"doc_id": doc, "piece": k, "start": a, "length": b - a, "ids": ids[a:b].tobytes()} for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            yield pa.RecordBatch.from_pylist(out, pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int32(), "ids": pa.binary()}))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def best_fit(demands: np.ndarray, capacity: Sequence[int], weights: Sequence[float] = WEIGHTS, rule: str = "norm") -> np.ndarray:
    """Bin of each item, from the most demanding down. ``demands`` has a row per item and a column per capacity.

    Of the bins with room, an item goes to the one that ``rule`` likes best: "norm" wants
    the smallest weighted norm of what is left there, "dot" the largest weighted product
    of demand and room. An item beyond a capacity gets a bin of its own.
    """
    capacity, weights = np.array(capacity), np.array(weights) / np.square(capacity, dtype=float)
    order = np.argsort(-(np.square(demands, dtype=float) @ weights), kind="stable")
    least = np.minimum.accumulate(demands[order][::-1])[::-1]  # of all items still to come
    bins, names, room, opened = np.empty(len(order), np.int64), np.zeros(0, np.int64), np.zeros((0, len(capacity)), np.int64), 0
    for k, item in enumerate(order):
        if k % 64 == 0:
            useful = (room >= least[k]).all(1)
            names, room = names[useful], room[useful]
        left = room - demands[item]
        fits = np.flatnonzero((left >= 0).all(1))
        if len(fits):
            cost = np.square(left[fits], dtype=float) @ weights if rule == "norm" else -(room[fits] @ (demands[item] * weights))
            best = fits[cost.argmin()]
            room[best] = left[best]
            bins[item] = names[best]
        else:
            names, room = np.append(names, opened), np.concatenate((room, [capacity - demands[item]]))
            bins[item], opened = opened, opened + 1
    return bins


def _packed(items: DataFrame, key: str, capacity: Sequence[int], rule: str, name: str) -> DataFrame:
    """``items`` (key, tokens, documents, attention) with ``bin``, a key of one of its members, and ``before``, the tokens ahead in it."""
    def pack(rows: pa.Table) -> pa.Table:
        keys = rows[key].to_numpy()
        tokens = rows["tokens"].to_numpy()
        bins = best_fit(np.stack([rows[c].to_numpy() for c in ("tokens", "documents", "attention")], 1), capacity, rule=rule)
        order = np.argsort(bins, kind="stable")
        heads = np.flatnonzero(np.diff(bins[order], prepend=-1))
        sizes = np.diff([*heads, len(order)])
        ahead = np.cumsum(tokens[order]) - tokens[order]
        return pa.table({key: keys[order], "bin": np.repeat(keys[order][heads], sizes), "before": ahead - np.repeat(ahead[heads], sizes)})

    tasks = items.count() // TASK_PIECES + 1
    return stored(items.groupBy(F.pmod(F.xxhash64(key), F.lit(tasks))).applyInArrow(pack, f"{key} long, bin long, before long"), name)


def pack_pieces(pieces: DataFrame, capacity: Sequence[int] = (LENGTH, LENGTH, LENGTH**2), rule: str = "norm") -> DataFrame:
    """``pieces`` (length, and any other columns) with the sequence that each is in and its offset there.

    ``capacity`` limits a sequence's tokens, documents and sum of squared lengths; by
    default only tokens matter. Adds ``sequence_id`` and ``offset`` and replaces columns
    of these names. Every row is packed, repeated ones too. A piece beyond a capacity has
    a sequence of its own; a null length counts as 0.
    """
    kept = pieces.drop("sequence_id", "offset")
    rows = stored(kept.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    tokens = F.coalesce(F.col("length"), F.lit(0)).cast("long")
    items = rows.select("_piece", tokens.alias("tokens"), F.lit(1).cast("long").alias("documents"), (tokens * tokens).alias("attention"))
    first = _packed(items, "_piece", capacity, rule, "packed-pieces")
    loose = (
        first.join(items, "_piece").groupBy(F.col("bin").alias("_bin")).agg(*[F.sum(c).alias(c) for c in ("tokens", "documents", "attention")])
        .where(F.col("tokens") <= FULL * capacity[0])
    )
    again = _packed(stored(loose, "loose-sequences"), "_bin", capacity, rule, "packed-sequences").select("_bin", F.col("bin").alias("_into"), F.col("before").alias("_ahead"))
    places = first.join(again, F.col("bin") == F.col("_bin"), "left").select(
        F.col("_piece").alias("_of"), F.coalesce("_into", "bin").alias("sequence_id"), (F.col("before") + F.coalesce("_ahead", F.lit(0))).alias("offset")
    )
    return rows.join(places, F.col("_piece") == F.col("_of")).select(*kept.columns, "sequence_id", "offset")
