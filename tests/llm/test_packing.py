"""Packing: token ids against another tokenizer, whole results, and fill of the sequences.

The texts are made up for the tests. ``TOKENIZER_DIR`` names the folder of vocabularies.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from propensa.llm import packing, queries

CAPACITY = (100, 4, 5000)


def first_fit(lengths) -> int:
    """Sequences that the pieces need if each, from the longest down, goes to the first with room."""
    room = []
    for n in sorted(lengths, reverse=True):
        at = next((k for k, r in enumerate(room) if r >= n), None)
        if at is None:
            room.append(2048 - n)
        else:
            room[at] -= n
    return len(room)


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_ids_pieces_and_places_of_documents(spark, tmp_path, folder):
    draw = random.Random(3)
    odd = ["", None, "<|endoftext|> x", "a" * 50_000, " \n\t  \x85\x1c é", "中文字" * 900, "it's 12 o'clock!\n\n  Да", "b " * 2047, "b " * 2046, "b " * 4095]
    texts = odd + [" ".join(draw.choices(["lorem", "ipsum,", "Δx", "42", "\n"], k=draw.randrange(900))) for _ in range(80)]
    rows = [(None if i == 20 else i, t, 5, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, piece int, offset string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    got = queries.pack_documents(spark, str(tmp_path)).toPandas()
    expected = []
    for doc, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        cuts = [0, *range(len(ids) - (len(ids) - 1) // 2048 * 2048, len(ids), 2048), len(ids)]
        expected += [(doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    as_rows = lambda f: sorted(((None if d != d else d, *r) for d, *r in f), key=repr)
    assert as_rows(got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False)) == as_rows(expected)
    for _, members in got.groupby("sequence_id"):
        members = members.sort_values("offset")
        assert members["offset"].tolist() == [0, *members["length"].cumsum()[:-1]] and members["length"].sum() <= 2048
    assert got["sequence_id"].nunique() <= first_fit(got["length"])


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds_over_several_tasks(spark, monkeypatch, rule):
    monkeypatch.setattr(packing, "TASK_PIECES", 50)
    draw = random.Random(5)
    lengths = [draw.choice([3, 20, 45, 70, 100]) for _ in range(400)] + [None, 0, 130]
    pieces = spark.createDataFrame([(7, n, "old") for n in lengths], "doc_id long, length int, offset string")
    got = packing.pack_pieces(pieces, CAPACITY, rule).toPandas().fillna({"length": 0})
    assert sorted(got["length"]) == sorted(n or 0 for n in lengths)
    sizes = got.assign(square=got["length"] ** 2).groupby("sequence_id").agg(tokens=("length", "sum"), documents=("length", "size"), attention=("square", "sum"))
    beyond = sizes[(sizes > CAPACITY).any(axis=1)]
    assert beyond["documents"].tolist() == [1] * sum((n or 0) in (100, 130) for n in lengths)
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def test_best_fit_chooses_by_rule():
    demands = np.array([[60, 1], [50, 1], [40, 1], [10, 1]])
    assert packing.best_fit(demands, (100, 9), (1, 0)).tolist() == [0, 1, 0, 1]
    assert packing.best_fit(demands[[0, 1, 3]], (100, 9), (1, 0)).tolist() == [0, 1, 0]
    assert packing.best_fit(demands[[0, 1, 3]], (100, 9), (1, 0), "dot").tolist() == [0, 1, 1]
    assert packing.best_fit(demands, (100, 1), (1, 0)).tolist() == [0, 1, 2, 3]
    assert len(packing.best_fit(demands[:0], (100, 1), (1, 0))) == 0
