"""Hard negatives against a search through all rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from propensa.llm import box_tree, negatives, queries

SCHEMA = "vec_id long, embedding array<float>, label int, size string, slab int, anchor int"


def plain(rows, asks, positives=5, count=3):
    usable = {(i, label, tuple(math.floor(256 * float(x)) for x in v)) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, mine, v in usable:
        if not asks(a):
            continue
        score = lambda w: sum(x * y for x, y in zip(v, w))
        others = sorted((-score(w), i, label) for i, label, w in usable if i != a and len(w) == len(v))
        for p, pid, _ in [o for o in others if o[2] == mine][:positives]:
            fits = [o for o in others if o[2] != mine and 50 * -p <= 100 * -o[0] <= 95 * -p][:count]
            out += [(a, pid, k, i, -p, -s) for k, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def embeddings(seed, n, width=6):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(5, width))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 5] + draw.normal(scale=0.7, size=width)], int(draw.integers(4))) for i in range(n)]
    copies = [(n + i, rows[3][1], i % 3) for i in range(60)]  # one vector many times
    nan, inf = float("nan"), float("inf")
    odd = [(900, None, 1), (950, [nan] * width, 1), (1000, [1.0, None] + [0.0] * (width - 2), 1), (1050, [inf] * width, 2), (1100, [0.0] * width, None), (1150, [0.0] * width, 1), (1200, [1.0, 2.0], 1), (1201, [2.0, 1.0], 1), (1202, [1.5, 1.0], 2), rows[50], (100, rows[7][1], 3), (1250, [], 1), (1251, [], 1), (1252, [], 2)]
    return rows + copies + odd


def test_negatives_equal_a_search_through_all_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SMALL", 100)
    monkeypatch.setattr(negatives, "ANCHORS", 4)
    rows = embeddings(1, 500)
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)
    got = negatives.mine_negatives(df, F.col("vec_id") % 50 == 0).collect()
    expected = plain(rows, lambda i: i % 50 == 0)
    assert len(expected) > 50 and sorted(map(tuple, got)) == expected
    assert negatives.mine_negatives(df.limit(0), F.lit(True)).count() == 0


def test_registered_query_moves_labels(spark, tmp_path):
    rows = [r for r in embeddings(2, 300) if r[0] < 360]
    spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    moved = [(i, v, (label + 1) % 10 if i % 7 == 0 else label) for i, v, label in rows]
    assert sorted(map(tuple, queries.mine_hard_negatives(spark, str(tmp_path)).collect())) == plain(moved, lambda i: i % 50 == 0)


def test_tree_opens_few_boxes_where_vectors_lie_in_groups():
    draw = np.random.default_rng(4)
    vectors = np.floor(256 * (np.repeat(np.eye(8), 500, 0) * 4 + draw.normal(scale=0.1, size=(4000, 8))))
    tree = box_tree.BoxTree(np.arange(4000), np.zeros(4000), vectors, leaf=64)
    opened = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            opened.append(key)
            return super().__getitem__(key)

    tree.points = tree.points.view(Counted)
    found = tree.search(-1, 0, vectors[0], True, np.array([-np.inf]), np.array([np.inf]), 3)[0]
    scores = vectors @ vectors[0]
    assert [i for _, i in found] == sorted(range(4000), key=lambda i: (-scores[i], i))[:3]
    assert sum(isinstance(k, slice) for k in opened) <= 16 < len(box_tree.tiles(vectors, 64)) - 20


def test_tree_finds_what_a_full_search_finds():
    draw = np.random.default_rng(6)
    vectors, labels, ids = draw.integers(-9, 9, (900, 5)).astype(float), draw.integers(0, 4, 900), draw.permutation(900)
    tree = box_tree.BoxTree(ids, labels, vectors, leaf=7)
    low, high = np.array([-np.inf, 0, 40, 500]), np.array([np.inf, 30, 41, 600])
    for row in range(0, 900, 30):
        scores = vectors @ vectors[row]
        for same in (True, False):
            others = [(-s, int(i)) for s, i, label in zip(scores, ids, labels) if (label == labels[row]) == same and i != ids[row]]
            expected = [sorted(o for o in others if a <= -o[0] <= b)[:4] for a, b in zip(low, high)]
            assert tree.search(ids[row], labels[row], vectors[row], same, low, high, 4) == expected
