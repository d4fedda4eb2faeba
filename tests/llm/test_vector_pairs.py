"""Which rows of a cell are compared."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd

from propensa.llm.vectors import block_pairs, cells, first_blocks, partners, unit


def test_each_pair_is_compared_once_over_all_cells():
    draw = np.random.default_rng(1)
    x = unit(pd.Series(list(draw.normal(size=(300, 64)))))
    row, cell, lives = cells(x, x[:5], reach=np.sqrt(0.2))
    compared: Counter = Counter()
    for c in range(5):
        for low in range(3):
            for high in range(low, 3):
                task = np.flatnonzero((cell == c) & np.isin(row % 3, (low, high)))
                for left, right in partners(lives[task], row[task] % 3):
                    compared.update({tuple(sorted((row[task[i]], row[task[j]]))) for i in left for j in right if i != j})
    assert max(compared.values()) == 1
    near = np.argwhere(np.triu(x @ x.T, 1) >= 0.9)
    assert {tuple(pair) for pair in near} <= set(compared)


def test_each_pair_of_close_vectors_meets_in_one_task_and_no_vector_in_more_than_the_blocks():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(60, 16))
    x = unit(pd.Series(list(np.repeat(centres, 10, 0) + draw.normal(scale=0.2, size=(600, 16)))))
    row, cell, lives = cells(x, x[::150], np.sqrt(0.2), earlier=True)
    blocks = first_blocks({int(c): int(n) for c, n in zip(*np.unique(cell[lives], return_counts=True))}, 100)
    own, others = block_pairs(np.arange(600), row, cell, lives, blocks)
    n_blocks = sum(count for _, count in blocks.values())
    assert len(blocks) < n_blocks < 600 // 100 + 5
    tasks = [{tuple(sorted((int(mine), int(other)))) for other in found} for mine, found in zip(own, others)]
    assert all(len(t) == len(found) <= n_blocks for t, found in zip(tasks, others))
    near = np.argwhere(np.triu(x @ x.T, 1) >= 0.9)
    assert len(near) > 1000
    for i, j in near:
        assert tuple(sorted((int(own[i]), int(own[j])))) in tasks[i] & tasks[j]
