"""R-tree over labelled vectors, packed by sorting, for searches by inner product.

A node's box bounds its vectors in each coordinate, and so their inner product with
any other vector: each coordinate adds an interval.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

LEAF, CHILDREN = 512, 16


def tiles(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Row numbers of ``points`` in tiles of ``leaf`` at most: sorted and cut by one coordinate after the other."""
    parts = [np.arange(len(points))]
    for column in range(points.shape[1]):
        pages = -(-max(map(len, parts)) // leaf)
        if pages < 2:
            break
        slices = int(np.ceil(pages ** (1 / (points.shape[1] - column)) - 1e-9))
        size = -(-pages // slices) * leaf
        parts = [cut for p in parts for cut in np.split(p[np.argsort(points[p, column], kind="stable")], range(size, len(p), size))]
    return parts


class BoxTree:
    """Vectors with a label and an id each. The label is the first coordinate of every box, and weighs nothing in products."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        points = np.column_stack((labels, vectors))
        parts = tiles(points, leaf)
        order = np.concatenate(parts)
        self.ids, self.points = ids[order], points[order]
        starts = np.cumsum([0, *map(len, parts)])
        low, high = np.minimum.reduceat(self.points, starts[:-1]), np.maximum.reduceat(self.points, starts[:-1])
        self.levels = [(starts, low, high)]
        while len(low) > 1:
            starts = np.append(np.arange(0, len(low), CHILDREN), len(low))
            low, high = np.minimum.reduceat(low, starts[:-1]), np.maximum.reduceat(high, starts[:-1])
            self.levels.append((starts, low, high))

    def search(self, own: int, label: int, vector: np.ndarray, same: bool, lowest: np.ndarray, highest: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
        """For each score window the ``k`` best (-score, id), ties by id, among rows of the ``same`` label or of all others.

        Rows with the id ``own`` don't count. The node with the highest possible score is
        opened first. Boxes outside all windows, or strictly below the worst of ``k``
        results in hand, are never opened.
        """
        up, down = np.append(0, np.maximum(vector, 0)), np.append(0, np.minimum(vector, 0))
        found: list[list[tuple[float, int]]] = [[] for _ in lowest]
        floor, queue = lowest.copy(), []

        def add(level: int, first: int, last: int) -> None:
            _, low, high = self.levels[level]
            low, high = low[first:last], high[first:last]
            most, least = high @ up + low @ down, low @ up + high @ down
            fits = (low[:, 0] <= label) & (label <= high[:, 0]) if same else (low[:, 0] != label) | (high[:, 0] != label)
            fits &= ((most[:, None] >= floor) & (least[:, None] <= highest)).any(1)
            for node in np.flatnonzero(fits):
                heappush(queue, (-most[node], level, first + int(node)))

        add(len(self.levels) - 1, 0, 1)
        while queue and -queue[0][0] >= floor.min():
            _, level, node = heappop(queue)
            first, last = self.levels[level][0][node : node + 2]
            if level:
                add(level - 1, first, last)
                continue
            points, ids = self.points[first:last], self.ids[first:last]
            scores = points @ (up + down)
            useful = np.flatnonzero((scores >= floor.min()) & (scores <= highest.max()) & ((points[:, 0] == label) == same) & (ids != own))
            scores, ids = scores[useful], ids[useful]
            for w in range(len(found)) if len(useful) else ():
                inside = np.flatnonzero((scores >= floor[w]) & (scores <= highest[w]))
                if len(inside):
                    inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
                    found[w] = sorted(found[w] + list(zip((-scores[inside]).tolist(), ids[inside].tolist())))[:k]
                    if len(found[w]) == k:
                        floor[w] = -found[w][-1][0]
        return found
