"""Near-duplicate embeddings: an exact range join by cosine similarity.

On the unit sphere a cosine is a distance. A few vectors serve as pivots, and
each vector lives in the cell of its nearest one. If two close vectors live in
different cells, both lie near the border: by the triangle inequality neither is
further from the plane between the pivots than the join distance. Only such
vectors of two cells are compared.

Where vectors have little structure, most lie near all borders, and each goes to
as many tasks as there are cells. So there are few cells, each as large as a task
can hold, and disk grows with the number of vectors while those cells suffice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.common import stored
from propensa.llm.links import components, join_labels

#: Vectors that a cell holds, about, while there are fewer than ``CELLS``. More vectors fill these cells first, up to ``BLOCK`` times as many in each.
CELL, CELLS, BLOCK = 8192, 4, 32
MAX_PIVOTS = 512
PART, WIDE = 128, 1 << 15  # rows compared with so many others at once


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of length 1."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cells(x: np.ndarray, pivots: np.ndarray, reach: float, earlier: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, lives there) for each vector's own cell and the later ones, or all, that a partner within ``reach`` may live in."""
    square = np.maximum(2 - 2 * x @ pivots.T, 0)
    home = square.argmin(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    near = square - square[np.arange(len(x)), home, None] <= 2 * between * reach + 1e-9
    near &= earlier | (np.arange(len(pivots)) > home[:, None])
    near[np.arange(len(x)), home] = True
    row, cell = np.nonzero(near)
    return row, cell, home[row] == cell


def partners(lives: np.ndarray, chunk: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of rows to compare: each pair of a cell's rows once, if one of them lives there.

    With rows of two chunks, only pairs across them; those within a chunk are met elsewhere.
    """
    here, away = np.flatnonzero(lives), np.flatnonzero(~lives)
    if len(chunk) and chunk.min() < chunk.max():
        second = chunk == chunk.max()
        for left, right in ((here[~second[here]], np.flatnonzero(second)), (away[~second[away]], here[second[here]])):
            yield from ((left[low : low + PART], right) for low in range(0, len(left), PART))
    else:
        yield from ((here[low : low + PART], np.concatenate((here[low:], away))) for low in range(0, len(here), PART))


def first_blocks(sizes: dict[int, int], limit: int) -> dict[int, tuple[int, int]]:
    """(number of its first block, blocks) for each cell; a block has ``limit`` vectors at most, about."""
    blocks, first = {}, 0
    for cell, size in sorted(sizes.items()):
        blocks[cell] = first, -(-size // limit)
        first += blocks[cell][1]
    return blocks


def block_pairs(ids: np.ndarray, row: np.ndarray, cell: np.ndarray, lives: np.ndarray, blocks: dict[int, tuple[int, int]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Block of each vector, and the blocks that it is compared with, from the result of ``cells``."""
    first, count = np.array([blocks.get(c, (0, 0)) for c in cell.tolist()], np.int64).T
    own = first[lives] + (pd.util.hash_array(ids) % count[lives].astype(np.uint64)).astype(np.int64)
    ends = np.cumsum(count)
    others = np.arange(ends[-1]) - np.repeat(ends - count - first, count)
    return own, np.split(others, np.cumsum(np.bincount(row, count, len(ids)).astype(np.int64))[:-1])


def link_vectors(vectors: DataFrame, similarity: float = 0.9, cell: int = CELL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is at least
    ``similarity``. ``n_links`` counts the other rows linked directly and
    ``component_id`` is the smallest vec_id that links lead to, itself included.

    Vectors that are null, empty or zero, or hold a null or a number that isn't
    finite, are linked with nothing. Only vectors of equal length are compared.
    Repeated rows are linked with each other. A null vec_id has a null component,
    is linked with nothing and is kept. Other columns are ignored.
    """
    reach = float(np.sqrt(2 - 2 * similarity))
    usable = F.col("vec_id").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False)) & F.coalesce(
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0), F.lit(False)
    )
    distinct = stored(
        vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")).withColumn("length", F.size("embedding")),
        "vectors",
    )
    pivots = {
        r.length: unit(pd.Series(r.pivots))
        for r in distinct.withColumn("draw", F.xxhash64("first", F.lit(3))).select("length", "draw", "embedding")
        .join(F.broadcast(distinct.groupBy("length").agg(F.count(F.lit(1)).alias("n"))), "length")
        .withColumn("wanted", F.least(F.ceil(F.col("n") / cell), F.greatest(F.lit(CELLS), F.ceil(F.col("n") / (cell * BLOCK))), F.lit(MAX_PIVOTS)))
        .where(F.pmod("draw", F.lit(1 << 40)) < F.lit(float(1 << 40)) * 4 * (F.col("wanted") + 4) / F.col("n"))
        .groupBy("length", "wanted").agg(F.slice(F.transform(F.sort_array(F.collect_list(F.struct("draw", "embedding"))), lambda s: s["embedding"]), 1, F.col("wanted").cast("int")).alias("pivots")).collect()
    }

    def near(rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
        for length, group in rows.groupby("length"):
            x = unit(group["embedding"])
            row, at, lives = cells(x, pivots.get(length, x[:1]), reach, earlier=True)
            yield group, row, length * MAX_PIVOTS + at, lives

    def homes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, _, at, lives in near(rows):
                yield pd.DataFrame({"cell": at[lives]})

    sizes = {r["cell"]: r["count"] for r in distinct.mapInPandas(homes, "cell long").groupBy("cell").count().collect()}
    blocks = first_blocks(sizes, cell * BLOCK)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for group, row, at, lives in near(rows):
                own, others = block_pairs(group["first"].to_numpy(), row, at, lives, blocks)
                yield pd.DataFrame({"own": own, "others": others, "first": group["first"].to_numpy(), "copies": group["copies"].to_numpy(), "embedding": group["embedding"].to_numpy()})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first")
        ids, copies, own = (group[c].to_numpy() for c in ("first", "copies", "own"))
        labels, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        if group["low"].iloc[0] == group["high"].iloc[0] or own.min() < own.max():  # else the other block has no row near this one
            x = unit(group["embedding"])
            for left, others in partners(np.ones(len(ids), bool), own):
                for right in np.split(others, range(WIDE, len(others), WIDE)):
                    i, j = np.nonzero(x[left] @ x[right].T >= similarity)
                    i, j = left[i], right[j]
                    once = (i < j) | (own[i] != own[j])
                    i, j = i[once], j[once]
                    links += (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))).astype(np.int64)
                    join_labels(labels, i, j)
        return pd.DataFrame({"a": ids, "b": ids[labels], "links": links})[links > 0]

    placed = distinct.mapInPandas(place, "own long, others array<long>, first long, copies long, embedding array<float>").select("*", F.explode("others").alias("other")).drop("others")
    tasks = placed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other")
    found = stored(tasks.groupBy("low", "high").applyInPandas(compare, "a long, b long, links long"), "vector-links")
    groups = components(found.select("a", "b"), "vector-groups")
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    by_vector = (
        distinct.join(counts, F.col("first") == F.col("a"), "left").join(groups, F.col("first") == F.col("node"), "left")
        .select(F.col("embedding").alias("_embedding"), F.coalesce("component", "first").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    )
    component = F.coalesce("component", "vec_id")
    key = F.when(usable, F.col("embedding"))
    return vectors.select("vec_id", key.alias("_key")).join(by_vector, F.col("_key") == F.col("_embedding"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )
