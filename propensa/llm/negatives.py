"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that score almost as high.

Rows are range-sorted by label and first coordinate into slabs, the first step of
packing an R-tree by sorting. Each task builds the tree of one slab and searches it
for a block of anchors. What the slabs find is then ranked for each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.box_tree import BoxTree
from propensa.llm.common import stored

#: Rows of a slab: a ``SHARES``-th of all, within these limits.
SMALL, LARGE, SHARES = 4096, 1 << 18, 64
ANCHORS = 1 << 15  # searched by one task
POSITIVES, NEGATIVES = 5, 3
FOUND = "anchor long, window int, found_id long, score long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def search(slabs: DataFrame, anchors: DataFrame, same: bool, k: int, name: str) -> DataFrame:
    """(anchor, window, found_id, score, rank): the ``k`` best rows in each score window of each anchor.

    ``anchors`` has the columns anchor, vec_id, label, vector, size, block, and windows, an
    array of (low, high). Rows must have the anchor's label if ``same``, else another.
    """
    def best(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(asked):
            width = rows["size"][0].as_py()
            tree, vectors = BoxTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)), _matrix(asked["vector"], width)
            for vector, anchor, own, label, windows in zip(vectors, *(asked[c].to_pylist() for c in ("anchor", "vec_id", "label", "windows"))):
                low, high = (np.array([w[side] for w in windows], float) for side in ("low", "high"))
                for w, found in enumerate(tree.search(own, label, vector, same, low, high, k)):
                    out += [{"anchor": anchor, "window": w, "found_id": i, "score": int(-s)} for s, i in found]
        return pa.Table.from_pylist(out, pa.schema({"anchor": pa.int64(), "window": pa.int32(), "found_id": pa.int64(), "score": pa.int64()}))

    shared = ["size", "label"] if same else ["size"]
    asked = anchors.join(slabs.select("slab", *shared).distinct(), shared)
    each = slabs.join(anchors.select("size", "block").distinct(), "size")
    task = ["slab", "size", "block"]
    asked = asked.select("anchor", "vec_id", "label", "vector", "windows", *[F.col(c).alias(f"for_{c}") for c in task])
    found = each.groupBy(*task).cogroup(asked.groupBy(*[f"for_{c}" for c in task])).applyInArrow(best, FOUND)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found_id")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), name)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, share: tuple[int, int] = (50, 95)) -> DataFrame:
    """Negatives for each anchor and positive among ``vectors`` (vec_id, label, embedding); ``anchors`` is a condition on these columns.

    Components count as 256 times their value, rounded down, and a score is the inner
    product with the anchor. An anchor's ``positives`` are the best rows of its label.
    For each, the ``negatives`` best rows of other labels are returned whose score is
    between the two percentages in ``share`` of the positive's. Of equal scores the
    smaller vec_id comes first.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Rows
    with a null, or with a component that is null or not finite, take no part. Repeated rows
    count once, and no row is compared with another of its own vec_id. Only vectors of
    equal length are compared. Scores are exact up to 2 ** 53. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = stored(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector"), anchors.alias("asks")).distinct(),
        "scaled-vectors",
    )
    total = rows.count()
    slab = min(max(total // SHARES, SMALL), LARGE)
    size = F.size("vector").alias("size")
    slabs = stored(
        rows.select("*", size).repartitionByRange(total // slab + 1, "size", "label", F.get("vector", F.lit(0)), "vec_id").withColumn("slab", F.spark_partition_id()), "vector-slabs"
    )
    asking = stored(slabs.where("asks").drop("slab", "asks").withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    asking = asking.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(asking.count() // ANCHORS + 1)))
    slabs = slabs.drop("asks")

    window = lambda low, high: F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))
    near = search(slabs, asking.withColumn("windows", F.array(window(F.lit("-Infinity"), F.lit("Infinity")))), True, positives, "positives")
    ranked = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near"))
    windows = F.transform("near", lambda p: window(p["score"] * share[0] / 100, p["score"] * share[1] / 100))
    far = search(slabs, asking.join(ranked.select("anchor", windows.alias("windows")), "anchor"), False, negatives, "negatives")
    pairs = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        far.join(pairs, ["anchor", "window"]).join(asking.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
