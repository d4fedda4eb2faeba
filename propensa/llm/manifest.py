"""Merkle manifest of a dataset: digests of rows, of groups of rows and of the whole.

Each group's rows, in order, are the leaves of a tree, and the groups' roots are
the leaves of the tree above. A parent is the digest of its children's digests.
While it is made, the hash state before each child is kept. To see what a changed
row makes of the root, the state before it is resumed with the row's new digest and
the siblings to its right; what lies to its left is never read again.

Leaves are numbered by range sorting. Each stretch of ``FANOUT ** LEVELS`` leaves is
reduced in one task, then the tops of the stretches likewise, so that a group of any
size takes a few passes, of which all but the first are small.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.common import stored
from propensa.llm.hash_states import START, absorb, finish, from_text, to_bytes

FANOUT, LEVELS = 2, 12
NODES = "tree string, place long, of long, digest string"
PATH = "tree string, place long, path array<struct<state:binary,left:binary,right:binary>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value's size in bytes, a colon and the value; a minus sign for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


@dataclass
class Level:
    """Children of one level of a tree, with the hash states that their parents keep."""

    nodes: np.ndarray  # (16, children)
    before: np.ndarray  # (slots, 8, parents): state before the child in each slot
    held: np.ndarray  # children of each parent

    def siblings(self, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Places to the left and to the right of ``at`` under the same parent."""
        first = at - at % len(self.before)
        return np.arange(first, at), np.arange(at + 1, first + self.held[at // len(self.before)])

    def fold(self, at: np.ndarray, replacement: np.ndarray) -> np.ndarray:
        """Parents' digests, each with the child ``at`` replaced."""
        parent, slot = np.divmod(at, len(self.before))
        state = absorb(self.before[slot, :, parent].T, replacement)
        for step in range(1, len(self.before)):
            more = np.flatnonzero(slot + step < self.held[parent])
            if len(more):
                state[:, more] = absorb(state[:, more], self.nodes[:, at[more] + step])
        return finish(state, self.held[parent])


def climb(nodes: np.ndarray, levels: int | None, fanout: int) -> tuple[list[Level], np.ndarray]:
    """The levels above ``nodes`` and their top; without ``levels``, until one node is left."""
    out: list[Level] = []
    while nodes.shape[1] > 1 if levels is None else len(out) < levels:
        n = nodes.shape[1]
        held = np.minimum(n - np.arange(0, n, fanout), fanout)
        state, before = np.repeat(START, len(held), 1), []
        for slot in range(fanout):
            before.append(state)
            children = nodes[:, slot::fanout]
            if children.shape[1]:
                state = np.concatenate((absorb(state[:, : children.shape[1]], children), state[:, children.shape[1] :]), 1)
        out.append(Level(nodes, np.stack(before), held))
        nodes = finish(state, held)
    return out, nodes


def _stretch(rows: pd.DataFrame, levels: int, fanout: int) -> tuple[pd.DataFrame, list[Level], np.ndarray]:
    """A stretch's rows in order, and what is above them. A tree that fits in one stretch ends in its root."""
    rows = rows.sort_values("place")
    return rows, *climb(from_text("".join(rows["digest"]).encode()), None if rows["of"].iloc[0] <= fanout**levels else levels, fanout)


def in_order(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, from 0 in its tree, and ``of``, the tree's size. No tree is sorted in one task."""
    by = [tree, *order]
    ranged = stored(
        rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "manifest-order"
    )
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part", tree).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    shifts = parts.select("_part", tree, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("of"))
    return ranged.join(shifts, ["_part", tree]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def layers(leaves: DataFrame, levels: int, fanout: int) -> list[DataFrame]:
    """``leaves`` (``NODES``) and the tops of their stretches, up to one node for each tree."""
    size = fanout**levels

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows, _, node = _stretch(rows, levels, fanout)
        first = rows.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["place"] // size], "of": [-(-first["of"] // size)], "digest": [to_bytes(node)[0].decode()]})

    out = [leaves]
    while (out[-1].agg(F.max("of")).first()[0] or 0) > 1:
        out.append(stored(out[-1].select("tree", "place", "of", "digest").groupBy("tree", F.floor(F.col("place") / size)).applyInPandas(top, NODES), "manifest-nodes"))
    return out


def paths(nodes: DataFrame, above: DataFrame, levels: int, fanout: int) -> DataFrame:
    """For each of ``nodes`` the way to the root: state before it and siblings on either side, level by level."""
    def trace(rows: pd.DataFrame, higher: pd.DataFrame) -> pd.DataFrame:
        rows, inner, _ = _stretch(rows, levels, fanout)
        rest, out = list(higher["path"].iloc[0]) if len(higher) else [], []
        for at in range(len(rows)):
            path = []
            for level in inner:
                left, right = (b"".join(to_bytes(level.nodes[:, side])) for side in level.siblings(at))
                path.append({"state": to_bytes(level.before[at % fanout, :, at // fanout, None])[0], "left": left, "right": right})
                at //= fanout
            out.append(path + rest)
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "path": out})

    block = F.floor(F.col("place") / fanout**levels)
    return stored(nodes.groupBy("tree", block).cogroup(above.groupBy("tree", F.col("place").cast("long"))).applyInPandas(trace, PATH), "manifest-paths")


def verify(rows: DataFrame, group: str, order: str, levels: int = LEVELS, fanout: int = FANOUT) -> DataFrame:
    """Each of ``rows`` (``group``, ``order``, leaf, current) with its proof, folded anew to the root.

    ``leaf`` is the digest that the manifest holds and ``current`` the row's digest now,
    null if it hasn't changed.
    Returns ``order``, leaf, subroot (of the row's group), root, proof_sha256 (digest of
    all siblings on the way up, left before right) and folded_root: the root if only this
    row were as it is now.

    Groups are ordered by their bytes and a null group comes first; so does a null
    ``order``. Rows that are equal in ``order`` are ordered by their digests, and
    repeated rows are leaves of their own. An empty table gives an empty result.
    Other columns are ignored.
    """
    size = fanout**levels
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    named = stored(rows.select(tree.alias("tree"), F.col(order).alias("_order"), F.col("leaf").alias("digest"), F.coalesce("current", "leaf").alias("current")), "manifest-rows")
    leaves = stored(in_order(named, "tree", "_order", "digest", "current"), "manifest-leaves")
    lower = layers(leaves, levels, fanout)
    # One row for each group.
    groups = stored(
        lower[-1].select(F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"), F.count(F.lit(1)).over(Window.partitionBy()).alias("of"), "digest", F.col("tree").alias("name")), "manifest-groups"
    )
    upper = layers(groups, levels, fanout)
    root = (upper[-1].first() or {"digest": None})["digest"]
    above = rows.sparkSession.createDataFrame([], PATH)
    for nodes in reversed(upper[:-1] or upper):
        above = paths(nodes.select("tree", "place", "of", "digest"), above, levels, fanout)
    above = groups.select("place", "name").join(above, "place").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path")
    for nodes in reversed(lower[1:-1]):
        above = paths(nodes, above, levels, fanout)

    def fold(rows: pd.DataFrame, higher: pd.DataFrame) -> pd.DataFrame:
        rows, inner, _ = _stretch(rows, levels, fanout)
        rest = list(higher["path"].iloc[0])
        upper = b"".join(step["left"] + step["right"] for step in rest)
        at, now = np.arange(len(rows)), from_text("".join(rows["current"]).encode())
        beside, there = [], []
        for level in inner:
            slot = at % fanout
            for step in range(1, fanout):  # the other slots, from the left
                other = np.where(step <= slot, step - 1, step)
                there.append(other < level.held[at // fanout])
                beside.append(level.nodes[:, np.where(there[-1], at - slot + other, 0)].T)
            now = level.fold(at, now)
            at = at // fanout
        siblings = (np.stack(beside, 1) if beside else np.zeros((len(rows), 0, 16))).astype(">u4")
        present = np.stack(there, 1) if there else np.zeros((len(rows), 0), bool)
        proofs = [sha256(s[p].tobytes() + upper).hexdigest() for s, p in zip(siblings, present)]
        now, back = np.unique(now, axis=1, return_inverse=True)  # most stretches come out as they were
        for step in rest:
            state = absorb(np.frombuffer(step["state"], ">u4").astype(np.uint32)[:, None], now)
            right = from_text(step["right"])
            for k in range(right.shape[1]):
                state = absorb(state, right[:, k, None])
            now = finish(state, len(step["left"]) // 64 + 1 + right.shape[1])
        folded = np.array([d.decode() for d in to_bytes(now)], object)[back.ravel()]
        return pd.DataFrame({"_tree": rows["tree"], "_order": rows["_order"], "leaf": rows["digest"], "proof_sha256": proofs, "folded_root": folded})

    kind = rows.schema[order].dataType.simpleString()
    folded = leaves.groupBy("tree", F.floor(F.col("place") / size)).cogroup(above.groupBy("tree", "place")).applyInPandas(
        fold, f"_tree string, _order {kind}, leaf string, proof_sha256 string, folded_root string"
    )
    tops = groups.select(F.col("name").alias("_tree"), F.col("digest").alias("subroot"))
    return folded.join(tops, "_tree").select(F.col("_order").alias(order), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root")
