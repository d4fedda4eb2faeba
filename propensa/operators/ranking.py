"""Exact order statistics without a global sort or a single-task buffer.

Spark's exact ``percentile`` keeps every value of a group in one buffer, and a
window without a partition key runs in one task. Both fail at scale. These
helpers find exact k-th values in three distributed passes instead:

1. ``approxQuantile`` (a mergeable sketch) brackets each wanted rank between
   two values whose ranks are guaranteed to lie below and above it;
2. one aggregation counts the rows under the lower bound;
3. the rows inside the bracket are reduced to (value, count) pairs and
   brought back; their number is bounded by the sketch's rank error, not by
   the data, and ties collapse into one pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows the bracket may hold at most (about 6 * eps * n by construction).
BRACKET_ROWS = 60_000


def _rank_error(n: int) -> float:
    return min(0.01, max(1e-7, BRACKET_ROWS / (6.0 * max(n, 1))))


def kth_values(df: DataFrame, col: str, ranks: list[int], n: int | None = None) -> list[float]:
    """Exact values at 0-based ``ranks`` of the non-null ``col`` sorted ascending."""
    data = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    if n is None:
        n = data.count()
    if n == 0:
        return [None for _ in ranks]
    eps = _rank_error(n)
    probs = []
    for k in ranks:
        q = (k + 0.5) / n
        probs += [max(0.0, q - 2 * eps), min(1.0, q + 2 * eps)]
    bounds = data.approxQuantile("v", probs, eps)
    out = []
    for i, k in enumerate(ranks):
        lo, hi = bounds[2 * i], bounds[2 * i + 1]
        if probs[2 * i] == 0.0:
            lo = float("-inf")
        if probs[2 * i + 1] == 1.0:
            hi = float("inf")
        stats = data.agg(F.count_if(F.col("v") < lo).alias("below")).first()
        below = stats["below"]
        pairs = (
            data.filter((F.col("v") >= lo) & (F.col("v") <= hi))
            .groupBy("v").count().orderBy("v").collect()
        )
        seen = below
        value = None
        for row in pairs:
            seen += row["count"]
            if seen > k:
                value = row["v"]
                break
        if value is None:
            raise RuntimeError("rank bracket missed its target; the quantile sketch is inconsistent")
        out.append(value)
    return out


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median, the mean of the two middle values for an even count."""
    n = df.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    lo_rank, hi_rank = (n - 1) // 2, n // 2
    lo, hi = kth_values(df, col, [lo_rank, hi_rank], n)
    return (lo + hi) / 2.0


def kth_keys(df: DataFrame, value_col: str, key_col: str, k: int, n: int) -> tuple[float, str] | None:
    """The (value, key) pair at 0-based rank ``k`` in (value, key) order.

    ``value_col`` must be numeric and exactly representable as a double;
    ``key_col`` breaks ties. Used to cut a hash-ordered table at an exact row
    count. Returns None when ``k >= n`` (every row is below the cut).
    """
    if k >= n:
        return None
    data = df.select(F.col(value_col).cast("double").alias("v"), F.col(key_col).alias("key"))
    eps = _rank_error(n)
    q = (k + 0.5) / n
    plo, phi = max(0.0, q - 2 * eps), min(1.0, q + 2 * eps)
    lo, hi = data.approxQuantile("v", [plo, phi], eps)
    if plo == 0.0:
        lo = float("-inf")
    if phi == 1.0:
        hi = float("inf")
    below = data.agg(F.count_if(F.col("v") < lo).alias("below")).first()["below"]
    rows = (
        data.filter((F.col("v") >= lo) & (F.col("v") <= hi))
        .orderBy("v", "key").collect()
    )
    idx = k - below
    if idx < 0 or idx >= len(rows):
        raise RuntimeError("rank bracket missed its target; the quantile sketch is inconsistent")
    return rows[idx]["v"], rows[idx]["key"]
