"""Reproducible sampling: the stratified holdout split and the weighted resample.

Both draw their randomness from a hash of (key, seed[, epoch]), so the result
depends on neither partitioning nor row order, and a rerun gives the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa import config
from propensa.functions.counts import count_leading
from propensa.operators.ranking import kth_keys

HASH_BITS = 52  # fits a double exactly, so quantile sketches see exact values


def key_hash(key: Column, *salt) -> Column:
    """Non-negative 52-bit hash of ``key`` and ``salt`` values."""
    h = F.xxhash64(key, *[F.lit(s) for s in salt])
    return F.abs(h % F.lit(1 << HASH_BITS)).cast("bigint")


def uniform(key: Column, *salt) -> Column:
    """Pseudo-random number in [0, 1) from a hash of ``key`` and ``salt``."""
    return key_hash(key, *salt).cast("double") / float(1 << HASH_BITS)


def holdout_count(n: int, fraction: float) -> int:
    """round(fraction * n) with halves rounded up."""
    return int(math.floor(fraction * n + 0.5))


def stratified_split(df: DataFrame, label: str = "label", key: str = "customer_unique_id",
                     fraction: float = config.HOLDOUT_FRACTION, seed: int = config.SEED) -> DataFrame:
    """Add ``split`` ('train' / 'holdout'): exactly round(fraction * n_c) holdout rows per class.

    Rows are ordered within their class by a seeded hash of the key (ties by
    key); the first ones form the holdout. The cut is found with exact
    distributed order statistics, never by sorting a class in one task.
    """
    h = key_hash(F.col(key), seed)
    hashed = df.withColumn("_h", h)
    counts = {r[label]: r["count"] for r in hashed.groupBy(label).count().collect()}
    cond = F.lit(False)
    for cls, n in counts.items():
        k = holdout_count(n, fraction)
        in_class = F.col(label).isNull() if cls is None else (F.col(label) == F.lit(cls))
        if k <= 0:
            continue
        if k >= n:
            cond = cond | in_class
            continue
        cut_v, cut_key = kth_keys(hashed.filter(in_class), "_h", key, k, n)
        below = (F.col("_h").cast("double") < F.lit(cut_v)) | (
            (F.col("_h").cast("double") == F.lit(cut_v)) & (F.col(key) < F.lit(cut_key)))
        cond = cond | (in_class & below)
    return hashed.withColumn(
        "split", F.when(cond, F.lit("holdout")).otherwise(F.lit("train"))).drop("_h")


#: Largest expected count of a single draw; larger ones are sums of several draws, since exp(-745) is 0.
MAX_DRAW = 500


def poisson_count(lam: float, draw: str, key: Column, seed: int, epoch: int) -> Column:
    """A Poisson(lam) count for each row, from hashes of its key; the column ``draw`` holds the first, ``uniform(key, seed, epoch)``."""
    draws = max(1, math.ceil(lam / MAX_DRAW))
    cdf = poisson_cdf(lam / draws)
    count = count_leading(cdf, f"{{}} <= {draw}").cast("bigint")
    if draws == 1:
        return count
    more, steps = F.sequence(F.lit(2), F.lit(draws)), F.array(*[F.lit(c) for c in cdf])
    return F.aggregate(more, count, lambda n, k: n + F.size(F.filter(steps, lambda c: c <= uniform(key, seed, epoch, k))))


def poisson_cdf(lam: float, tail: float = 1e-15) -> list[float]:
    """Cumulative Poisson(lam) probabilities up to where the tail is negligible."""
    if lam <= 0:
        return [1.0]
    out, p, k = [], math.exp(-lam), 0
    acc = 0.0
    limit = int(lam + 12 * math.sqrt(lam) + 30)
    while k <= limit:
        acc += p
        out.append(acc)
        if acc >= 1.0 - tail and k > lam:
            break
        k += 1
        p *= lam / k
    return out


def weighted_resample(train: DataFrame, pos_weight: float, seed: int, epoch: int,
                      label: str = "label", key: str = "customer_unique_id",
                      counts: dict | None = None) -> DataFrame:
    """Add ``copies``: how often each row is drawn in one epoch's weighted sample.

    A row of weight w is drawn Poisson(n * w / sum(w)) times (positives weigh
    ``pos_weight``, negatives 1), so the sample has about n rows. The count is
    the Poisson quantile of a hashed uniform, found by counting the cumulative
    probabilities below it. Needs the per-class row counts of the input
    (computed here unless given).
    """
    if counts is None:
        counts = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    n = sum(counts.values())
    pos, neg = counts.get(1, 0), n - counts.get(1, 0)
    total_w = pos * pos_weight + neg
    lam_pos = n * pos_weight / total_w if total_w else 0.0
    lam_neg = n / total_w if total_w else 0.0
    count = lambda lam: poisson_count(lam, "_draw", F.col(key), seed, epoch)
    drawn = train.withColumn("_draw", uniform(F.col(key), seed, epoch))  # a column of its own, so that a row is hashed once
    return drawn.withColumn("copies", F.when(F.col(label) == 1, count(lam_pos)).otherwise(count(lam_neg))).drop("_draw")
