"""Which measures drove a score: integrated gradients of the network, in batches.

Each input's share of the way from a baseline to the person is its change times the
logit's derivative by it, averaged over the straight line between the two.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa import config
from propensa.operators import network as nn

STEPS = 128
BATCH = 2048  # people whose gradients are held at once


def contributions(params: nn.Params, x: np.ndarray, baseline: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Contribution of each network input (embedded region included) for each row of ``x``."""
    layers = nn.fold_batch_norm(params, config.BN_EPS)
    change, total = x - baseline, np.zeros_like(x)
    for step in range(steps):
        h, active = baseline + (step + 0.5) / steps * change, []
        for weights, bias in layers:
            h = np.maximum(h @ weights.T + bias, 0)
            active.append(h > 0)
        slope = np.broadcast_to(params["Wo"], (len(x), params["Wo"].shape[1]))
        for (weights, _), on in zip(reversed(layers), reversed(active)):
            slope = (slope * on) @ weights
        total += slope
    return change * total / steps


def with_contributions(df: DataFrame, params: nn.Params, baseline_region: int, names: list[str], features: str = "features", region: str = "region_encoded") -> DataFrame:
    """Adds ``baseline_logit``, ``contributions`` (the features, then the region as a whole) and ``main_factor``.

    The baseline has all scaled features at 0 and the region ``baseline_region``.
    """
    width = len(names) - 1
    start = np.concatenate([np.zeros(width), params["emb"][baseline_region]])
    bc = df.sparkSession.sparkContext.broadcast((params, start))

    @F.pandas_udf("array<double>")
    def explain(feat: pd.Series, at: pd.Series) -> pd.Series:
        weights, base = bc.value
        out: list[list[float]] = []
        for low in range(0, len(feat), BATCH):
            x = np.concatenate([np.stack(feat.iloc[low : low + BATCH].to_numpy()), weights["emb"][at.iloc[low : low + BATCH].to_numpy(np.int64)]], axis=1)
            found = contributions(weights, x, base)
            out += np.column_stack([found[:, :width], found[:, width:].sum(axis=1)]).tolist()
        return pd.Series(out, dtype=object)

    largest: Column = F.array_position("contributions", F.array_max("contributions")).cast("int")
    logit = float(nn.logits(params, np.zeros((1, width)), np.array([baseline_region]))[0])
    return (
        df.withColumn("baseline_logit", F.lit(logit)).withColumn("contributions", explain(features, region))
        .withColumn("main_factor", F.element_at(F.array(*map(F.lit, names)), largest))
    )
