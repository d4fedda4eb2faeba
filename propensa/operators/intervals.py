"""Intervals for quality figures by bootstrap.

A random sample holds each person a Poisson number of times, so a set of people who
are equal for the figures can be drawn at once. Negatives whose scores lie between
those of the same two positives are equal. That leaves few sets where positives are
rare; where there are more than ``CUTS``, quantiles of their scores separate the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa import config

CUTS = 5000
SAMPLES = 1000
METRICS = ("average_precision", "roc_auc", "precision_pos", "recall_pos")


def figures(positives: np.ndarray, negatives: np.ndarray, chosen: np.ndarray) -> tuple[float | None, ...]:
    """The ``METRICS`` for sets of people in ascending order of score; ``chosen`` sets reach the threshold."""
    ones, zeros = positives[::-1], negatives[::-1]
    p, n, found = ones.sum(), zeros.sum(), np.cumsum(ones)
    if not p:
        return None, None, 0.0, 0.0
    reached = np.maximum(found + np.cumsum(zeros), 1)
    tp, contacted = positives[chosen].sum(), (positives + negatives)[chosen].sum()
    return (ones * found / reached).sum() / p, (zeros * (found - ones / 2)).sum() / (p * n) if n else None, tp / max(contacted, 1), tp / p


def metric_intervals(predictions: DataFrame, samples: int = SAMPLES, seed: int = config.SEED, threshold: float = config.CREDIT_THRESHOLD) -> DataFrame:
    """(metric, estimate, low, high, positives, rows) of ``predictions`` (label, probability), with 95% intervals.

    The same rows and seed give the same intervals. A metric that the input doesn't
    define is null, like its interval; samples that don't define it are left out.
    """
    spark = predictions.sparkSession
    known = predictions.where(F.col("label").isNotNull() & F.col("probability").isNotNull())
    points = ", ".join(f"{k / CUTS}D" for k in range(CUTS + 1))  # as text, since thousands of literal columns take seconds to make
    cuts = known.where("label = 1").agg(F.expr(f"percentile_approx(probability, array({points}), {10 * CUTS})").alias("cuts")).first()["cuts"] or []
    edges = np.unique([*cuts, threshold])

    @F.pandas_udf("int")
    def place(scores: pd.Series) -> pd.Series:
        """Even for scores between two edges, odd for those that equal one."""
        return pd.Series(np.searchsorted(edges, scores, "left") + np.searchsorted(edges, scores, "right"), dtype="int32")

    sets = known.groupBy(place("probability").alias("place")).agg(F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros")).orderBy("place").toPandas()
    ones, zeros = sets["ones"].to_numpy(), sets["zeros"].to_numpy()
    chosen = sets["place"].to_numpy() > 2 * np.searchsorted(edges, threshold)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            drawn = []
            for number in rows["id"]:
                random = np.random.default_rng([seed, number])
                drawn.append(figures(random.poisson(ones), random.poisson(zeros), chosen))
            yield pd.DataFrame(drawn, columns=METRICS, dtype=float)

    bounds = spark.range(samples).mapInPandas(draw, ", ".join(f"{m} double" for m in METRICS)).select([F.when(~F.isnan(m), F.col(m)).alias(m) for m in METRICS])
    limits = bounds.agg(*[F.percentile(m, [0.025, 0.975]).alias(m) for m in METRICS]).first()
    estimates = figures(ones, zeros, chosen)
    rows = [(m, None if e is None else float(e), *((limits[m] or (None, None)) if e is not None else (None, None)), int(ones.sum()), int((ones + zeros).sum())) for m, e in zip(METRICS, estimates)]
    return spark.createDataFrame(rows, "metric string, estimate double, low double, high double, positives long, rows long")
