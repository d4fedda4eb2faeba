"""Text quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed statistics. Each class gets
a mean and a covariance, shrunk towards the pooled variances. The score is the
posterior of class 1: the difference of two Gaussian log densities, whose
Mahalanobis distances are solved with Cholesky factors computed once.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHRINKAGE = 0.1
RIDGE = 1e-5
CLASS_PARTS = {
    "upper": r"\p{Lu}", "digit": r"\p{Nd}", "line": r"\n", "space": r"\x20", "stop": r"[.,]",
    "mark": r"[!?:;'\"()\-]", "symbol": r"[^\p{L}\p{M}\p{N}\s.,!?:;'\"()\-]",
}


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text; shares are square roots, which evens out their variance. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    n = F.length(text)
    share = lambda part, of: F.sqrt(part / F.greatest(of, F.lit(1)))
    words = F.split(text, r"\s+")
    return {
        "length": F.log1p(n),
        "word_length": F.log1p(n / F.size(words)),
        "distinct": share(F.size(F.array_distinct(words)), F.size(words)),
        **{name: share(F.regexp_count(text, F.lit(part)), n) for name, part in CLASS_PARTS.items()},
    }


class Discriminant:
    """Two Gaussian classes over the statistics, with their Cholesky factors."""

    def __init__(self, counts: np.ndarray, means: np.ndarray, covariances: np.ndarray, shrinkage: float = SHRINKAGE):
        self.prior = float(np.log(counts[1] + 1) - np.log(counts[0] + 1))
        self.known = bool(counts.min() > 0)
        if self.known:
            pooled = np.diag(np.einsum("k,kii->i", counts / counts.sum(), covariances) + RIDGE)
            shrunk = (1 - shrinkage) * covariances + shrinkage * pooled
            self.means, self.factors = means, np.linalg.cholesky(shrunk)
            self.log_dets = 2 * np.log(np.einsum("kii->ki", self.factors)).sum(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1; the smoothed share of class 1 where a class had no example."""
        margin = np.full(len(x), self.prior)
        if self.known and len(x):
            for k, sign in ((0, -1), (1, 1)):
                z = np.linalg.solve(self.factors[k], (x - self.means[k]).T)
                margin -= sign * 0.5 * ((z * z).sum(axis=0) + self.log_dets[k])
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(examples: DataFrame, names: list[str], shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on all rows of ``examples`` (label and the named statistics); one aggregation, of which two rows come back."""
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    rows = examples.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in names]).alias("mean"),
        F.array(*[F.covar_pop(names[i], names[j]) for i, j in pairs]).alias("cov"),
    ).where("label in (0, 1)").collect()
    counts, means, covs = np.zeros(2), np.zeros((2, len(names))), np.zeros((2, len(names), len(names)))
    for r in rows:
        counts[r.label], means[r.label] = r.n, r["mean"]
        for (i, j), v in zip(pairs, r["cov"]):
            covs[r.label, i, j] = covs[r.label, j, i] = v
    return Discriminant(counts, means, covs, shrinkage)


def score_quality(measured: DataFrame, names: list[str], model: Discriminant) -> DataFrame:
    """``measured`` with a column ``score`` between 0 and 1."""
    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x.to_numpy()) if len(x) else np.zeros((0, len(names)))))

    return measured.withColumn("score", score(F.array(*names)))
