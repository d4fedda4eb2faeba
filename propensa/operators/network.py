"""The propensity network and its use inside Spark tasks.

Architecture: a learned 4-value embedding of the region index is appended to
the 17 scaled features; three blocks of Linear -> BatchNorm -> ReLU -> Dropout
(128, 64, 32 units; dropout 0.4, 0.3, 0.2) follow, then one output unit whose
sigmoid is the propensity.

The weights (about 13.7 thousand numbers) travel as a broadcast dictionary of
NumPy arrays; each Python worker deserialises them once and evaluates whole
Arrow batches with matrix products. Inference folds batch normalisation into
the preceding layer once per worker.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensa import config
from propensa.sources.versions import latest_version, new_version

Params = dict[str, np.ndarray]

LAYERS = ("1", "2", "3")


def param_shapes(num_features: int, num_regions: int,
                 hidden: tuple[int, ...] = config.HIDDEN_UNITS, emb: int = config.EMBEDDING_DIM) -> dict[str, tuple]:
    shapes: dict[str, tuple] = {"emb": (num_regions, emb)}
    width = num_features + emb
    for name, units in zip(LAYERS, hidden):
        shapes[f"W{name}"] = (units, width)
        shapes[f"b{name}"] = (units,)
        shapes[f"g{name}"] = (units,)
        shapes[f"beta{name}"] = (units,)
        shapes[f"rm{name}"] = (units,)
        shapes[f"rv{name}"] = (units,)
        width = units
    shapes["Wo"] = (1, width)
    shapes["bo"] = (1,)
    return shapes


TRAINABLE = ("emb", "W1", "b1", "g1", "beta1", "W2", "b2", "g2", "beta2",
             "W3", "b3", "g3", "beta3", "Wo", "bo")


def fixed_weights(num_regions: int, num_features: int = 17) -> Params:
    """Deterministic weights for checks: w(l, j, k) = ((7j + 13k + jk + 5l) mod 17) - 8.

    j is the output unit and k the input unit. The embedding is w(0, r, k)/8,
    hidden weights w(l, j, k)/32 with bias ((j mod 5) - 2)/16, batch-norm
    running mean ((j mod 3) - 1)/8, variance 1 + (j mod 4)/4, gain
    1 + (j mod 2)/4 and shift ((j mod 7) - 3)/32; the output layer is
    w(4, 0, k)/32 with bias -1.
    """
    def w(layer: int, rows: int, cols: int) -> np.ndarray:
        j = np.arange(rows)[:, None]
        k = np.arange(cols)[None, :]
        return (((7 * j + 13 * k + j * k + 5 * layer) % 17) - 8).astype(np.float64)

    shapes = param_shapes(num_features, num_regions)
    p: Params = {"emb": w(0, num_regions, config.EMBEDDING_DIM) / 8.0}
    for li, name in enumerate(LAYERS, start=1):
        units, width = shapes[f"W{name}"]
        j = np.arange(units)
        p[f"W{name}"] = w(li, units, width) / 32.0
        p[f"b{name}"] = ((j % 5) - 2) / 16.0
        p[f"rm{name}"] = ((j % 3) - 1) / 8.0
        p[f"rv{name}"] = 1.0 + (j % 4) / 4.0
        p[f"g{name}"] = 1.0 + (j % 2) / 4.0
        p[f"beta{name}"] = ((j % 7) - 3) / 32.0
    p["Wo"] = w(4, 1, shapes["Wo"][1]) / 32.0
    p["bo"] = np.array([-1.0])
    return p


def init_weights(num_regions: int, num_features: int = 17, seed: int = config.SEED) -> Params:
    """Fresh weights: linear layers uniform in +-1/sqrt(fan_in), embedding N(0, 1), BN identity."""
    rng = np.random.default_rng(seed)
    shapes = param_shapes(num_features, num_regions)
    p: Params = {"emb": rng.standard_normal(shapes["emb"])}
    for name in LAYERS + ("o",):
        out_units, fan_in = shapes[f"W{name}"]
        bound = 1.0 / np.sqrt(fan_in)
        p[f"W{name}"] = rng.uniform(-bound, bound, (out_units, fan_in))
        p[f"b{name}"] = rng.uniform(-bound, bound, (out_units,))
        if name != "o":
            p[f"g{name}"] = np.ones(out_units)
            p[f"beta{name}"] = np.zeros(out_units)
            p[f"rm{name}"] = np.zeros(out_units)
            p[f"rv{name}"] = np.ones(out_units)
    return p


def _inputs(p: Params, x: np.ndarray, r: np.ndarray) -> np.ndarray:
    return np.concatenate([x, p["emb"][r]], axis=1)


def logits(p: Params, x: np.ndarray, r: np.ndarray, eps: float = config.BN_EPS) -> np.ndarray:
    """Evaluation-mode logits: running batch-norm statistics (folded), no dropout."""
    h = _inputs(p, x, r)
    for W, b in fold_batch_norm(p, eps):
        h = np.maximum(h @ W.T + b, 0.0)
    return (h @ p["Wo"].T + p["bo"])[:, 0]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


def softplus(z: np.ndarray) -> np.ndarray:
    return np.maximum(z, 0.0) + np.log1p(np.exp(-np.abs(z)))


def weighted_log_loss(z: np.ndarray, y: np.ndarray, pos_weight: float) -> np.ndarray:
    """Per-row loss pos_weight * y * softplus(-z) + (1 - y) * softplus(z)."""
    return pos_weight * y * softplus(-z) + (1.0 - y) * softplus(z)


def loss_and_grads(p: Params, x: np.ndarray, r: np.ndarray, y: np.ndarray, pos_weight: float,
                   rng: np.random.Generator, dropout=config.DROPOUT, eps: float = config.BN_EPS,
                   momentum: float = config.BN_MOMENTUM) -> tuple[float, Params, Params]:
    """Training-mode forward and backward pass over one mini-batch.

    Returns the mean loss, the gradients of the trainable weights and the
    updated batch-norm running statistics.
    """
    n = x.shape[0]
    h = _inputs(p, x, r)
    cache = []
    stats: Params = {}
    for name, drop in zip(LAYERS, dropout):
        a = h @ p[f"W{name}"].T
        a += p[f"b{name}"]
        mu = a.sum(axis=0) / n
        a -= mu
        var = np.einsum("ij,ij->j", a, a) / n
        inv = 1.0 / np.sqrt(var + eps)
        a *= inv
        act = a * p[f"g{name}"]
        act += p[f"beta{name}"]
        # What passes both the rectifier and dropout, scaled up for what dropout takes.
        mask = act > 0
        if drop > 0:
            mask &= rng.random(act.shape) >= drop
        mask = mask.astype(act.dtype)
        mask *= 1.0 / (1.0 - drop)
        act *= mask
        cache.append((h, a, inv, mask))
        stats[f"rm{name}"] = (1 - momentum) * p[f"rm{name}"] + momentum * mu
        stats[f"rv{name}"] = (1 - momentum) * p[f"rv{name}"] + momentum * var * (n / max(n - 1, 1))
        h = act
    z = (h @ p["Wo"].T + p["bo"])[:, 0]
    loss = float(weighted_log_loss(z, y, pos_weight).mean())
    s = sigmoid(z)
    dz = (pos_weight * y * (s - 1.0) + (1.0 - y) * s) / n
    g: Params = {"Wo": dz[None, :] @ h, "bo": dz.sum(keepdims=True)}
    dh = dz[:, None] * p["Wo"]
    for name, (hin, xhat, inv, mask) in zip(reversed(LAYERS), reversed(cache)):
        dh *= mask
        g[f"g{name}"] = np.einsum("ij,ij->j", dh, xhat)
        g[f"beta{name}"] = dh.sum(axis=0)
        scale = p[f"g{name}"] * inv
        dh -= g[f"beta{name}"] / n
        dh -= xhat * (g[f"g{name}"] / n)
        dh *= scale
        g[f"W{name}"] = dh.T @ hin
        g[f"b{name}"] = dh.sum(axis=0)
        dh = dh @ p[f"W{name}"]
    of_region = (r == np.arange(len(p["emb"]))[:, None]).astype(dh.dtype)
    g["emb"] = of_region @ dh[:, x.shape[1]:]
    return loss, g, stats


def fold_batch_norm(p: Params, eps: float = config.BN_EPS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Inference layers with batch normalisation folded into weights and biases."""
    layers = []
    for name in LAYERS:
        scale = p[f"g{name}"] / np.sqrt(p[f"rv{name}"] + eps)
        W = p[f"W{name}"] * scale[:, None]
        b = (p[f"b{name}"] - p[f"rm{name}"]) * scale + p[f"beta{name}"]
        layers.append((W, b))
    return layers


# -- storage ------------------------------------------------------------------

WEIGHTS_SCHEMA = "name string, shape array<int>, values array<double>"


def weights_rows(p: Params) -> list[tuple]:
    return [(k, list(v.shape), v.ravel().astype(float).tolist()) for k, v in p.items()]


def weights_from_rows(rows) -> Params:
    return {r["name"]: np.asarray(r["values"], dtype=np.float64).reshape(r["shape"]) for r in rows}


def save_weights(spark: SparkSession, p: Params, path: str) -> None:
    """Write weights as a (name, shape, values) table into the new folder ``path``."""
    spark.createDataFrame(weights_rows(p), WEIGHTS_SCHEMA).coalesce(1).write.parquet(path)


def publish_weights(spark: SparkSession, p: Params, root: str) -> str:
    """Save weights as a new version under ``root``; returns its folder."""
    path = new_version(root)
    save_weights(spark, p, path)
    return path


def load_latest_weights(spark: SparkSession, root: str) -> Params:
    return load_weights(spark, latest_version(spark, root))


def load_weights(spark: SparkSession, path: str) -> Params:
    return weights_from_rows(spark.read.parquet(path).collect())


def flatten(p: Params, keys) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in keys])


def unflatten(vec: np.ndarray, like: Params, keys) -> Params:
    out, i = {}, 0
    for k in keys:
        size = like[k].size
        out[k] = vec[i:i + size].reshape(like[k].shape)
        i += size
    return out


# -- Spark ----------------------------------------------------------------------

#: Rows scored at once: few enough for a layer's outputs to stay in the processor's cache.
BLOCK = 512

PREDICTION_TYPE = T.StructType([
    T.StructField("logit", T.DoubleType()), T.StructField("probability", T.DoubleType()),
])


def predict_column(spark: SparkSession, p: Params, features: Column, region_index: Column) -> Column:
    """Struct column (logit, probability) computed by NumPy from whole Arrow arrays, ``BLOCK`` rows at a time."""
    bc = spark.sparkContext.broadcast(p)

    @F.arrow_udf(PREDICTION_TYPE)
    def _predict(feat: pa.Array, region: pa.Array) -> pa.Array:
        params = bc.value
        width = params["W1"].shape[1] - params["emb"].shape[1]
        x = feat.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, width)
        r = region.to_numpy(zero_copy_only=False).astype(np.int64)
        z = np.empty(len(r))
        for i in range(0, len(r), BLOCK):
            z[i:i + BLOCK] = logits(params, x[i:i + BLOCK], r[i:i + BLOCK])
        return pa.StructArray.from_arrays([pa.array(z), pa.array(sigmoid(z))], ["logit", "probability"])

    return _predict(features, region_index)


def with_prediction(df: DataFrame, p: Params, features: str = "features",
                    region_index: str = "region_encoded") -> DataFrame:
    spark = df.sparkSession
    pred = predict_column(spark, p, F.col(features), F.col(region_index))
    return df.withColumn("_pred", pred).withColumns({
        "logit": F.col("_pred.logit"), "probability": F.col("_pred.probability"),
    }).drop("_pred")
