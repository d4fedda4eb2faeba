"""Data-parallel training of the propensity network.

The training rows are hash-partitioned once into ``shards`` parts and
checkpointed, which cuts the lineage and keeps the partitioning for every epoch.
The number of shards is a setting and doesn't depend on the data, so training
works alike at every size; a task holds one shard, so larger tables need more of
them. The shards share each mini-batch: every one takes its part of the rows, and
as many steps as a single shard would. Each epoch is then one narrow Spark job:

1. every row gets a Poisson number of copies (the weighted resample), drawn
   from a hash of its key, the seed and the epoch;
2. each shard, in ``mapInArrow``, runs mini-batch Adam from the broadcast
   weights over its rows in a seeded order and returns its weights, Adam
   moments and loss totals (one row per shard); no shuffle is needed;
3. the driver averages those by row count (local SGD with model averaging,
   McMahan et al., 2017).

After each epoch the holdout rows are scored with the new weights and the
ranking metrics are computed by Spark, while the next epoch is trained. Only weights and metrics reach the
driver; training rows never do.

With a checkpoint folder, each epoch also stores all that the next one depends
on, and a run that finds checkpoints there goes on after the last complete one.
"""

from __future__ import annotations

import math
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.operators import network as nn
from propensa.operators.metrics import ranking_metrics
from propensa.operators.sampling import weighted_resample
from propensa.session import checkpoint_dir
from propensa.sources.versions import list_versions, new_version

SHARDS = 8
#: Rows of a mini-batch that a shard takes at least, for its batch normalisation.
SHARE = 32
STATS = tuple(f"{k}{n}" for n in nn.LAYERS for k in ("rm", "rv"))
KEYS = (*nn.TRAINABLE, *STATS)
CHECKPOINT_SCHEMA = ("epoch int, loss double, auprc double, auroc double, learning_rate double, next_rate double, "
                     "best_loss double, bad_epochs int, t long, best_epoch int, "
                     "params array<double>, m array<double>, v array<double>")


@dataclass
class TrainConfig:
    epochs: int = config.EPOCHS
    batch_size: int = config.BATCH_SIZE
    learning_rate: float = config.LEARNING_RATE
    weight_decay: float = config.WEIGHT_DECAY
    seed: int = config.SEED
    patience: int = config.PLATEAU_PATIENCE
    factor: float = config.PLATEAU_FACTOR
    threshold: float = config.PLATEAU_THRESHOLD
    shards: int = SHARDS
    resample: bool = True
    weighted_loss: bool = True


@dataclass
class TrainResult:
    history: list[dict]
    weights: list[nn.Params]
    best_epoch: int | None
    best_auprc: float | None
    pos_weight: float
    params: dict = field(default_factory=dict)

    @property
    def last_weights(self) -> nn.Params:
        return self.weights[-1]

    @property
    def best_weights(self) -> nn.Params:
        return self.weights[(self.best_epoch or len(self.weights)) - 1]


def choose_best_epoch(history: list[dict]) -> tuple[int | None, float | None]:
    """The epoch with the strictly best holdout AUPRC above 0; earliest wins ties."""
    best, best_ap = None, 0.0
    for h in history:
        ap = h["auprc"]
        if ap is not None and ap > best_ap:
            best, best_ap = h["epoch"], ap
    return best, (best_ap if best is not None else None)


@dataclass
class TrainState:
    """All that the next epoch depends on, and the finished epochs' metrics and weights."""

    params: nn.Params
    m: nn.Params
    v: nn.Params
    lr: float
    t: int = 0
    best_loss: float = math.inf
    bad_epochs: int = 0
    history: list[dict] = field(default_factory=list)
    weights: list[nn.Params] = field(default_factory=list)

    @classmethod
    def fresh(cls, params: nn.Params, lr: float) -> TrainState:
        return cls(params, *({k: np.zeros_like(params[k]) for k in nn.TRAINABLE} for _ in range(2)), lr)

    def save(self, spark: SparkSession, root: str) -> None:
        """Store the state after the last finished epoch as a new version under ``root``."""
        h = self.history[-1]
        row = (h["epoch"], h["loss"], h["auprc"], h["auroc"], h["learning_rate"], self.lr, self.best_loss, self.bad_epochs,
               self.t, choose_best_epoch(self.history)[0], nn.flatten(self.params, KEYS).tolist(),
               nn.flatten(self.m, nn.TRAINABLE).tolist(), nn.flatten(self.v, nn.TRAINABLE).tolist())
        spark.createDataFrame([row], CHECKPOINT_SCHEMA).coalesce(1).write.parquet(new_version(root))

    def resume(self, spark: SparkSession, root: str) -> None:
        """Take over the complete checkpoints under ``root``, if any; a half-written one is ignored."""
        paths = list_versions(spark, root)
        rows = spark.read.schema(CHECKPOINT_SCHEMA).parquet(*paths).orderBy("epoch").collect() if paths else []
        for r in rows:
            self.history.append({k: r[k] for k in ("epoch", "loss", "auprc", "auroc", "learning_rate")})
            self.weights.append(nn.unflatten(np.asarray(r["params"]), self.params, KEYS))
        if rows:
            self.params, self.lr, self.t = self.weights[-1], r["next_rate"], r["t"]
            self.best_loss, self.bad_epochs = r["best_loss"], r["bad_epochs"]
            self.m, self.v = (nn.unflatten(np.asarray(r[k]), self.params, nn.TRAINABLE) for k in ("m", "v"))


def _adam_step(p, m, v, g, t, lr, wd, betas=config.ADAM_BETAS, eps=config.ADAM_EPS):
    """One step over all weights at once, in place; each argument up to ``g`` is one flat array."""
    b1, b2 = betas
    g += wd * p
    m *= b1
    m += (1 - b1) * g
    v *= b2
    g *= (1 - b2) * g
    v += g
    root = np.sqrt(v / (1 - b2 ** t))
    root += eps
    p -= lr * (m / (1 - b1 ** t)) / root


def shard_rows(train: DataFrame, shards: int) -> DataFrame:
    """Hash-partition rows by key into ``shards`` partitions, sort each and checkpoint them.

    Hash partitioning is deterministic, so reruns put every row in the same
    shard, in the same order; the checkpoint (in the session's shared checkpoint folder) keeps
    that partitioning for all epochs and survives the loss of executors.
    """
    checkpoint_dir(train.sparkSession)
    return train.repartition(shards, "customer_unique_id").sortWithinPartitions("customer_unique_id").checkpoint()


def train_shard(rows: pa.Table, state: dict) -> dict:
    """Mini-batch Adam over one shard's resampled rows, from the broadcast state, in single precision."""
    stats = {k: state["params"][k].astype(np.float32) for k in STATS}
    weights, m, v = (nn.flatten(state[k], nn.TRAINABLE).astype(np.float32) for k in ("params", "m", "v"))
    p = nn.unflatten(weights, state["params"], nn.TRAINABLE) | stats  # views of ``weights``, which each step changes in place
    t = state["t"]
    features = rows["features"].combine_chunks()
    x = features.flatten().to_numpy().astype(np.float32).reshape(len(rows), -1)
    reps, r = (rows[c].to_numpy().astype(np.int64) for c in ("copies", "region_encoded"))
    y = rows["label"].to_numpy().astype(np.float32)
    idx = np.repeat(np.arange(len(rows)), reps)
    shard = rows["shard"][0].as_py()
    rng = np.random.default_rng([state["seed"], state["epoch"], shard])
    idx = idx[rng.permutation(len(idx))]
    bs, loss_sum, batches = state["batch_size"], 0.0, 0
    for start in range(0, len(idx), bs):
        b = idx[start:start + bs]
        if len(b) < 2:  # batch normalisation cannot train on a single row
            continue
        loss, g, stats = nn.loss_and_grads(p, x[b], r[b], y[b], state["pos_weight"], rng)
        t += 1
        _adam_step(weights, m, v, nn.flatten(g, nn.TRAINABLE), t, state["lr"], state["weight_decay"])
        p.update(stats)
        loss_sum += loss
        batches += 1
    return {
        "shard": shard, "rows": int(len(idx)), "batches": batches, "loss_sum": loss_sum, "t": t,
        "params": nn.flatten(p, KEYS).tolist(),
        "m": m.tolist(), "v": v.tolist(),
    }


SHARD_SCHEMA = ("shard int, rows long, batches long, loss_sum double, t long, "
                "params array<double>, m array<double>, v array<double>")
SHARD_TYPES = {"shard": pa.int32(), "rows": pa.int64(), "batches": pa.int64(), "loss_sum": pa.float64(), "t": pa.int64(),
               **{c: pa.list_(pa.float64()) for c in ("params", "m", "v")}}
ARRAYS = ("params", "m", "v")


def _array_sum(col: str, length: int):
    zero = F.array_repeat(F.lit(0.0), length)
    return F.aggregate(F.collect_list(col), zero, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))


def average_shards(out: DataFrame, shards: int, lengths: dict[str, int]) -> dict:
    """Row-weighted average of the shards' arrays, reduced as a two-level tree.

    Shards are folded in groups of about sqrt(shards), then the group sums
    are folded once more; no task holds more than that many arrays, and one
    row of fixed size reaches the driver. A single shard is taken as is.
    """
    if shards == 1:
        rows = out.collect()
        if not rows:
            return {}
        r = rows[0]
        return {"rows": r["rows"], "batches": r["batches"], "loss_sum": r["loss_sum"], "t": r["t"],
                **{c: np.asarray(r[c]) for c in ARRAYS}}
    fan = max(2, math.isqrt(shards - 1) + 1)
    weighted = out.select(
        (F.col("shard") % fan).alias("g"), "rows", "batches", "loss_sum", "t",
        *[F.transform(c, lambda x: x * F.col("rows").cast("double")).alias(c) for c in ARRAYS])

    def fold(df: DataFrame):
        return [F.sum("rows").alias("rows"), F.sum("batches").alias("batches"),
                F.sum("loss_sum").alias("loss_sum"), F.max("t").alias("t"),
                *[_array_sum(c, lengths[c]).alias(c) for c in ARRAYS]]

    level1 = weighted.groupBy("g").agg(*fold(weighted))
    r = level1.agg(*fold(level1)).first()
    if r is None or not r["rows"]:
        return {}
    total = float(r["rows"])
    return {"rows": r["rows"], "batches": r["batches"], "loss_sum": r["loss_sum"], "t": r["t"],
            **{c: np.asarray(r[c]) / total for c in ARRAYS}}


def train_network(train: DataFrame, holdout: DataFrame, pos_weight: float, num_regions: int,
                  cfg: TrainConfig | None = None, init: nn.Params | None = None,
                  checkpoints: str | None = None) -> TrainResult:
    """Train for ``cfg.epochs`` epochs; evaluate on ``holdout`` after each one.

    ``train`` and ``holdout`` have customer_unique_id, features (17 scaled
    doubles), region_encoded and label; both should be persisted. With a folder
    for ``checkpoints``, each epoch is stored there, and epochs already stored
    are taken over instead of trained; rows and settings must be those of the
    interrupted run.
    """
    cfg = cfg or TrainConfig()
    spark = train.sparkSession
    now = TrainState.fresh(init or nn.init_weights(num_regions, seed=cfg.seed), cfg.learning_rate)
    if checkpoints:
        now.resume(spark, checkpoints)
    loss_weight = float(pos_weight) if cfg.weighted_loss else 1.0
    counts = {row["label"]: row["count"] for row in train.groupBy("label").count().collect()}
    n_train = sum(counts.values())
    shards = cfg.shards
    data = shard_rows(train.select("customer_unique_id", "features", "region_encoded", "label"), shards)
    holdout = holdout.select("customer_unique_id", "features", "region_encoded", "label").checkpoint()
    lengths = {"params": sum(now.params[k].size for k in KEYS), "m": sum(now.params[k].size for k in nn.TRAINABLE)}
    lengths["v"] = lengths["m"]
    evaluated: list[Future] = []

    def evaluate(done: TrainState) -> None:
        # Two jobs read the holdout scores (the range cut, then the sums): keep them once.
        scored = nn.with_prediction(holdout, done.params).select("label", "probability").persist()
        found = ranking_metrics(scored).first()
        scored.unpersist()
        done.history[-1].update(auprc=found["average_precision"], auroc=found["roc_auc"])
        if checkpoints:
            done.save(spark, checkpoints)

    # One thread evaluates and stores the epochs in turn, while the next one is trained.
    with ThreadPoolExecutor(1) as pool:
        for epoch in range(len(now.history) + 1, cfg.epochs + 1):
            if cfg.resample:
                sample = weighted_resample(data, float(pos_weight), cfg.seed, epoch, counts=counts)
            else:
                sample = data.withColumn("copies", F.lit(1).cast("bigint"))
            sample = sample.withColumn("shard", F.spark_partition_id())
            state = {"params": now.params, "m": now.m, "v": now.v, "t": now.t, "lr": now.lr, "seed": cfg.seed, "epoch": epoch,
                     "batch_size": max(cfg.batch_size // shards, SHARE), "pos_weight": loss_weight, "weight_decay": cfg.weight_decay}
            bc = spark.sparkContext.broadcast(state)

            def run(batches):
                # Filtered here, as Spark would draw the copies once for its filter and again for the rows.
                parts = [b.filter(pc.greater(b["copies"], 0)) for b in batches]
                if sum(len(p) for p in parts):
                    yield pa.RecordBatch.from_pylist([train_shard(pa.Table.from_batches(parts), bc.value)], pa.schema(SHARD_TYPES))

            out = sample.select("features", "region_encoded", "label", "copies", "shard").mapInArrow(run, SHARD_SCHEMA)
            avg = average_shards(out, shards, lengths)
            bc.unpersist()
            if avg:
                now.m = nn.unflatten(avg["m"], now.m, nn.TRAINABLE)
                now.v = nn.unflatten(avg["v"], now.v, nn.TRAINABLE)
                now.params = nn.unflatten(avg["params"], now.params, KEYS)
                now.t = int(avg["t"])
            batches = avg.get("batches", 0)
            epoch_loss = avg["loss_sum"] / batches if batches else float("nan")
            now.history.append({"epoch": epoch, "loss": epoch_loss, "auprc": None, "auroc": None, "learning_rate": now.lr})
            now.weights.append({k: a.copy() for k, a in now.params.items()})
            # Plateau schedule on the mean training loss.
            if epoch_loss < now.best_loss * (1 - cfg.threshold):
                now.best_loss, now.bad_epochs = epoch_loss, 0
            else:
                now.bad_epochs += 1
            if now.bad_epochs > cfg.patience:
                now.lr *= cfg.factor
                now.bad_epochs = 0
            evaluated.append(pool.submit(inheritable_thread_target(spark)(evaluate), replace(now, history=[*now.history])))
    for epoch in evaluated:
        epoch.result()
    best, best_ap = choose_best_epoch(now.history)
    return TrainResult(history=now.history, weights=now.weights, best_epoch=best, best_auprc=best_ap,
                       pos_weight=float(pos_weight),
                       params={"shards": shards, "train_rows": n_train})
