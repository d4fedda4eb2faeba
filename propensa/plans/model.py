"""Model jobs: network input, inference, loss, split, resampling, training and evaluation.

Checks use the fixed weights of :func:`propensa.operators.network.fixed_weights`;
training starts from fresh weights.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.operators import features as feats
from propensa.operators import metrics
from propensa.operators import network as nn
from propensa.operators.preprocessing import Preprocessor
from propensa.operators.quality import imbalance_ratio
from propensa.operators.sampling import stratified_split as split_rows
from propensa.operators.sampling import weighted_resample as resample_rows
from propensa.operators.training import TrainConfig, TrainResult, train_network as fit_network
from propensa.operators.preprocessing import fit_preprocessor
from propensa.plans.features import TRAINING_TABLE_SQL_CTE, fitted, training_state
from propensa.plans.profiles import current_build, stored_profiles
from propensa.session import run_dir, source_dir, store_dir
from propensa.sources.versions import list_versions, new_version

KEY = "customer_unique_id"


def _pos_weight(profiles: DataFrame) -> int:
    return int(imbalance_ratio(profiles).first()["pos_weight"])


def scored_profiles(spark: SparkSession, tables_dir: str,
                    weights: Callable[[Preprocessor], nn.Params] = lambda pre: nn.fixed_weights(len(pre.vocabulary)),
                    rule: str = feats.OWN_MEAN_RULE) -> tuple[DataFrame, Preprocessor]:
    """Profiles with serving features scaled, region index, logit and probability."""
    profiles, pre = fitted(spark, tables_dir)
    params = weights(pre)
    d = feats.with_feature_vector(profiles, rule, pre.median_ticket, serving=True, name="raw_features")
    d = d.withColumn("region_out", pre.fallback_region(F.col("region")))
    d = d.withColumn("region_encoded", pre.region_index(F.col("region_out")))
    d = d.withColumn("features", pre.scaled(F.col("raw_features")))
    return nn.with_prediction(d, params), pre


# --- network input and inference --------------------------------------------------

def region_embedding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training features with the region's 4-value embedding appended (21 values)."""
    _, table, pre = training_state(spark, tables_dir)
    emb = nn.fixed_weights(len(pre.vocabulary))["emb"]
    emb_table = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in emb])
    return table.select(KEY, F.concat(F.col("features"), F.element_at(emb_table, F.col("region_encoded") + 1))
                        .alias("model_input"))


def predict_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logit and probability of the network over each profile's scaled serving features."""
    d, _ = scored_profiles(spark, tables_dir)
    return d.select(KEY, "logit", "probability")


def weighted_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted logistic loss of the network on the training table."""
    profiles, table, pre = training_state(spark, tables_dir)
    pw = _pos_weight(profiles)
    d = nn.with_prediction(table, nn.fixed_weights(len(pre.vocabulary)))
    z, y = F.col("logit"), F.col("label").cast("double")

    def softplus(t):
        return F.greatest(t, F.lit(0.0)) + F.log1p(F.exp(-F.abs(t)))

    loss = F.lit(float(pw)) * y * softplus(-z) + (F.lit(1.0) - y) * softplus(z)
    return d.agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("loss"))


# --- split and resample ---------------------------------------------------------

def split_table(spark: SparkSession, tables_dir: str, fit_on_training_rows: bool = False
                ) -> tuple[DataFrame, DataFrame, Preprocessor]:
    """(profiles, persisted training table with its split column, preprocessor).

    By default the preprocessor is fitted on all profiles before the split.
    With ``fit_on_training_rows`` the profiles are split first (the split
    depends only on id and label, so the holdout is the same) and the scaler,
    median and vocabulary see the training rows only, keeping holdout
    statistics out of the model's inputs.
    """
    if not fit_on_training_rows:
        profiles, table, pre = training_state(spark, tables_dir)
        path = run_dir(spark, "split")
        split_rows(table).write.parquet(path)
        return profiles, spark.read.parquet(path), pre
    profiles = stored_profiles(spark, tables_dir)
    path = run_dir(spark, "split_profiles")
    split_rows(profiles.withColumn("label", F.col("propenso_credito").cast("int"))).drop("label") \
        .write.parquet(path)
    split = spark.read.parquet(path)
    pre = fit_preprocessor(split.filter(F.col("split") == "train").drop("split"))
    table_path = run_dir(spark, "split")
    pre.training_table(split, keep=("split",)).write.parquet(table_path)
    return profiles, spark.read.parquet(table_path), pre


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 80/20 split per class, fixed by seed and person id."""
    _, table, _ = split_table(spark, tables_dir)
    return table.select(KEY, "label", "split")


def weighted_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of each training row in the first epoch's weighted sample."""
    profiles, table, _ = split_table(spark, tables_dir)
    train = table.filter(F.col("split") == "train")
    return resample_rows(train, float(_pos_weight(profiles)), config.SEED, 1).select(KEY, "label", "copies")


# --- training -----------------------------------------------------------------------

def run_training(spark: SparkSession, tables_dir: str, cfg: TrainConfig | None = None,
                 fit_on_training_rows: bool = False
                 ) -> tuple[TrainResult, DataFrame, DataFrame, Preprocessor, int]:
    """Split, train and evaluate. Returns (result, train rows, holdout rows, preprocessor, pos_weight)."""
    profiles, table, pre = split_table(spark, tables_dir, fit_on_training_rows)
    pw = _pos_weight(profiles)
    train = table.filter(F.col("split") == "train")
    holdout = table.filter(F.col("split") == "holdout")
    result = fit_network(train, holdout, pw, len(pre.vocabulary), cfg)
    return result, train, holdout, pre, pw


def run_stored_training(spark: SparkSession, tables_dir: str, root: str, cfg: TrainConfig | None = None) -> TrainResult:
    """Train with a checkpoint per epoch under ``root``; a run interrupted there goes on from its last one.

    The split rows and the preprocessor are stored first, so that a restart uses
    the same training and holdout rows without building them again. At the end
    the weights of the best and the last epoch are stored beside them.
    """
    rows, state = os.path.join(root, "rows"), os.path.join(root, "preprocessor")
    if not list_versions(spark, rows):
        _, table, pre = split_table(spark, tables_dir)
        pre.publish(spark, state)
        table.write.parquet(new_version(rows))
    table, pre = spark.read.parquet(list_versions(spark, rows)[0]), Preprocessor.load_latest(spark, state)
    pw = int(imbalance_ratio(table, "label").first()["pos_weight"])
    result = fit_network(table.filter("split = 'train'"), table.filter("split = 'holdout'"), pw, len(pre.vocabulary), cfg,
                         checkpoints=os.path.join(root, "epochs"))
    nn.publish_weights(spark, result.best_weights, os.path.join(root, "best"))
    nn.publish_weights(spark, result.last_weights, os.path.join(root, "last"))
    return result


def train_from_stored_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train half of the epochs, then resume from storage alone; per epoch its metrics and whether it came after the restart."""
    root, half = run_dir(spark, "resumed_training"), config.EPOCHS // 2
    run_stored_training(spark, tables_dir, root, TrainConfig(epochs=half))
    history = history_frame(spark, run_stored_training(spark, tables_dir, root))
    return history.select("epoch", (F.col("epoch") > half).alias("resumed"), "loss", "auprc", "auroc", "learning_rate")


def history_frame(spark: SparkSession, result: TrainResult) -> DataFrame:
    return spark.createDataFrame(
        [(h["epoch"], float(h["loss"]), h["auprc"], h["auroc"], float(h["learning_rate"]))
         for h in result.history],
        "epoch int, loss double, auprc double, auroc double, learning_rate double")


def train_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-epoch training loss, holdout AUPRC and AUROC, and learning rate."""
    result, *_ = run_training(spark, tables_dir)
    return history_frame(spark, result)


def best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The epoch with the strictly best holdout AUPRC (no row when all are 0); stores its weights and the last epoch's."""
    result, *_ = run_training(spark, tables_dir)
    if result.best_epoch is not None:
        nn.publish_weights(spark, result.best_weights, store_dir(spark, "weights_best_epoch"))
    nn.publish_weights(spark, result.last_weights, store_dir(spark, "weights_last_epoch"))
    rows = [] if result.best_epoch is None else [(result.best_epoch, result.best_auprc)]
    return spark.createDataFrame(rows, "best_epoch int, best_auprc double")


def run_parameters(result: TrainResult, pw: int, num_regions: int, train_rows: int,
                   test_rows: int, cfg: TrainConfig | None = None) -> list[tuple[str, str]]:
    cfg = cfg or TrainConfig()
    return [
        ("arquitectura", "Embedding + Dense 128-64-32"),
        ("epochs", str(cfg.epochs)),
        ("batch_size", str(cfg.batch_size)),
        ("learning_rate", repr(cfg.learning_rate)),
        ("pos_weight", str(pw)),
        ("embedding_dim", str(config.EMBEDDING_DIM)),
        ("dropout", "/".join(str(d) for d in config.DROPOUT)),
        ("num_features", "17"),
        ("num_regiones", str(num_regions)),
        ("train_size", str(train_rows)),
        ("test_size", str(test_rows)),
    ]


def new_run_id() -> str:
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def log_parameters(spark: SparkSession, run: str, params: list[tuple[str, str]], root: str) -> None:
    spark.createDataFrame([(run, k, v) for k, v in params], "run string, param string, value string") \
        .write.mode("append").parquet(os.path.join(root, "params"))


def log_run(spark: SparkSession, result: TrainResult, params: list[tuple[str, str]],
            root: str | None = None) -> str:
    """Append a run's parameters, per-epoch metrics and best AUPRC to the log tables."""
    root = root or store_dir(spark, "training_log")
    run_id = new_run_id()
    log_parameters(spark, run_id, params, root)
    spark.createDataFrame(
        [(run_id, h["epoch"], round(h["loss"], 4),
          None if h["auprc"] is None else round(h["auprc"], 4),
          None if h["auroc"] is None else round(h["auroc"], 4)) for h in result.history],
        "run string, epoch int, loss double, auprc double, auroc double",
    ).write.mode("append").parquet(os.path.join(root, "epochs"))
    spark.createDataFrame(
        [(run_id, result.best_auprc, config.CREDIT_THRESHOLD, result.best_epoch)],
        "run string, best_auprc double, threshold double, best_epoch int",
    ).write.mode("append").parquet(os.path.join(root, "summary"))
    return run_id


@dataclass(frozen=True)
class StoredRun:
    """A finished training run in storage: all that scoring and reports need of it."""

    spark: SparkSession
    path: str

    def weights(self, which: str = "best") -> nn.Params:
        """Weights of the "best" or the "last" epoch."""
        return nn.load_weights(self.spark, os.path.join(self.path, which))

    def preprocessor(self) -> Preprocessor:
        return Preprocessor.load(self.spark, os.path.join(self.path, "preprocessor"))

    def holdout(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.path, "holdout"))

    def epochs(self) -> Row:
        """The run's id in the log (run) and the numbers of its ``best`` and ``last`` epochs."""
        return self.spark.read.parquet(os.path.join(self.path, "epochs")).first()


def train_and_store(spark: SparkSession, tables_dir: str, cfg: TrainConfig | None = None) -> StoredRun:
    """Train on the stored profiles, log the run, and store it as the current model of ``tables_dir``."""
    result, train, holdout, pre, pw = run_training(spark, tables_dir, cfg)
    run = StoredRun(spark, new_version(source_dir(spark, tables_dir, "models")))
    part = lambda name: os.path.join(run.path, name)
    nn.save_weights(spark, result.best_weights, part("best"))
    nn.save_weights(spark, result.last_weights, part("last"))
    pre.save(spark, part("preprocessor"))
    holdout.write.parquet(part("holdout"))
    name = log_run(spark, result, run_parameters(result, pw, len(pre.vocabulary), train.count(), holdout.count(), cfg))

    path = part("last_epoch_predictions")
    nn.with_prediction(holdout, result.last_weights).select("label", "probability").write.parquet(path)
    last, epoch = spark.read.parquet(path), F.lit(len(result.history)).alias("epoch")
    metrics.classification_report(metrics.confusion_counts(last)).select("*", epoch).write.parquet(part("report_last_epoch"))
    metrics.confusion_matrix(last).select("*", epoch).write.parquet(part("confusion_last_epoch"))
    spark.createDataFrame([(name, result.best_epoch, len(result.history))], "run string, best int, last int") \
        .coalesce(1).write.parquet(part("epochs"))  # last, as it marks the run as complete
    return run


def current_run(spark: SparkSession, tables_dir: str) -> StoredRun:
    """The newest stored model of ``tables_dir``; trains one only when there is none."""
    found = list_versions(spark, source_dir(spark, tables_dir, "models"), marker="epochs/_SUCCESS")
    return StoredRun(spark, found[-1]) if found else train_and_store(spark, tables_dir)


def train_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, keep the best epoch, log the run and report; return holdout probabilities."""
    run = train_and_store(spark, tables_dir)
    return nn.with_prediction(run.holdout(), run.weights()).select(KEY, "label", "probability")


def training_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train once, append the run to the log tables and return its parameters."""
    result, train, holdout, pre, pw = run_training(spark, tables_dir)
    params = run_parameters(result, pw, len(pre.vocabulary), train.count(), holdout.count())
    log_run(spark, result, params)
    return spark.createDataFrame(params, "param string, value string")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save network weights, load them, and score every profile with the loaded copy."""
    def reloaded(pre: Preprocessor) -> nn.Params:
        path = run_dir(spark, "weights")
        nn.save_weights(spark, nn.fixed_weights(len(pre.vocabulary)), path)
        loaded = nn.load_weights(spark, path)
        if {k: v.shape for k, v in loaded.items()} != nn.param_shapes(len(pre.feature_names), len(pre.vocabulary)):
            raise ValueError("stored weights do not fit the stored preprocessor")
        return loaded

    d, _ = scored_profiles(spark, tables_dir, reloaded)
    return d.select(KEY, "probability")


# --- evaluation with the fixed network ------------------------------------------

def labelled_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and probability of each profile as a table, so that the passes of a report run the network once."""
    d, _ = scored_profiles(spark, tables_dir)
    path = run_dir(spark, "labelled_predictions")
    d.select(F.col("propenso_credito").alias("label"), "probability").write.parquet(path)
    return spark.read.parquet(path)


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-wise average precision of the probabilities against the labels."""
    return metrics.ranking_metrics(labelled_predictions(spark, tables_dir)).select("average_precision")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of the probabilities against the labels, ties counting half."""
    return metrics.ranking_metrics(labelled_predictions(spark, tables_dir)).select("roc_auc")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2x2 counts at the 0.3 threshold."""
    return metrics.confusion_matrix(labelled_predictions(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F-score and support at the 0.3 threshold."""
    return metrics.classification_report(metrics.confusion_counts(labelled_predictions(spark, tables_dir)))


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality report of the fixed network; also logged, as a run whose parameters say what was evaluated."""
    report = metrics.evaluation_report(labelled_predictions(spark, tables_dir))
    path = run_dir(spark, "evaluation_report")
    report.write.parquet(path)
    out = spark.read.parquet(path)
    run, log = new_run_id(), store_dir(spark, "training_log")
    log_parameters(spark, run, [("weights", "fixed"), ("profiles", current_build(spark, tables_dir)[1])], log)
    out.withColumn("run", F.lit(run)).write.mode("append").parquet(os.path.join(log, "evaluations"))
    return out


# --- SQL statements of the same results, for checks with the fixed network ------

def _network_sql(alto_valor: str) -> str:
    """CTE chain ending in ``scored``: the fixed network over scaled serving features.

    ``alto_valor`` names the high-value flag of ``feat2`` to feed at position 16.
    """
    from propensa.plans.features import FEATURES_SQL_CTE, _FEATURE_EXPRS

    serve_exprs = _FEATURE_EXPRS[:16] + [f"CAST({alto_valor} AS DOUBLE)"]
    train_exprs = _FEATURE_EXPRS
    stats = " UNION ALL ".join(
        f"SELECT {i} AS k, avg({e}) AS mu, CASE WHEN coalesce(stddev_pop({e}), 0) = 0 THEN 1.0 "
        f"ELSE stddev_pop({e}) END AS sd FROM feat2" for i, e in enumerate(train_exprs))
    hidden = ""
    prev = "inp"
    for layer, units in ((1, 128), (2, 64), (3, 32)):
        hidden += f""",
a{layer} AS (
  SELECT i.id, u.j, sum((((7 * u.j + 13 * i.k + u.j * i.k + 5 * {layer}) % 17) - 8) / 32.0 * i.x)
         + ((u.j % 5) - 2) / 16.0 AS a
  FROM {prev} i CROSS JOIN range({units}) u(j) GROUP BY i.id, u.j
),
h{layer} AS (
  SELECT id, j AS k, greatest((1 + (j % 2) / 4.0) * (a - ((j % 3) - 1) / 8.0) / sqrt(1 + (j % 4) / 4.0 + 1e-5)
         + ((j % 7) - 3) / 32.0, 0) AS x
  FROM a{layer}
)"""
        prev = f"h{layer}"
    return FEATURES_SQL_CTE + f""",
stats AS ({stats}),
vocab AS (
  SELECT region, CAST(row_number() OVER (ORDER BY region COLLATE "C") - 1 AS INTEGER) AS idx FROM (
    SELECT DISTINCT coalesce(region, 'Desconocido') AS region FROM profiles UNION SELECT 'Desconocido'))
,
served AS (
  SELECT f.*, coalesce(v.region, 'Desconocido') AS region_out,
    coalesce(v.idx, (SELECT idx FROM vocab WHERE region = 'Desconocido')) AS r
  FROM feat2 f LEFT JOIN vocab v ON f.region = v.region
),
raw AS (
  SELECT customer_unique_id AS id, r, unnest(range(17)) AS k, unnest([{", ".join(serve_exprs)}]) AS x FROM served
),
inp AS (
  SELECT raw.id, raw.k, (raw.x - s.mu) / s.sd AS x FROM raw JOIN stats s ON raw.k = s.k
  UNION ALL
  SELECT id, 17 + e.e AS k, ((((7 * r + 13 * e.e + r * e.e) % 17) - 8) / 8.0) AS x
  FROM (SELECT DISTINCT id, r FROM raw) CROSS JOIN range(4) e(e)
){hidden},
pred AS (
  SELECT id, sum((((13 * k + 20) % 17) - 8) / 32.0 * x) - 1.0 AS logit FROM h3 GROUP BY id
),
scored AS (
  SELECT s.customer_unique_id, p.logit, 1.0 / (1.0 + exp(-p.logit)) AS probability, s.region_out,
    s.total_ordenes, s.ticket_maximo, s.uso_credito_historico, s.reviews_negativas,
    s.cuotas_maximas_historico, s.propenso_credito
  FROM served s JOIN pred p ON p.id = s.customer_unique_id
),
segs AS (
  SELECT *,
    CASE WHEN probability >= 0.3 AND reviews_negativas > 3 THEN 'REVISAR'
         WHEN probability >= 0.3 AND cuotas_maximas_historico >= 10 THEN 'PREMIUM'
         WHEN probability >= 0.3 THEN 'CANDIDATO'
         WHEN probability > 0.15 AND total_ordenes >= 3 THEN 'POTENCIAL'
         ELSE 'NO_CANDIDATO' END AS segmento
  FROM scored
),
score_rows AS (
  SELECT customer_unique_id, round(probability, 4) AS probabilidad,
    CAST(floor(probability * 1000) AS INTEGER) AS score_credito, segmento,
    CASE segmento
      WHEN 'REVISAR' THEN 'Alta propensión pero historial de insatisfacción'
      WHEN 'PREMIUM' THEN 'Alta propensión y experiencia con crédito a largo plazo'
      WHEN 'CANDIDATO' THEN 'Perfil con alta propensión a crédito'
      WHEN 'POTENCIAL' THEN 'Baja propensión actual pero cliente recurrente — seguimiento recomendado'
      ELSE 'Sin señales suficientes de propensión a crédito' END AS motivo,
    region_out AS region, total_ordenes, ticket_maximo,
    CAST(uso_credito_historico AS DOUBLE) AS uso_credito_historico
  FROM segs
),
steps AS (
  SELECT probability AS s, sum(propenso_credito) AS pos, count(*) - sum(propenso_credito) AS neg
  FROM scored GROUP BY probability
),
cum AS (
  SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS cum_pos,
    sum(pos + neg) OVER (ORDER BY s DESC) AS cum_all FROM steps
),
ranks AS (
  SELECT CASE WHEN sum(pos) > 0 THEN sum(pos * cum_pos / cum_all) / sum(pos) END AS average_precision,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(neg * (cum_pos - pos / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM cum
),
cm AS (
  SELECT count(*) FILTER (WHERE propenso_credito = 0 AND probability < 0.3) AS tn,
    count(*) FILTER (WHERE propenso_credito = 0 AND probability >= 0.3) AS fp,
    count(*) FILTER (WHERE propenso_credito = 1 AND probability < 0.3) AS fn,
    count(*) FILTER (WHERE propenso_credito = 1 AND probability >= 0.3) AS tp
  FROM scored
)"""


SCORES_SQL_CTE = _network_sql("alto_valor_serve")

PREDICT_PROPENSITY_SQL = SCORES_SQL_CTE + " SELECT customer_unique_id, logit, probability FROM scored"
MODEL_ROUNDTRIP_SQL = SCORES_SQL_CTE + " SELECT customer_unique_id, probability FROM scored"
AVERAGE_PRECISION_SQL = SCORES_SQL_CTE + " SELECT average_precision FROM ranks"
ROC_AUC_SQL = SCORES_SQL_CTE + " SELECT roc_auc FROM ranks"
CONFUSION_MATRIX_SQL = SCORES_SQL_CTE + """
SELECT 0 AS actual, 0 AS predicted, tn AS count FROM cm UNION ALL SELECT 0, 1, fp FROM cm
UNION ALL SELECT 1, 0, fn FROM cm UNION ALL SELECT 1, 1, tp FROM cm"""
EVALUATION_REPORT_SQL = SCORES_SQL_CTE + """
SELECT r.average_precision, r.roc_auc, c.tn, c.fp, c.fn, c.tp,
  CASE WHEN c.tp + c.fp > 0 THEN c.tp / (c.tp + c.fp) ELSE 0.0 END AS precision_pos,
  CASE WHEN c.tp + c.fn > 0 THEN c.tp / (c.tp + c.fn) ELSE 0.0 END AS recall_pos,
  CASE WHEN c.tp > 0 THEN 2.0 * c.tp / (2 * c.tp + c.fp + c.fn) ELSE 0.0 END AS f1_pos,
  CASE WHEN c.tn + c.fp + c.fn + c.tp > 0 THEN (c.tp + c.tn) / (c.tn + c.fp + c.fn + c.tp) ELSE 0.0 END AS accuracy,
  c.tp + c.fn AS positives, c.tn + c.fp + c.fn + c.tp AS rows
FROM ranks r, cm c"""

REGION_EMBEDDING_SQL = TRAINING_TABLE_SQL_CTE + """
SELECT customer_unique_id, list_concat(features, [
  ((((7 * region_encoded + 0) % 17) - 8) / 8.0), ((((7 * region_encoded + 13 + region_encoded) % 17) - 8) / 8.0),
  ((((7 * region_encoded + 26 + 2 * region_encoded) % 17) - 8) / 8.0),
  ((((7 * region_encoded + 39 + 3 * region_encoded) % 17) - 8) / 8.0)]) AS model_input
FROM training"""

WEIGHTED_LOG_LOSS_SQL = _network_sql("alto_valor_train") + """,
pw AS (
  SELECT greatest(floor((count(*) FILTER (WHERE propenso_credito = 0))
                        / greatest(count(*) FILTER (WHERE propenso_credito = 1), 1)), 1) AS w FROM profiles
)
SELECT count(*) AS rows, avg(
  (SELECT w FROM pw) * propenso_credito * (greatest(-logit, 0) + ln(1 + exp(-abs(logit))))
  + (1 - propenso_credito) * (greatest(logit, 0) + ln(1 + exp(-abs(logit))))) AS loss
FROM scored"""

CLASSIFICATION_REPORT_SQL = SCORES_SQL_CTE + """,
q AS (
  SELECT tn, fp, fn, tp, tn + fp + fn + tp AS total,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1
  FROM cm
),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
    CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1, tn + fp AS s0, tp + fn AS s1 FROM q
)
SELECT '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total > 0 THEN (tn + tp) / total ELSE 0.0 END, total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN total > 0 THEN (p0 * s0 + p1 * s1) / total ELSE 0.0 END,
  CASE WHEN total > 0 THEN (r0 * s0 + r1 * s1) / total ELSE 0.0 END,
  CASE WHEN total > 0 THEN (f0 * s0 + f1 * s1) / total ELSE 0.0 END, total FROM f"""
