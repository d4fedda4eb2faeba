"""Predict who will pay by credit card in the next half year, tested on a later half year than the one learned from."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.operators import network as nn
from propensa.operators.metrics import ranking_metrics
from propensa.operators.preprocessing import fit_preprocessor
from propensa.operators.profiles import build_profiles_as_of
from propensa.operators.quality import imbalance_ratio
from propensa.operators.sampling import stratified_split
from propensa.operators.training import TrainConfig, train_network
from propensa.plans.model import log_run, run_parameters
from propensa.session import run_dir, source_dir
from propensa.sources.raw import read_raw_tables
from propensa.sources.versions import new_version

KEY = "customer_unique_id"
LEARN_AS_OF, TEST_AS_OF = dt.datetime(2017, 10, 1), dt.datetime(2018, 4, 1)


def people_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime, end: dt.datetime) -> DataFrame:
    """Profiles as they stood at ``as_of``, as a table whose label is credit use from then until ``end``."""
    path = run_dir(spark, "people_as_of")
    build_profiles_as_of(read_raw_tables(spark, tables_dir), as_of, end).withColumnRenamed("credito_futuro", "propenso_credito").write.parquet(path)
    return spark.read.parquet(path)


def future_credit_model(spark: SparkSession, tables_dir: str, cfg: TrainConfig | None = None) -> DataFrame:
    """Train on one half year and return each person's probability and label for the next one.

    Scaler, median ticket, regions, class weight and the best epoch come from the
    training people alone. The model is stored apart from the one that campaigns use,
    with its preprocessor, its log and its quality on the test people.
    """
    people = people_as_of(spark, tables_dir, LEARN_AS_OF, TEST_AS_OF)
    root = new_version(source_dir(spark, tables_dir, "future_credit_models"))
    part = lambda name: os.path.join(root, name)
    pre = fit_preprocessor(people)
    pre.save(spark, part("preprocessor"))
    stratified_split(pre.training_table(people)).write.parquet(part("rows"))
    rows = spark.read.parquet(part("rows"))
    learned, held = rows.where("split = 'train'"), rows.where("split = 'holdout'")
    weight = int(imbalance_ratio(people).first()["pos_weight"])
    result = train_network(learned, held, weight, len(pre.vocabulary), cfg)
    nn.save_weights(spark, result.best_weights, part("best"))

    tested = pre.training_table(people_as_of(spark, tables_dir, TEST_AS_OF, config.CUTOFF))
    nn.with_prediction(tested, result.best_weights).select(KEY, F.col("label").alias("credito_futuro"), "probability").write.parquet(part("test_predictions"))
    predictions = spark.read.parquet(part("test_predictions"))
    run = log_run(spark, result, run_parameters(result, weight, len(pre.vocabulary), learned.count(), held.count(), cfg), part("log"))
    ranking_metrics(predictions, "credito_futuro").select(F.lit(run).alias("run"), "average_precision", "roc_auc").write.parquet(part("test_metrics"))
    return predictions
