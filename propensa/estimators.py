"""``pyspark.ml`` stages over the library's operators.

These let a Spark user compose the fitted steps with ``pyspark.ml.Pipeline``:

* :class:`ProfilePreprocessor` fits the scaler statistics, median ticket and
  region vocabulary; its model adds the scaled ``features`` and
  ``region_encoded`` columns (training or serving rule).
* :class:`PropensityClassifier` trains the network (data-parallel, see
  :mod:`propensa.operators.training`); its model adds ``logit`` and
  ``probability``.
* :class:`CreditSegmenter` turns the probability into the 0-1000 score and
  the business segment.

Fitted models save and load through ``model.write().save(path)`` and
``Class.load(path)``, storing their state as small Parquet tables.
"""

from __future__ import annotations

import json
import os

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.operators import features as feats
from propensa.operators import network as nn
from propensa.operators import scoring
from propensa.operators.preprocessing import Preprocessor, fit_preprocessor
from propensa.operators.quality import imbalance_ratio
from propensa.operators.sampling import stratified_split
from propensa.operators.training import SHARDS, TrainConfig, train_network


class _RuleParams(Params):
    highValueRule = Param(Params._dummy(), "highValueRule",
                          "high-value flag: 'median' (training rule) or 'own_mean' (serving rule)",
                          typeConverter=TypeConverters.toString)
    serving = Param(Params._dummy(), "serving", "scoring-time features (no freight figure)",
                    typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(highValueRule=feats.MEDIAN_RULE, serving=False)


class ProfilePreprocessor(Estimator, _RuleParams):
    """Fits the feature preprocessor on a profile table."""

    @keyword_only
    def __init__(self, highValueRule: str = feats.MEDIAN_RULE, serving: bool = False):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ProfilePreprocessorModel":
        model = ProfilePreprocessorModel(fit_preprocessor(dataset))
        return self._copyValues(model)


class _StateWriter(MLWriter):
    def __init__(self, instance, save_state):
        super().__init__()
        self.instance = instance
        self.save_state = save_state

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.save_state(self.sparkSession, path)


class _StateReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.cls._load_state(self.sparkSession, path)
        DefaultParamsReader.getAndSetParams(model, metadata)
        model._resetUid(metadata["uid"])
        return model


class ProfilePreprocessorModel(Model, _RuleParams, MLWritable, MLReadable):
    """Adds scaled ``features`` and ``region_encoded`` (and ``region_out``) to profiles."""

    def __init__(self, preprocessor: Preprocessor | None = None):
        super().__init__()
        self.preprocessor = preprocessor

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pre = self.preprocessor
        d = feats.with_feature_vector(dataset, self.getOrDefault("highValueRule"), pre.median_ticket,
                                      serving=self.getOrDefault("serving"), name="_raw_features")
        d = d.withColumn("region_out", pre.fallback_region(F.col("region")))
        d = d.withColumn("region_encoded", pre.region_index(F.col("region_out")))
        if "propenso_credito" in d.columns and "label" not in d.columns:
            d = d.withColumn("label", F.col("propenso_credito").cast("int"))
        return d.withColumn("features", pre.scaled(F.col("_raw_features"))).drop("_raw_features")

    def write(self) -> MLWriter:
        return _StateWriter(self, lambda spark, path: self.preprocessor.save(spark, os.path.join(path, "state")))

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader(cls)

    @classmethod
    def _load_state(cls, spark: SparkSession, path: str) -> "ProfilePreprocessorModel":
        return cls(Preprocessor.load(spark, os.path.join(path, "state")))


class _TrainParams(Params):
    epochs = Param(Params._dummy(), "epochs", "training epochs", typeConverter=TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "mini-batch rows", typeConverter=TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam learning rate", typeConverter=TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "seed of split, resample, order and dropout", typeConverter=TypeConverters.toInt)
    shards = Param(Params._dummy(), "shards", "tasks that train side by side", typeConverter=TypeConverters.toInt)
    numRegions = Param(Params._dummy(), "numRegions", "region vocabulary size", typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(epochs=config.EPOCHS, batchSize=config.BATCH_SIZE, learningRate=config.LEARNING_RATE,
                         seed=config.SEED, shards=SHARDS)


class PropensityClassifier(Estimator, _TrainParams):
    """Trains the network on (features, region_encoded, label), keeping the best holdout epoch.

    Rows with a ``split`` column use its 'train' / 'holdout' parts; otherwise
    an exact stratified 80/20 split is drawn with the seed.
    """

    @keyword_only
    def __init__(self, epochs: int = config.EPOCHS, batchSize: int = config.BATCH_SIZE,
                 learningRate: float = config.LEARNING_RATE, seed: int = config.SEED,
                 shards: int = SHARDS, numRegions: int | None = None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "PropensityModel":
        seed = self.getOrDefault("seed")
        d = dataset if "split" in dataset.columns else stratified_split(dataset, seed=seed)
        train = d.filter(F.col("split") == "train")
        holdout = d.filter(F.col("split") == "holdout")
        pw = int(imbalance_ratio(train, "label").first()["pos_weight"])
        regions = (self.getOrDefault("numRegions") if self.isDefined("numRegions")
                   else int(d.agg(F.max("region_encoded")).first()[0]) + 1)
        cfg = TrainConfig(epochs=self.getOrDefault("epochs"), batch_size=self.getOrDefault("batchSize"),
                          learning_rate=self.getOrDefault("learningRate"), seed=seed,
                          shards=self.getOrDefault("shards"))
        result = train_network(train, holdout, pw, regions, cfg)
        model = PropensityModel(result.best_weights, result.history, result.best_epoch)
        return self._copyValues(model)


class PropensityModel(Model, _TrainParams, MLWritable, MLReadable):
    """Adds ``logit`` and ``probability`` from the kept network weights."""

    def __init__(self, weights: nn.Params | None = None, history: list[dict] | None = None,
                 best_epoch: int | None = None):
        super().__init__()
        self.weights = weights
        self.history = history or []
        self.best_epoch = best_epoch

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return nn.with_prediction(dataset, self.weights)

    def write(self) -> MLWriter:
        def save(spark, path):
            nn.save_weights(spark, self.weights, os.path.join(path, "weights"))
            spark.createDataFrame([(json.dumps({"history": self.history, "best_epoch": self.best_epoch}),)],
                                  "state string").coalesce(1).write.parquet(
                os.path.join(path, "history"))
        return _StateWriter(self, save)

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader(cls)

    @classmethod
    def _load_state(cls, spark: SparkSession, path: str) -> "PropensityModel":
        state = json.loads(spark.read.parquet(os.path.join(path, "history")).first()["state"])
        return cls(nn.load_weights(spark, os.path.join(path, "weights")), state["history"], state["best_epoch"])


class CreditSegmenter(Transformer, MLWritable, MLReadable):
    """Adds ``score_credito``, ``probabilidad``, ``segmento`` and ``motivo`` from ``probability``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        d = scoring.with_segments(dataset)
        return d.withColumns({
            "score_credito": scoring.credit_score(F.col("probability")),
            "probabilidad": scoring.rounded_probability(F.col("probability")),
        })

    def write(self) -> MLWriter:
        return _StateWriter(self, lambda spark, path: None)

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader(cls)

    @classmethod
    def _load_state(cls, spark: SparkSession, path: str) -> "CreditSegmenter":
        return cls()
