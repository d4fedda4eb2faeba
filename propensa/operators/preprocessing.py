"""The fitted feature preprocessor: scaler statistics, median ticket, region vocabulary.

Fitting runs three small distributed aggregations (the exact median, then the
17 means and population deviations, then the distinct regions); only 17 pairs
of numbers, one median and a handful of region names reach the driver.
Transforming is a projection with those values as literals, so it stays in
generated code and needs no join.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.functions.numbers import exact_avg
from propensa.operators import features as feats
from propensa.operators.ranking import exact_median
from propensa.schemas import FEATURE_NAMES
from propensa.sources.versions import latest_version, new_version

# Written last by ``Preprocessor.save``: a version with it is complete.
COMPLETE_MARKER = "median/_SUCCESS"

# Largest region vocabulary accepted; regions come from a fixed mapping, so
# anything larger means the input is not a profile table.
MAX_VOCABULARY = 10_000


@dataclass
class Preprocessor:
    means: list[float]
    scales: list[float]
    median_ticket: float | None
    vocabulary: list[str]
    feature_names: list[str] = field(default_factory=lambda: list(FEATURE_NAMES))

    # -- columns ---------------------------------------------------------------
    def scaled(self, features: Column) -> Column:
        """(x - mean) / scale per position, on an array column of 17 values."""
        return F.array(*[
            (features.getItem(i) - F.lit(float(m))) / F.lit(float(s))
            for i, (m, s) in enumerate(zip(self.means, self.scales))
        ])

    def fallback_region(self, region: Column) -> Column:
        """The region when it is exactly a vocabulary entry, else 'Desconocido'."""
        return F.when(region.isin(self.vocabulary), region).otherwise(F.lit(config.UNKNOWN_REGION))

    def region_index(self, region: Column) -> Column:
        """0-based vocabulary position of an in-vocabulary region."""
        vocab = F.array(*[F.lit(v) for v in self.vocabulary])
        return (F.array_position(vocab, region) - 1).cast("int")

    # -- tables ----------------------------------------------------------------
    def training_table(self, profiles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """customer_unique_id, scaled training features, region index and label (plus ``keep`` columns)."""
        d = feats.with_feature_vector(profiles, feats.MEDIAN_RULE, self.median_ticket, name="raw_features")
        region = F.coalesce(F.col("region"), F.lit(config.UNKNOWN_REGION))
        return d.select(
            *keep,
            "customer_unique_id",
            self.scaled(F.col("raw_features")).alias("features"),
            self.region_index(self.fallback_region(region)).alias("region_encoded"),
            F.col("propenso_credito").cast("int").alias("label"),
        )

    def scaler_rows(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(i, n, float(m), float(s)) for i, (n, m, s) in
             enumerate(zip(self.feature_names, self.means, self.scales))],
            "position int, feature string, mean double, scale double")

    def vocabulary_rows(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(r, i) for i, r in enumerate(self.vocabulary)], "region string, region_index int")

    # -- storage ---------------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Write scaler, vocabulary and median as three small Parquet tables into the new folder ``path``.

        The median is written last, so its commit marker marks the state complete.
        """
        self.scaler_rows(spark).coalesce(1).write.parquet(os.path.join(path, "scaler"))
        self.vocabulary_rows(spark).coalesce(1).write.parquet(os.path.join(path, "vocabulary"))
        spark.createDataFrame([(self.median_ticket,)], "median_ticket double").coalesce(1).write.parquet(
            os.path.join(path, "median"))

    def publish(self, spark: SparkSession, root: str) -> str:
        """Save as a new version under ``root``; returns its folder."""
        path = new_version(root)
        self.save(spark, path)
        return path

    @staticmethod
    def load_latest(spark: SparkSession, root: str) -> "Preprocessor":
        return Preprocessor.load(spark, latest_version(spark, root, marker=COMPLETE_MARKER))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Preprocessor":
        scaler = spark.read.parquet(os.path.join(path, "scaler")).orderBy("position").collect()
        vocab = spark.read.parquet(os.path.join(path, "vocabulary")).orderBy("region_index").collect()
        median = spark.read.parquet(os.path.join(path, "median")).first()["median_ticket"]
        return Preprocessor(
            means=[r["mean"] for r in scaler], scales=[r["scale"] for r in scaler],
            median_ticket=median, vocabulary=[r["region"] for r in vocab],
            feature_names=[r["feature"] for r in scaler])


def fit_vocabulary(profiles: DataFrame) -> list[str]:
    """Distinct regions (null read as 'Desconocido') plus 'Desconocido', in code-point order."""
    rows = (profiles.select(F.coalesce(F.col("region"), F.lit(config.UNKNOWN_REGION)).alias("r"))
            .distinct().limit(MAX_VOCABULARY + 1).collect())
    if len(rows) > MAX_VOCABULARY:
        raise ValueError("region vocabulary exceeds its bound; is the input a profile table?")
    return sorted({r["r"] for r in rows} | {config.UNKNOWN_REGION})


def fit_scaler(training_features: DataFrame, names: list[str] = FEATURE_NAMES) -> tuple[list[float], list[float]]:
    """Per-feature mean and population deviation (a zero deviation gives scale 1)."""
    values = [F.col("raw_features").getItem(i) for i in range(len(names))]
    # Exact decimal sums, so that the statistics don't depend on how rows are partitioned.
    means = [m if m is not None else 0.0 for m in training_features.agg(*[exact_avg(x).alias(f"m{i}") for i, x in enumerate(values)]).first()]
    row = training_features.agg(*[F.sqrt(exact_avg((x - F.lit(m)) * (x - F.lit(m)))).alias(f"s{i}") for i, (x, m) in enumerate(zip(values, means))]).first()
    scales = []
    for i in range(len(names)):
        s = row[f"s{i}"]
        scales.append(1.0 if s is None or s <= 1e-12 * max(1.0, abs(means[i])) else float(s))
    return means, scales


def fit_preprocessor(profiles: DataFrame) -> Preprocessor:
    """Fit on all given profiles: the median first, since the high-value flag needs it."""
    median = exact_median(profiles, "ticket_promedio_historico")
    d = feats.with_feature_vector(profiles, feats.MEDIAN_RULE, median, name="raw_features")
    means, scales = fit_scaler(d)
    return Preprocessor(means=means, scales=scales, median_ticket=median,
                        vocabulary=fit_vocabulary(profiles))

