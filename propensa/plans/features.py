"""Feature jobs: derived features, the fitted preprocessor and the training table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.operators import features as feats
from propensa.operators.preprocessing import COMPLETE_MARKER, Preprocessor, fit_preprocessor
from propensa.plans import ingest
from propensa.plans.profiles import current_build, stored_profiles
from propensa.schemas import FEATURE_NAMES
from propensa.session import run_dir, source_dir, store_dir
from propensa.sources.profile_store import read_profile_store
from propensa.sources.versions import list_versions, new_version

KEY = "customer_unique_id"


def fitted(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Preprocessor]:
    """The newest stored profiles and the preprocessor fitted on all of them, which is stored for each build."""
    sink, path = current_build(spark, tables_dir)
    profiles, root = read_profile_store(spark, path, sink), _preprocessors(spark, tables_dir, path)
    if list_versions(spark, root, COMPLETE_MARKER):
        return profiles, Preprocessor.load_latest(spark, root)
    pre = fit_preprocessor(profiles)
    pre.publish(spark, root)
    return profiles, pre


def _preprocessors(spark: SparkSession, tables_dir: str, build: str) -> str:
    return source_dir(spark, tables_dir, "preprocessors", os.path.basename(build))


# --- derived features ----------------------------------------------------------

def freight_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight over mean ticket per person (0: the profile carries no freight)."""
    p = stored_profiles(spark, tables_dir)
    return p.select(KEY, feats.freight_ratio(p).cast("double").alias("ratio_flete_ticket"))


def purchase_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per 30-day month of tenure."""
    p = stored_profiles(spark, tables_dir)
    return p.select(KEY, feats.purchase_frequency(p).alias("frecuencia_compra"))


def behavior_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted satisfaction, punctuality and frequency score."""
    p = stored_profiles(spark, tables_dir)
    return p.select(KEY, feats.behavior_score(p, feats.purchase_frequency(p)).alias("score_comportamiento"))


def repeat_customer_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for people with more than one order."""
    p = stored_profiles(spark, tables_dir)
    return p.select(KEY, feats.repeat_customer_flag(p).alias("es_recurrente"))


def high_value_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-time high-value flag against the exact population median."""
    p, pre = fitted(spark, tables_dir)
    return p.select(KEY, feats.high_value_flag(p, pre.median_ticket).alias("alto_valor"))


def serving_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring-time derived features (own-mean high-value rule, no freight)."""
    p = stored_profiles(spark, tables_dir)
    d = feats.with_derived_features(p, feats.OWN_MEAN_RULE, serving=True)
    return d.select(KEY, "ratio_flete_ticket", "frecuencia_compra", "score_comportamiento",
                    "es_recurrente", "alto_valor")


def feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 unscaled training features per person, in model order."""
    p, pre = fitted(spark, tables_dir)
    return feats.with_feature_vector(p, feats.MEDIAN_RULE, pre.median_ticket).select(KEY, "features")


FEATURES_SQL_CTE = ingest.ORDER_FACTS_SQL_CTE + """,
med AS (SELECT median(ticket_promedio_historico) AS m FROM profiles),
feat AS (
  SELECT p.*,
    0.0 AS ratio_flete_ticket,
    coalesce(p.total_ordenes / CASE WHEN p.antiguedad_dias / 30.0 < 1.0 THEN 1.0 ELSE p.antiguedad_dias / 30.0 END,
      0.0) AS frecuencia_compra,
    CASE WHEN p.total_ordenes > 1 THEN 1 ELSE 0 END AS es_recurrente,
    CASE WHEN p.ticket_maximo > (SELECT m FROM med) THEN 1 ELSE 0 END AS alto_valor_train,
    -- max strictly above the mean, stated exactly: max * count > sum
    CASE WHEN CAST(p.ticket_maximo AS DECIMAL(38,12)) * r.ticket_count > r.ticket_sum_exact
         THEN 1 ELSE 0 END AS alto_valor_serve
  FROM profiles p LEFT JOIN rollup r ON p.customer_unique_id = r.customer_unique_id
),
feat2 AS (
  SELECT *, coalesce(CAST(0.4 AS DOUBLE) * score_promedio_historico
      + CAST(0.3 AS DOUBLE) * (1.0 / CASE WHEN retrasos_promedio < 1.0 THEN 1.0 ELSE retrasos_promedio END)
      + CAST(0.3 AS DOUBLE) * frecuencia_compra, 0.0) AS score_comportamiento
  FROM feat
)"""

FREIGHT_RATIO_SQL = FEATURES_SQL_CTE + " SELECT customer_unique_id, ratio_flete_ticket FROM feat2"
PURCHASE_FREQUENCY_SQL = FEATURES_SQL_CTE + " SELECT customer_unique_id, frecuencia_compra FROM feat2"
BEHAVIOR_SCORE_SQL = FEATURES_SQL_CTE + " SELECT customer_unique_id, score_comportamiento FROM feat2"
REPEAT_CUSTOMER_FLAG_SQL = FEATURES_SQL_CTE + " SELECT customer_unique_id, es_recurrente FROM feat2"
HIGH_VALUE_FLAG_SQL = FEATURES_SQL_CTE + " SELECT customer_unique_id, alto_valor_train AS alto_valor FROM feat2"
SERVING_FEATURES_SQL = FEATURES_SQL_CTE + """ SELECT customer_unique_id, ratio_flete_ticket, frecuencia_compra,
  score_comportamiento, es_recurrente, alto_valor_serve AS alto_valor FROM feat2"""

_FEATURE_EXPRS = [
    "CAST(total_ordenes AS DOUBLE)", "ticket_promedio_historico", "ticket_maximo",
    "CAST(cuotas_maximas_historico AS DOUBLE)", "CAST(uso_credito_historico AS DOUBLE)",
    "score_promedio_historico", "CAST(reviews_negativas AS DOUBLE)", "dias_entrega_promedio",
    "retrasos_promedio", "CAST(categorias_exploradas AS DOUBLE)", "CAST(antiguedad_dias AS DOUBLE)",
    "CAST(dias_desde_ultima_compra AS DOUBLE)", "ratio_flete_ticket", "frecuencia_compra",
    "score_comportamiento", "CAST(es_recurrente AS DOUBLE)", "CAST(alto_valor_train AS DOUBLE)",
]

FIT_FEATURE_PREPROCESSOR_SQL = FEATURES_SQL_CTE + "\n" + " UNION ALL ".join(
    f"SELECT {i} AS position, '{name}' AS feature, avg({e}) AS mean, "
    f"CASE WHEN coalesce(stddev_pop({e}), 0) = 0 THEN 1.0 ELSE stddev_pop({e}) END AS scale FROM feat2"
    for i, (name, e) in enumerate(zip(FEATURE_NAMES, _FEATURE_EXPRS)))


# --- the preprocessor ------------------------------------------------------------

def fit_feature_preprocessor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit scaler statistics, median ticket and region vocabulary; store and return the scaler."""
    sink, path = current_build(spark, tables_dir)
    pre = fit_preprocessor(read_profile_store(spark, path, sink))
    pre.publish(spark, _preprocessors(spark, tables_dir, path))
    return pre.scaler_rows(spark)


def preprocessor_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fitted state, load it back and return the loaded scaler."""
    _, pre = fitted(spark, tables_dir)
    path = run_dir(spark, "preprocessor")
    pre.save(spark, path)
    loaded = Preprocessor.load(spark, path)
    if (loaded.means != pre.means or loaded.scales != pre.scales
            or loaded.vocabulary != pre.vocabulary or loaded.median_ticket != pre.median_ticket):
        raise RuntimeError("loaded preprocessor differs from the fitted one")
    return loaded.scaler_rows(spark)


PREPROCESSOR_ROUNDTRIP_SQL = FIT_FEATURE_PREPROCESSOR_SQL


def region_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted region vocabulary with each region's index."""
    _, pre = fitted(spark, tables_dir)
    pre.vocabulary_rows(spark).write.parquet(new_version(store_dir(spark, "region_vocabulary")))
    return pre.vocabulary_rows(spark)


REGION_INDEX_SQL = ingest.ORDER_FACTS_SQL_CTE + """,
v AS (SELECT DISTINCT coalesce(region, 'Desconocido') AS region FROM profiles
      UNION SELECT 'Desconocido')
SELECT region, CAST(row_number() OVER (ORDER BY region COLLATE "C") - 1 AS INTEGER) AS region_index FROM v"""


def scaler_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring-time feature vectors scaled with the stored statistics."""
    p, pre = fitted(spark, tables_dir)
    d = feats.with_feature_vector(p, feats.OWN_MEAN_RULE, serving=True, name="raw_features")
    return d.select(KEY, pre.scaled(F.col("raw_features")).alias("features"))


def build_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled training features, region index and label per person, kept for reuse."""
    p, pre = fitted(spark, tables_dir)
    path = run_dir(spark, "training_table")
    pre.training_table(p).write.parquet(path)
    return spark.read.parquet(path)


def training_state(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, Preprocessor]:
    """(profiles, persisted training table, preprocessor) for the model jobs."""
    p, pre = fitted(spark, tables_dir)
    path = run_dir(spark, "training_table")
    pre.training_table(p).write.parquet(path)
    return p, spark.read.parquet(path), pre



_STATS_CTE = ",\nstats AS (" + " UNION ALL ".join(
    f"SELECT {i} AS k, avg({e}) AS mu, CASE WHEN coalesce(stddev_pop({e}), 0) = 0 THEN 1.0 "
    f"ELSE stddev_pop({e}) END AS sd FROM feat2" for i, e in enumerate(_FEATURE_EXPRS)) + """),
vocab AS (
  SELECT region, CAST(row_number() OVER (ORDER BY region COLLATE "C") - 1 AS INTEGER) AS idx FROM (
    SELECT DISTINCT coalesce(region, 'Desconocido') AS region FROM profiles UNION SELECT 'Desconocido'))"""


def _vector_sql(exprs: list[str], scaled: bool) -> str:
    if not scaled:
        return "[" + ", ".join(exprs) + "]"
    return "[" + ", ".join(
        f"({e} - (SELECT mu FROM stats WHERE k = {i})) / (SELECT sd FROM stats WHERE k = {i})"
        for i, e in enumerate(exprs)) + "]"


_SERVE_EXPRS = _FEATURE_EXPRS[:16] + ["CAST(alto_valor_serve AS DOUBLE)"]

FEATURE_VECTOR_SQL = (FEATURES_SQL_CTE + " SELECT customer_unique_id, "
                      + _vector_sql(_FEATURE_EXPRS, False) + " AS features FROM feat2")
SCALER_TRANSFORM_SQL = (FEATURES_SQL_CTE + _STATS_CTE + " SELECT customer_unique_id, "
                        + _vector_sql(_SERVE_EXPRS, True) + " AS features FROM feat2")
TRAINING_TABLE_SQL_CTE = FEATURES_SQL_CTE + _STATS_CTE + """,
training AS (
  SELECT f.customer_unique_id, """ + _vector_sql(_FEATURE_EXPRS, True) + """ AS features,
    v.idx AS region_encoded, f.propenso_credito AS label
  FROM feat2 f JOIN vocab v ON coalesce(f.region, 'Desconocido') = v.region
)"""
BUILD_TRAINING_TABLE_SQL = TRAINING_TABLE_SQL_CTE + " SELECT * FROM training"
