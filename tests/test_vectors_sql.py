"""Feature vectors, the training table, the network input, the loss and the report agree with SQL."""

from __future__ import annotations

import pytest

from propensa.plans import features, model
from tests.helpers import spark_vs_sql

CASES = [
    ("feature_vector", features.feature_vector, features.FEATURE_VECTOR_SQL),
    ("scaler_transform", features.scaler_transform, features.SCALER_TRANSFORM_SQL),
    ("build_training_table", features.build_training_table, features.BUILD_TRAINING_TABLE_SQL),
    ("region_embedding", model.region_embedding, model.REGION_EMBEDDING_SQL),
    ("weighted_log_loss", model.weighted_log_loss, model.WEIGHTED_LOG_LOSS_SQL),
    ("classification_report", model.classification_report, model.CLASSIFICATION_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_sf001_matches_sql(spark, sf001, name, job, sql):
    spark_vs_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, name, job, sql):
    spark_vs_sql(job(spark, odd_dir), odd_dir, sql)
