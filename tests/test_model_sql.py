"""Inference, scores, segments and metrics with the fixed network agree with SQL."""

from __future__ import annotations

import pytest

from propensa.plans import model, scoring
from tests.helpers import spark_vs_sql

CASES = [
    ("predict_propensity", model.predict_propensity, model.PREDICT_PROPENSITY_SQL),
    ("model_roundtrip", model.model_roundtrip, model.MODEL_ROUNDTRIP_SQL),
    ("average_precision", model.average_precision, model.AVERAGE_PRECISION_SQL),
    ("roc_auc", model.roc_auc, model.ROC_AUC_SQL),
    ("confusion_matrix", model.confusion_matrix, model.CONFUSION_MATRIX_SQL),
    ("evaluation_report", model.evaluation_report, model.EVALUATION_REPORT_SQL),
    ("credit_score", scoring.credit_score, scoring.CREDIT_SCORE_SQL),
    ("segment_rules", scoring.segment_rules, scoring.SEGMENT_RULES_SQL),
    ("score_profiles_batch", scoring.score_profiles_batch, scoring.SCORE_PROFILES_BATCH_SQL),
    ("score_profiles_fitted_median", scoring.score_profiles_fitted_median,
     scoring.SCORE_PROFILES_FITTED_MEDIAN_SQL),
    ("candidates", scoring.candidates, scoring.CANDIDATES_SQL),
    ("top_candidates", scoring.top_candidates, scoring.TOP_CANDIDATES_SQL),
    ("segment_distribution", scoring.segment_distribution, scoring.SEGMENT_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_sf001_matches_sql(spark, sf001, name, job, sql):
    spark_vs_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, name, job, sql):
    spark_vs_sql(job(spark, odd_dir), odd_dir, sql)
