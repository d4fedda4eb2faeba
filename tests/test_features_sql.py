"""Profile summaries and derived features agree with their SQL statements."""

from __future__ import annotations

import pytest

from propensa.plans import features, profiles
from tests.helpers import spark_vs_sql

CASES = [
    ("build_customer_profiles", profiles.build_customer_profiles, profiles.BUILD_CUSTOMER_PROFILES_SQL),
    ("label_distribution", profiles.label_distribution, profiles.LABEL_DISTRIBUTION_SQL),
    ("imbalance_ratio", profiles.imbalance_ratio, profiles.IMBALANCE_RATIO_SQL),
    ("ticket_median", profiles.ticket_median, profiles.TICKET_MEDIAN_SQL),
    ("profile_contract_check", profiles.profile_contract_check, profiles.PROFILE_CONTRACT_CHECK_SQL),
    ("export_profile_csv", profiles.export_profile_csv, profiles.EXPORT_PROFILE_CSV_SQL),
    ("read_profile_store", profiles.read_profile_store, profiles.READ_PROFILE_STORE_SQL),
    ("freight_ratio", features.freight_ratio, features.FREIGHT_RATIO_SQL),
    ("purchase_frequency", features.purchase_frequency, features.PURCHASE_FREQUENCY_SQL),
    ("behavior_score", features.behavior_score, features.BEHAVIOR_SCORE_SQL),
    ("repeat_customer_flag", features.repeat_customer_flag, features.REPEAT_CUSTOMER_FLAG_SQL),
    ("high_value_flag", features.high_value_flag, features.HIGH_VALUE_FLAG_SQL),
    ("serving_features", features.serving_features, features.SERVING_FEATURES_SQL),
    ("fit_feature_preprocessor", features.fit_feature_preprocessor, features.FIT_FEATURE_PREPROCESSOR_SQL),
    ("preprocessor_roundtrip", features.preprocessor_roundtrip, features.PREPROCESSOR_ROUNDTRIP_SQL),
    ("region_index", features.region_index, features.REGION_INDEX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_sf001_matches_sql(spark, sf001, name, job, sql):
    spark_vs_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, name, job, sql):
    spark_vs_sql(job(spark, odd_dir), odd_dir, sql)
