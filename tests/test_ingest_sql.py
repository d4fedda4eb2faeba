"""Each ingest job agrees with its SQL statement over the raw tables."""

from __future__ import annotations

import pytest

from propensa.plans import ingest
from tests.helpers import spark_vs_sql

CASES = [
    ("load_raw_tables", ingest.load_raw_tables, ingest.LOAD_RAW_TABLES_SQL),
    ("parse_order_dates", ingest.parse_order_dates, ingest.PARSE_ORDER_DATES_SQL),
    ("impute_approval", ingest.impute_approval, ingest.IMPUTE_APPROVAL_SQL),
    ("delivery_days", ingest.delivery_days, ingest.DELIVERY_DAYS_SQL),
    ("delay_days", ingest.delay_days, ingest.DELAY_DAYS_SQL),
    ("fill_review_text", ingest.fill_review_text, ingest.FILL_REVIEW_TEXT_SQL),
    ("normalize_review_score", ingest.normalize_review_score, ingest.NORMALIZE_REVIEW_SCORE_SQL),
    ("negative_review_flag", ingest.negative_review_flag, ingest.NEGATIVE_REVIEW_FLAG_SQL),
    ("floor_installments", ingest.floor_installments, ingest.FLOOR_INSTALLMENTS_SQL),
    ("drop_payment_reversals", ingest.drop_payment_reversals, ingest.DROP_PAYMENT_REVERSALS_SQL),
    ("state_to_region", ingest.state_to_region, ingest.STATE_TO_REGION_SQL),
    ("geo_by_zip", ingest.geo_by_zip, ingest.GEO_BY_ZIP_SQL),
    ("products_translated", ingest.products_translated, ingest.PRODUCTS_TRANSLATED_SQL),
    ("default_category", ingest.default_category, ingest.DEFAULT_CATEGORY_SQL),
    ("items_with_category", ingest.items_with_category, ingest.ITEMS_WITH_CATEGORY_SQL),
    ("items_per_order", ingest.items_per_order, ingest.ITEMS_PER_ORDER_SQL),
    ("payments_per_order", ingest.payments_per_order, ingest.PAYMENTS_PER_ORDER_SQL),
    ("reviews_per_order", ingest.reviews_per_order, ingest.REVIEWS_PER_ORDER_SQL),
    ("orders_with_customer", ingest.orders_with_customer, ingest.ORDERS_WITH_CUSTOMER_SQL),
    ("orders_with_items", ingest.orders_with_items, ingest.ORDERS_WITH_ITEMS_SQL),
    ("orders_with_payments", ingest.orders_with_payments, ingest.ORDERS_WITH_PAYMENTS_SQL),
    ("orders_with_reviews", ingest.orders_with_reviews, ingest.ORDERS_WITH_REVIEWS_SQL),
    ("order_facts", ingest.order_facts, ingest.ORDER_FACTS_SQL),
    ("customer_rollup", ingest.customer_rollup, ingest.CUSTOMER_ROLLUP_SQL),
    ("tenure_recency", ingest.tenure_recency, ingest.TENURE_RECENCY_SQL),
    ("propensity_label", ingest.propensity_label, ingest.PROPENSITY_LABEL_SQL),
    ("zero_fill_numeric", ingest.zero_fill_numeric, ingest.ZERO_FILL_NUMERIC_SQL),
    ("data_quality_counts", ingest.data_quality_counts, ingest.DATA_QUALITY_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_sf001_matches_sql(spark, sf001, name, job, sql):
    spark_vs_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, name, job, sql):
    spark_vs_sql(job(spark, odd_dir), odd_dir, sql)
