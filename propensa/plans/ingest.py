"""Ingest jobs: raw exports -> cleaned rows, per-order measures, order facts.

Each job takes a Spark session and the folder that holds the raw tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the raw tables (views named after the tables); the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.dates import day_diff
from propensa.operators import cleaning, orders, profiles
from propensa.sources.raw import raw_row_counts, read_raw_table, read_raw_tables
from propensa.schemas import RAW_TABLE_NAMES

# Shared SQL fragments (DuckDB dialect) for the check statements below.
_TS = ("CASE WHEN regexp_matches(trim({c}), "
       "'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?$') "
       "THEN try_cast(trim({c}) AS TIMESTAMP) END")
_DAYS = "CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"

ORDER_DATES_SQL_CTE = f"""
od AS (
  SELECT order_id, customer_id,
    {_TS.format(c='order_purchase_timestamp')} AS purchase_ts,
    {_TS.format(c='order_approved_at')} AS approved_ts,
    {_TS.format(c='order_delivered_carrier_date')} AS carrier_ts,
    {_TS.format(c='order_delivered_customer_date')} AS delivered_ts,
    {_TS.format(c='order_estimated_delivery_date')} AS estimated_ts
  FROM purchases
)"""

ORDER_DAYS_SQL_CTE = ORDER_DATES_SQL_CTE + f""",
odays AS (
  SELECT *,
    CASE WHEN {_DAYS.format(a='purchase_ts', b='delivered_ts')} >= 0
         THEN {_DAYS.format(a='purchase_ts', b='delivered_ts')} END AS dias_entrega,
    CASE WHEN {_DAYS.format(a='estimated_ts', b='delivered_ts')} < 0 THEN 0
         ELSE {_DAYS.format(a='estimated_ts', b='delivered_ts')} END AS dias_retraso
  FROM od
)"""

REVIEWS_SQL_CTE = """
rv AS (
  SELECT review_id, order_id,
    least(greatest(coalesce(
      CASE WHEN regexp_matches(trim(review_score), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
           THEN try_cast(trim(review_score) AS DOUBLE) END, 3.0), 1.0), 5.0) AS review_score
  FROM order_reviews
),
rvn AS (SELECT *, CAST(review_score <= 2 AS INTEGER) AS review_negativa FROM rv)"""

REGION_SQL = """CASE
    WHEN {c} IN ('AM','RR','AP','PA','TO','RO','AC') THEN 'Norte'
    WHEN {c} IN ('MA','PI','CE','RN','PE','PB','SE','AL','BA') THEN 'Nordeste'
    WHEN {c} IN ('MT','MS','GO','DF') THEN 'Centro-Oeste'
    WHEN {c} IN ('SP','RJ','MG','ES') THEN 'Sudeste'
    WHEN {c} IN ('PR','SC','RS') THEN 'Sul'
    ELSE 'Desconocido' END"""

CATEGORIES_SQL_CTE = """
pt AS (
  SELECT p.product_id, p.product_category_name, t.product_category_name_english
  FROM catalog_products p LEFT JOIN category_translation t
    ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
),
cat AS (SELECT product_id, coalesce(product_category_name_english, 'unknown') AS category FROM pt),
iwc AS (
  SELECT l.order_id, l.order_item_id, l.product_id, l.price, l.freight_value, c.category
  FROM order_lines l LEFT JOIN cat c ON l.product_id IS NOT DISTINCT FROM c.product_id
)"""

ITEMS_SQL_CTE = CATEGORIES_SQL_CTE + """,
ipo AS (
  SELECT order_id, count(order_item_id) AS num_items, avg(CAST(price AS DECIMAL(38,12))) AS ticket_promedio,
    coalesce(CAST(sum(CAST(price AS DECIMAL(38,12))) AS DOUBLE), 0) AS ticket_total,
    coalesce(CAST(sum(CAST(freight_value AS DECIMAL(38,12))) AS DOUBLE), 0) AS flete_total,
    count(DISTINCT category) AS categorias_distintas
  FROM iwc WHERE order_id IS NOT NULL GROUP BY order_id
)"""

PAYMENTS_SQL_CTE = """
pay AS (
  SELECT order_id, payment_sequential, payment_type,
    CASE WHEN payment_installments < 1 THEN 1 ELSE payment_installments END AS payment_installments,
    payment_value
  FROM order_payments WHERE payment_value >= 0
),
ppo AS (
  SELECT order_id, count(DISTINCT payment_type) AS metodos_pago,
    max(payment_installments) AS cuotas_maximas,
    CAST(sum(CAST(payment_value AS DECIMAL(38,12))) AS DOUBLE) AS valor_total_pagado,
    max(CASE WHEN payment_type = 'credit_card' THEN 1 ELSE 0 END) AS uso_credito
  FROM pay WHERE order_id IS NOT NULL GROUP BY order_id
)"""

REVIEWS_PER_ORDER_SQL_CTE = REVIEWS_SQL_CTE + """,
rpo AS (
  SELECT order_id, avg(CAST(review_score AS DECIMAL(38,12))) AS score_promedio,
    max(review_negativa) AS review_negativa
  FROM rvn WHERE order_id IS NOT NULL GROUP BY order_id
)"""

GEO_SQL_CTE = f"""
gz AS (
  SELECT geolocation_zip_code_prefix, avg(CAST(geolocation_lat AS DECIMAL(38,12))) AS lat_promedio,
    avg(CAST(geolocation_lng AS DECIMAL(38,12))) AS lng_promedio, min(geolocation_state) AS st
  FROM geo_points WHERE geolocation_zip_code_prefix IS NOT NULL
  GROUP BY geolocation_zip_code_prefix
),
gbz AS (
  SELECT geolocation_zip_code_prefix, lat_promedio, lng_promedio, {REGION_SQL.format(c='st')} AS region
  FROM gz
)"""

RESOLVED_SQL_CTE = ORDER_DAYS_SQL_CTE + """,
owc AS (
  SELECT o.*, s.customer_unique_id, s.customer_zip_code_prefix
  FROM odays o LEFT JOIN shoppers s ON o.customer_id IS NOT DISTINCT FROM s.customer_id
)"""

ORDER_FACTS_SQL_CTE = ("WITH " + RESOLVED_SQL_CTE + "," + ITEMS_SQL_CTE + "," + PAYMENTS_SQL_CTE
                       + "," + REVIEWS_PER_ORDER_SQL_CTE + "," + GEO_SQL_CTE + """,
facts AS (
  SELECT w.order_id, w.customer_unique_id, w.customer_zip_code_prefix, w.purchase_ts,
    w.dias_entrega, w.dias_retraso, i.ticket_total, i.categorias_distintas,
    p.cuotas_maximas, p.uso_credito, r.score_promedio, r.review_negativa,
    g.lat_promedio, g.lng_promedio, g.region
  FROM owc w
  LEFT JOIN ipo i ON w.order_id = i.order_id
  LEFT JOIN ppo p ON w.order_id = p.order_id
  LEFT JOIN rpo r ON w.order_id = r.order_id
  LEFT JOIN gbz g ON w.customer_zip_code_prefix = g.geolocation_zip_code_prefix
),
rollup AS (
  SELECT customer_unique_id,
    count(order_id) AS total_ordenes,
    avg(CAST(ticket_total AS DECIMAL(38,12))) AS ticket_promedio_historico,
    max(ticket_total) AS ticket_maximo,
    max(cuotas_maximas) AS cuotas_maximas_historico,
    max(uso_credito) AS uso_credito_historico,
    avg(CAST(score_promedio AS DECIMAL(38,12))) AS score_promedio_historico,
    CAST(coalesce(sum(review_negativa), 0) AS BIGINT) AS reviews_negativas,
    avg(dias_entrega) AS dias_entrega_promedio,
    avg(dias_retraso) AS retrasos_promedio,
    CAST(coalesce(sum(categorias_distintas), 0) AS BIGINT) AS categorias_exploradas,
    arg_min(region, order_id) FILTER (WHERE region IS NOT NULL) AS region,
    min(purchase_ts) AS primera_compra,
    max(purchase_ts) AS ultima_compra,
    sum(CAST(ticket_total AS DECIMAL(38,12))) AS ticket_sum_exact,
    count(ticket_total) AS ticket_count
  FROM facts WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
),
tenure AS (
  SELECT *,
    CAST(CASE WHEN floor((epoch_us(TIMESTAMP '2018-10-01 00:00:00') - epoch_us(primera_compra)) / 86400000000.0) < 0 THEN 0
         ELSE floor((epoch_us(TIMESTAMP '2018-10-01 00:00:00') - epoch_us(primera_compra)) / 86400000000.0) END AS INTEGER) AS antiguedad_dias,
    CAST(CASE WHEN floor((epoch_us(TIMESTAMP '2018-10-01 00:00:00') - epoch_us(ultima_compra)) / 86400000000.0) < 0 THEN 0
         ELSE floor((epoch_us(TIMESTAMP '2018-10-01 00:00:00') - epoch_us(ultima_compra)) / 86400000000.0) END AS INTEGER) AS dias_desde_ultima_compra
  FROM rollup
),
labelled AS (
  SELECT *, CASE WHEN uso_credito_historico = 1 AND ticket_maximo > 1.5 * ticket_promedio_historico
                      AND total_ordenes >= 2 THEN 1 ELSE 0 END AS propenso_credito
  FROM tenure
),
profiles AS (
  SELECT customer_unique_id,
    coalesce(total_ordenes, 0) AS total_ordenes,
    coalesce(ticket_promedio_historico, 0) AS ticket_promedio_historico,
    coalesce(ticket_maximo, 0) AS ticket_maximo,
    coalesce(cuotas_maximas_historico, 0) AS cuotas_maximas_historico,
    coalesce(uso_credito_historico, 0) AS uso_credito_historico,
    coalesce(score_promedio_historico, 0) AS score_promedio_historico,
    coalesce(reviews_negativas, 0) AS reviews_negativas,
    coalesce(dias_entrega_promedio, 0) AS dias_entrega_promedio,
    coalesce(retrasos_promedio, 0) AS retrasos_promedio,
    coalesce(categorias_exploradas, 0) AS categorias_exploradas,
    region, primera_compra, ultima_compra,
    coalesce(antiguedad_dias, 0) AS antiguedad_dias,
    coalesce(dias_desde_ultima_compra, 0) AS dias_desde_ultima_compra,
    propenso_credito
  FROM labelled
)""")
"""CTE chain ending in ``profiles``; other statements append a final SELECT."""


def raw(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, tables_dir, list(names) or None)


# --- scans -----------------------------------------------------------------

def load_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read per raw table, with declared types and nothing filtered."""
    return raw_row_counts(read_raw_tables(spark, tables_dir))


LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLE_NAMES)


# --- purchases ---------------------------------------------------------------

def parse_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five order dates parsed to timestamps; invalid text is null."""
    p = read_raw_table(spark, tables_dir, "purchases")
    return cleaning.parse_order_dates(p).select(
        "order_id", "purchase_ts", "approved_ts", "carrier_ts", "delivered_ts", "estimated_ts")


PARSE_ORDER_DATES_SQL = ("WITH " + ORDER_DATES_SQL_CTE +
                         " SELECT order_id, purchase_ts, approved_ts, carrier_ts, delivered_ts, estimated_ts FROM od")


def impute_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval time, or the purchase time where the approval is missing."""
    p = cleaning.parse_order_dates(read_raw_table(spark, tables_dir, "purchases"))
    return cleaning.impute_approval(p).select("order_id", "approved_ts")


IMPUTE_APPROVAL_SQL = "WITH " + ORDER_DATES_SQL_CTE + " SELECT order_id, coalesce(approved_ts, purchase_ts) AS approved_ts FROM od"


def delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from purchase to delivery; negative gives null."""
    p = cleaning.parse_order_dates(read_raw_table(spark, tables_dir, "purchases"))
    return cleaning.delivery_days(p).select("order_id", "dias_entrega")


DELIVERY_DAYS_SQL = "WITH " + ORDER_DAYS_SQL_CTE + " SELECT order_id, dias_entrega FROM odays"


def delay_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days delivered after the estimate; on time is 0, undelivered null."""
    p = cleaning.parse_order_dates(read_raw_table(spark, tables_dir, "purchases"))
    return cleaning.delay_days(p).select("order_id", "dias_retraso")


DELAY_DAYS_SQL = "WITH " + ORDER_DAYS_SQL_CTE + " SELECT order_id, dias_retraso FROM odays"


# --- reviews -----------------------------------------------------------------

def fill_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with missing title and message replaced by empty text."""
    r = read_raw_table(spark, tables_dir, "order_reviews")
    return cleaning.fill_review_text(r).select(
        "review_id", "order_id", "review_comment_title", "review_comment_message")


FILL_REVIEW_TEXT_SQL = """SELECT review_id, order_id, coalesce(review_comment_title, '') AS review_comment_title,
  coalesce(review_comment_message, '') AS review_comment_message FROM order_reviews"""


def normalize_review_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review score as a number in [1, 5]; unreadable or missing is 3."""
    r = read_raw_table(spark, tables_dir, "order_reviews")
    return cleaning.normalize_review_score(r).select("review_id", "order_id", "review_score")


NORMALIZE_REVIEW_SCORE_SQL = "WITH " + REVIEWS_SQL_CTE + " SELECT review_id, order_id, review_score FROM rv"


def negative_review_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for reviews whose cleaned score is at most 2."""
    r = read_raw_table(spark, tables_dir, "order_reviews")
    return cleaning.clean_reviews(r).select("review_id", "order_id", "review_negativa")


NEGATIVE_REVIEW_FLAG_SQL = "WITH " + REVIEWS_SQL_CTE + " SELECT review_id, order_id, review_negativa FROM rvn"


# --- payments ----------------------------------------------------------------

PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]


def floor_installments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with instalment counts below 1 raised to 1."""
    p = read_raw_table(spark, tables_dir, "order_payments")
    return cleaning.floor_installments(p).select(PAYMENT_COLUMNS)


FLOOR_INSTALLMENTS_SQL = """SELECT order_id, payment_sequential, payment_type,
  CASE WHEN payment_installments < 1 THEN 1 ELSE payment_installments END AS payment_installments,
  payment_value FROM order_payments"""


def drop_payment_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments without the negative (reversal) and null-valued rows."""
    p = read_raw_table(spark, tables_dir, "order_payments")
    return cleaning.drop_payment_reversals(p).select(PAYMENT_COLUMNS)


DROP_PAYMENT_REVERSALS_SQL = """SELECT order_id, payment_sequential, payment_type, payment_installments,
  payment_value FROM order_payments WHERE payment_value >= 0"""


# --- locations and catalogue -------------------------------------------------

def state_to_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location row's state code mapped to its macro-region."""
    g = read_raw_table(spark, tables_dir, "geo_points")
    return cleaning.state_to_region(g).select("geolocation_zip_code_prefix", "geolocation_state", "region")


STATE_TO_REGION_SQL = ("SELECT geolocation_zip_code_prefix, geolocation_state, "
                       + REGION_SQL.format(c="geolocation_state") + " AS region FROM geo_points")


def geo_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per zip prefix: mean coordinates and a single region."""
    return orders.geo_by_zip(read_raw_table(spark, tables_dir, "geo_points"))


GEO_BY_ZIP_SQL = "WITH " + GEO_SQL_CTE + " SELECT * FROM gbz"


def products_translated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with their English category name."""
    r = raw(spark, tables_dir, "catalog_products", "category_translation")
    return orders.products_translated(r["catalog_products"], r["category_translation"])


PRODUCTS_TRANSLATED_SQL = "WITH " + CATEGORIES_SQL_CTE + " SELECT * FROM pt"


def default_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with a usable category: the English name or 'unknown'."""
    r = raw(spark, tables_dir, "catalog_products", "category_translation")
    return orders.default_category(
        orders.products_translated(r["catalog_products"], r["category_translation"]))


DEFAULT_CATEGORY_SQL = "WITH " + CATEGORIES_SQL_CTE + " SELECT * FROM cat"


def _categories(r: dict[str, DataFrame]) -> DataFrame:
    return orders.default_category(
        orders.products_translated(r["catalog_products"], r["category_translation"]))


def items_with_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their product's category (null for unknown products)."""
    r = raw(spark, tables_dir, "order_lines", "catalog_products", "category_translation")
    return orders.items_with_category(r["order_lines"], _categories(r))


ITEMS_WITH_CATEGORY_SQL = "WITH " + CATEGORIES_SQL_CTE + " SELECT * FROM iwc"


def items_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket measures per order."""
    r = raw(spark, tables_dir, "order_lines", "catalog_products", "category_translation")
    return orders.items_per_order(orders.items_with_category(r["order_lines"], _categories(r)))


ITEMS_PER_ORDER_SQL = "WITH " + ITEMS_SQL_CTE + " SELECT * FROM ipo"


def payments_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment measures per order, after cleaning."""
    p = read_raw_table(spark, tables_dir, "order_payments")
    return orders.payments_per_order(cleaning.clean_payments(p))


PAYMENTS_PER_ORDER_SQL = "WITH " + PAYMENTS_SQL_CTE + " SELECT * FROM ppo"


def reviews_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cleaned score and any-negative flag per order."""
    r = read_raw_table(spark, tables_dir, "order_reviews")
    return orders.reviews_per_order(cleaning.clean_reviews(r))


REVIEWS_PER_ORDER_SQL = "WITH " + REVIEWS_PER_ORDER_SQL_CTE + " SELECT * FROM rpo"


# --- order-grain joins -------------------------------------------------------

def _resolved(r: dict[str, DataFrame]) -> DataFrame:
    return orders.orders_with_customer(cleaning.clean_orders(r["purchases"]), r["shoppers"])


def orders_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase row with its person and zip prefix."""
    r = raw(spark, tables_dir, "purchases", "shoppers")
    return orders.orders_with_customer(r["purchases"], r["shoppers"]).select(
        "order_id", "customer_id", "customer_unique_id", "customer_zip_code_prefix")


ORDERS_WITH_CUSTOMER_SQL = """SELECT p.order_id, p.customer_id, s.customer_unique_id, s.customer_zip_code_prefix
FROM purchases p LEFT JOIN shoppers s ON p.customer_id IS NOT DISTINCT FROM s.customer_id"""


def orders_with_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved purchase rows with basket measures."""
    r = raw(spark, tables_dir, "purchases", "shoppers", "order_lines", "catalog_products",
            "category_translation")
    items = orders.items_per_order(orders.items_with_category(r["order_lines"], _categories(r)))
    base = orders.orders_with_customer(r["purchases"], r["shoppers"]).select("order_id", "customer_unique_id")
    return orders.with_order_measures(base, items)


ORDERS_WITH_ITEMS_SQL = ("WITH " + ITEMS_SQL_CTE + """
SELECT p.order_id, s.customer_unique_id, i.num_items, i.ticket_promedio, i.ticket_total, i.flete_total,
  i.categorias_distintas
FROM purchases p LEFT JOIN shoppers s ON p.customer_id IS NOT DISTINCT FROM s.customer_id
LEFT JOIN ipo i ON p.order_id = i.order_id""")


def orders_with_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved purchase rows with payment measures."""
    r = raw(spark, tables_dir, "purchases", "shoppers", "order_payments")
    pays = orders.payments_per_order(cleaning.clean_payments(r["order_payments"]))
    base = orders.orders_with_customer(r["purchases"], r["shoppers"]).select("order_id", "customer_unique_id")
    return orders.with_order_measures(base, pays)


ORDERS_WITH_PAYMENTS_SQL = ("WITH " + PAYMENTS_SQL_CTE + """
SELECT p.order_id, s.customer_unique_id, x.metodos_pago, x.cuotas_maximas, x.valor_total_pagado, x.uso_credito
FROM purchases p LEFT JOIN shoppers s ON p.customer_id IS NOT DISTINCT FROM s.customer_id
LEFT JOIN ppo x ON p.order_id = x.order_id""")


def orders_with_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved purchase rows with review measures."""
    r = raw(spark, tables_dir, "purchases", "shoppers", "order_reviews")
    revs = orders.reviews_per_order(cleaning.clean_reviews(r["order_reviews"]))
    base = orders.orders_with_customer(r["purchases"], r["shoppers"]).select("order_id", "customer_unique_id")
    return orders.with_order_measures(base, revs)


ORDERS_WITH_REVIEWS_SQL = ("WITH " + REVIEWS_PER_ORDER_SQL_CTE + """
SELECT p.order_id, s.customer_unique_id, x.score_promedio, x.review_negativa
FROM purchases p LEFT JOIN shoppers s ON p.customer_id IS NOT DISTINCT FROM s.customer_id
LEFT JOIN rpo x ON p.order_id = x.order_id""")


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide order-grain table, one row per resolved purchase row."""
    return profiles.order_facts_from_raw(raw(spark, tables_dir))


ORDER_FACTS_SQL = ORDER_FACTS_SQL_CTE + " SELECT * FROM facts"


# --- person-grain ------------------------------------------------------------

def customer_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order facts rolled up to one row per person."""
    return profiles.customer_rollup(profiles.order_facts_from_raw(raw(spark, tables_dir)))


CUSTOMER_ROLLUP_SQL = ORDER_FACTS_SQL_CTE + """ SELECT customer_unique_id, total_ordenes, ticket_promedio_historico,
  ticket_maximo, cuotas_maximas_historico, uso_credito_historico, score_promedio_historico, reviews_negativas,
  dias_entrega_promedio, retrasos_promedio, categorias_exploradas, region, primera_compra, ultima_compra FROM rollup"""


def tenure_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from first and last purchase to the cutoff, at least 0."""
    rollup = profiles.customer_rollup(profiles.order_facts_from_raw(raw(spark, tables_dir)))
    return profiles.tenure_recency(rollup).select(
        "customer_unique_id", "primera_compra", "ultima_compra", "antiguedad_dias", "dias_desde_ultima_compra")


TENURE_RECENCY_SQL = ORDER_FACTS_SQL_CTE + """ SELECT customer_unique_id, primera_compra, ultima_compra,
  antiguedad_dias, dias_desde_ultima_compra FROM tenure"""


def propensity_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credit-propensity label per person, from the unfilled rollup."""
    rollup = profiles.customer_rollup(profiles.order_facts_from_raw(raw(spark, tables_dir)))
    return profiles.propensity_label(rollup).select("customer_unique_id", "propenso_credito")


PROPENSITY_LABEL_SQL = ORDER_FACTS_SQL_CTE + " SELECT customer_unique_id, propenso_credito FROM labelled"


def zero_fill_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled profile with numeric nulls set to 0."""
    return profiles.build_profiles(raw(spark, tables_dir))


ZERO_FILL_NUMERIC_SQL = ORDER_FACTS_SQL_CTE + " SELECT * FROM profiles"


# --- data quality ------------------------------------------------------------

def data_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw row counts and counts of the known dirty-data cases.

    Each raw table is read once: its row count and its checks are one
    aggregation, and the one-row results are unpivoted into (check, value).
    """
    r = read_raw_tables(spark, tables_dir)
    od = cleaning.parse_order_dates(r["purchases"])
    d = day_diff(F.col("purchase_ts"), F.col("delivered_ts"))
    checks = {
        "purchases": [
            F.count_if(F.col("approved_ts").isNull()).alias("approvals_missing"),
            F.count_if(F.col("delivered_ts").isNull()).alias("undelivered"),
            F.count_if(d < 0).alias("negative_delivery_days"),
        ],
        "order_payments": [F.count_if(F.col("payment_value") < 0).alias("payment_reversals")],
        "order_reviews": [F.count_if(F.col("review_comment_message").isNull()).alias("reviews_without_comment")],
    }
    parts = []
    for table in RAW_TABLE_NAMES:
        df = od if table == "purchases" else r[table]
        row = df.agg(F.count(F.lit(1)).alias(f"rows_{table}"), *checks.get(table, []))
        parts.append(row.unpivot([], row.columns, "check_name", "value"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("check_name", F.col("value").cast("bigint"))


DATA_QUALITY_COUNTS_SQL = ("WITH " + ORDER_DAYS_SQL_CTE + " "
                           + " UNION ALL ".join(
                               f"SELECT 'rows_{t}' AS check_name, count(*) AS value FROM {t}" for t in RAW_TABLE_NAMES)
                           + """
UNION ALL SELECT 'approvals_missing', count(*) FILTER (WHERE approved_ts IS NULL) FROM od
UNION ALL SELECT 'undelivered', count(*) FILTER (WHERE delivered_ts IS NULL) FROM od
UNION ALL SELECT 'negative_delivery_days', count(*) FILTER (
  WHERE floor((epoch_us(delivered_ts) - epoch_us(purchase_ts)) / 86400000000.0) < 0) FROM od
UNION ALL SELECT 'payment_reversals', count(*) FILTER (WHERE payment_value < 0) FROM order_payments
UNION ALL SELECT 'reviews_without_comment', count(*) FILTER (WHERE review_comment_message IS NULL) FROM order_reviews""")
