"""Declared schemas: raw exports, the profile, features and scores."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()

# Raw exports, read by column name. Dates and review scores stay text so the
# cleaning step decides what a valid value is.
RAW_TABLES: dict[str, list[tuple[str, T.DataType]]] = {
    "purchases": [
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ],
    "shoppers": [
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ],
    "order_lines": [
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ],
    "order_payments": [
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ],
    "order_reviews": [
        ("review_id", S), ("order_id", S), ("review_score", S),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ],
    "catalog_products": [
        ("product_id", S), ("product_category_name", S), ("product_photos_qty", I),
        ("product_weight_g", D),
    ],
    "category_translation": [
        ("product_category_name", S), ("product_category_name_english", S),
    ],
    "geo_points": [
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ],
    "merchants": [
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
    ],
}

RAW_TABLE_NAMES = list(RAW_TABLES)


def raw_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in RAW_TABLES[name]])


# The stored customer profile: one row per person.
PROFILE_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_unique_id", S),
    ("total_ordenes", L),
    ("ticket_promedio_historico", D),
    ("ticket_maximo", D),
    ("cuotas_maximas_historico", I),
    ("uso_credito_historico", I),
    ("score_promedio_historico", D),
    ("reviews_negativas", L),
    ("dias_entrega_promedio", D),
    ("retrasos_promedio", D),
    ("categorias_exploradas", L),
    ("region", S),
    ("primera_compra", TS),
    ("ultima_compra", TS),
    ("antiguedad_dias", I),
    ("dias_desde_ultima_compra", I),
    ("propenso_credito", I),
]
PROFILE_SCHEMA = T.StructType([T.StructField(c, t, True) for c, t in PROFILE_FIELDS])
PROFILE_COLUMNS = [c for c, _ in PROFILE_FIELDS]

# Columns a profile table must carry to be usable at all.
REQUIRED_PROFILE_COLUMNS = [
    "customer_unique_id", "total_ordenes", "ticket_promedio_historico", "propenso_credito",
]

# The model's 17 inputs, in vector order. The first twelve are profile
# measures, the last five are derived.
PROFILE_MEASURES = [
    "total_ordenes", "ticket_promedio_historico", "ticket_maximo",
    "cuotas_maximas_historico", "uso_credito_historico", "score_promedio_historico",
    "reviews_negativas", "dias_entrega_promedio", "retrasos_promedio",
    "categorias_exploradas", "antiguedad_dias", "dias_desde_ultima_compra",
]
DERIVED_FEATURES = [
    "ratio_flete_ticket", "frecuencia_compra", "score_comportamiento",
    "es_recurrente", "alto_valor",
]
FEATURE_NAMES = PROFILE_MEASURES + DERIVED_FEATURES
NUM_FEATURES = len(FEATURE_NAMES)

# One scored person.
SCORE_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_unique_id", S),
    ("probabilidad", D),
    ("score_credito", I),
    ("segmento", S),
    ("motivo", S),
    ("region", S),
    ("total_ordenes", L),
    ("ticket_maximo", D),
    ("uso_credito_historico", D),
]
SCORE_SCHEMA = T.StructType([T.StructField(c, t, True) for c, t in SCORE_FIELDS])
SCORE_COLUMNS = [c for c, _ in SCORE_FIELDS]

# A decoded scoring request: the id, twelve measures and the region.
REQUEST_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_unique_id", S),
    ("total_ordenes", L),
    ("ticket_promedio_historico", D),
    ("ticket_maximo", D),
    ("cuotas_maximas_historico", D),
    ("uso_credito_historico", D),
    ("score_promedio_historico", D),
    ("reviews_negativas", D),
    ("dias_entrega_promedio", D),
    ("retrasos_promedio", D),
    ("categorias_exploradas", D),
    ("antiguedad_dias", D),
    ("dias_desde_ultima_compra", D),
    ("region", S),
]
REQUEST_SCHEMA = T.StructType([T.StructField(c, t, True) for c, t in REQUEST_FIELDS])
