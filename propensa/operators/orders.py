"""Per-order measures and the wide order-grain table.

Line, payment and review tables are reduced to one row per ``order_id``
*before* they meet the purchases, so the joins never fan out items x payments
x reviews. The three reductions and the purchase side are all hash-partitioned
on ``order_id``, which lets the three left joins run without further
exchanges. Sums and means of doubles are exact (see
:mod:`propensa.functions.numbers`), so they do not depend on partitioning.
Distinct counts use ``size(collect_set(..))``: the sets are bounded
by the category and payment-type vocabularies, and this keeps each reduction
to a single shuffle with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa import config
from propensa.functions.numbers import exact_avg, exact_sum
from propensa.operators.cleaning import state_to_region


def _null_safe_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where a null key matches a null key, like a data-frame merge."""
    r = right.withColumnRenamed(key, "__rkey")
    return left.join(r, left[key].eqNullSafe(r["__rkey"]), "left").drop("__rkey")


def products_translated(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each product with its English category name (null when untranslated)."""
    p = products.select("product_id", "product_category_name")
    t = translation.select("product_category_name", "product_category_name_english")
    return _null_safe_left_join(p, t, "product_category_name").select(
        "product_id", "product_category_name", "product_category_name_english")


def default_category(translated: DataFrame) -> DataFrame:
    """``category``: the English name, or 'unknown' for a missing or untranslated one."""
    return translated.select(
        "product_id",
        F.coalesce("product_category_name_english", F.lit(config.UNKNOWN_CATEGORY)).alias("category"))


def items_with_category(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Order lines with their product's category; a product missing from the catalogue gives null."""
    items = lines.select("order_id", "order_item_id", "product_id", "price", "freight_value")
    return _null_safe_left_join(items, categories, "product_id")


def geo_by_zip(geo: DataFrame, regions: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per zip prefix: mean coordinates and one region.

    The region is that of the zip's smallest non-null state code (code-point
    order), or 'Desconocido' when every state is null. Since the region is a
    function of the state alone, the reduction keeps only ``min(state)`` and
    maps it afterwards.
    """
    g = (
        geo.filter(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy("geolocation_zip_code_prefix")
        .agg(
            exact_avg("geolocation_lat").alias("lat_promedio"),
            exact_avg("geolocation_lng").alias("lng_promedio"),
            F.min("geolocation_state").alias("geolocation_state"),
        )
    )
    return state_to_region(g, regions).drop("geolocation_state")


def items_per_order(items: DataFrame) -> DataFrame:
    """Basket measures per order from categorised lines."""
    return (
        items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("order_item_id").alias("num_items"),
            exact_avg("price").alias("ticket_promedio"),
            F.coalesce(exact_sum("price"), F.lit(0.0)).alias("ticket_total"),
            F.coalesce(exact_sum("freight_value"), F.lit(0.0)).alias("flete_total"),
            F.size(F.collect_set("category")).cast("bigint").alias("categorias_distintas"),
        )
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Payment measures per order from cleaned payments."""
    return (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.size(F.collect_set("payment_type")).cast("bigint").alias("metodos_pago"),
            F.max("payment_installments").alias("cuotas_maximas"),
            exact_sum("payment_value").alias("valor_total_pagado"),
            F.max(F.when(F.col("payment_type") == config.CREDIT_CARD, 1).otherwise(0)).alias("uso_credito"),
        )
    )


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Mean cleaned score and any-negative flag per order."""
    return (
        reviews.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            exact_avg("review_score").alias("score_promedio"),
            F.max("review_negativa").alias("review_negativa"),
        )
    )


def orders_with_customer(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Each purchase row with the person and zip of its account (null when none matches)."""
    s = shoppers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix")
    return _null_safe_left_join(orders, s, "customer_id")


def with_order_measures(orders: DataFrame, measures: DataFrame) -> DataFrame:
    """Left join of per-order measures on ``order_id`` (a null id matches nothing)."""
    return orders.join(measures, on="order_id", how="left")


def order_facts(resolved: DataFrame, items: DataFrame, payments: DataFrame,
                reviews: DataFrame, zips: DataFrame) -> DataFrame:
    """The wide order-grain table, one row per resolved purchase row.

    ``resolved`` carries the cleaned order dates and the person; ``items``,
    ``payments`` and ``reviews`` are the per-order reductions; ``zips`` is
    ``geo_by_zip``. The zip reduction is keyed by prefix and small; adaptive
    execution broadcasts it once its measured size is known.
    """
    base = resolved.select(
        "order_id", "customer_unique_id", "customer_zip_code_prefix",
        "purchase_ts", "dias_entrega", "dias_retraso")
    facts = (
        base.join(items.select("order_id", "ticket_total", "categorias_distintas"), "order_id", "left")
        .join(payments.select("order_id", "cuotas_maximas", "uso_credito"), "order_id", "left")
        .join(reviews.select("order_id", "score_promedio", "review_negativa"), "order_id", "left")
    )
    z = zips.select("geolocation_zip_code_prefix", "lat_promedio", "lng_promedio", "region")
    facts = facts.join(
        z, facts["customer_zip_code_prefix"] == z["geolocation_zip_code_prefix"], "left")
    return facts.select(
        "order_id", "customer_unique_id", "customer_zip_code_prefix", "purchase_ts",
        "dias_entrega", "dias_retraso", "ticket_total", "categorias_distintas",
        "cuotas_maximas", "uso_credito", "score_promedio", "review_negativa",
        "lat_promedio", "lng_promedio", "region")
