"""From raw exports to one labelled behaviour profile per person.

``build_profiles`` is a single lazy plan: cleaning projections, per-order
reductions, the order-grain joins and one reduction by person. The reduction
by ``customer_unique_id`` uses partial (map-side) aggregation, so a person who
holds many accounts is pre-aggregated on every mapper before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa import config
from propensa.functions.dates import at_least, day_diff, parse_timestamp
from propensa.functions.numbers import exact_avg
from propensa.operators import cleaning, orders
from propensa.schemas import PROFILE_COLUMNS, PROFILE_SCHEMA

def customer_rollup(facts: DataFrame) -> DataFrame:
    """Roll order facts up to one row per person (null person ids are dropped).

    Means, maxima, region and dates skip nulls and stay null when nothing is
    left; sums are 0. The region comes from the person's smallest ``order_id``
    among rows that have one.
    """
    return (
        facts.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count("order_id").alias("total_ordenes"),
            exact_avg("ticket_total").alias("ticket_promedio_historico"),
            F.max("ticket_total").alias("ticket_maximo"),
            F.max("cuotas_maximas").alias("cuotas_maximas_historico"),
            F.max("uso_credito").alias("uso_credito_historico"),
            exact_avg("score_promedio").alias("score_promedio_historico"),
            F.coalesce(F.sum("review_negativa"), F.lit(0)).cast("bigint").alias("reviews_negativas"),
            F.avg("dias_entrega").alias("dias_entrega_promedio"),
            F.avg("dias_retraso").alias("retrasos_promedio"),
            F.coalesce(F.sum("categorias_distintas"), F.lit(0)).cast("bigint").alias("categorias_exploradas"),
            F.min_by("region", F.when(F.col("region").isNotNull(), F.col("order_id"))).alias("region"),
            F.min("purchase_ts").alias("primera_compra"),
            F.max("purchase_ts").alias("ultima_compra"),
        )
    )


def tenure_recency(rollup: DataFrame, cutoff: _dt.datetime = config.CUTOFF) -> DataFrame:
    """Whole days from first and last purchase to ``cutoff``, never below 0 (null stays null)."""
    c = F.lit(cutoff).cast("timestamp_ntz")
    return rollup.withColumns({
        "antiguedad_dias": at_least(day_diff(F.col("primera_compra"), c), 0).cast("int"),
        "dias_desde_ultima_compra": at_least(day_diff(F.col("ultima_compra"), c), 0).cast("int"),
    })


def propensity_label(rollup: DataFrame, ticket_factor: float = config.LABEL_TICKET_FACTOR,
                     min_orders: int = config.LABEL_MIN_ORDERS) -> DataFrame:
    """``propenso_credito``: credit used, an outlier maximum ticket and repeat buying.

    Computed before zero-filling; a null in any compared value gives 0.
    """
    rule = (
        (F.col("uso_credito_historico") == 1)
        & (F.col("ticket_maximo") > F.lit(ticket_factor) * F.col("ticket_promedio_historico"))
        & (F.col("total_ordenes") >= min_orders)
    )
    return rollup.withColumn("propenso_credito", F.when(rule, 1).otherwise(0))


def zero_fill_numeric(profiles: DataFrame) -> DataFrame:
    """Nulls in numeric columns become 0; region and dates keep their nulls."""
    numeric = [f.name for f in profiles.schema.fields
               if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "decimal")]
    return profiles.fillna(0, subset=numeric)


def to_profile_schema(profiles: DataFrame) -> DataFrame:
    return profiles.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in PROFILE_SCHEMA.fields])


def order_measures(raw: dict[str, DataFrame], regions: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """What order facts need besides purchases and accounts: items, payments and reviews per order, and zip locations."""
    categories = orders.default_category(
        orders.products_translated(raw["catalog_products"], raw["category_translation"]))
    return {
        "items": orders.items_per_order(orders.items_with_category(raw["order_lines"], categories)),
        "payments": orders.payments_per_order(cleaning.clean_payments(raw["order_payments"])),
        "reviews": orders.reviews_per_order(cleaning.clean_reviews(raw["order_reviews"])),
        "zips": orders.geo_by_zip(raw["geo_points"], regions),
    }


def order_facts_from_raw(raw: dict[str, DataFrame],
                         regions: dict[str, list[str]] | None = None) -> DataFrame:
    """Cleaned, joined order-grain facts from the raw tables."""
    resolved = orders.orders_with_customer(cleaning.clean_orders(raw["purchases"]), raw["shoppers"])
    return orders.order_facts(resolved, **order_measures(raw, regions))


def profiles_from_facts(facts: DataFrame, cutoff: _dt.datetime = config.CUTOFF,
                        ticket_factor: float = config.LABEL_TICKET_FACTOR) -> DataFrame:
    """Labelled profiles with the 17 profile columns, one per person in ``facts``."""
    labelled = propensity_label(tenure_recency(customer_rollup(facts), cutoff), ticket_factor)
    return to_profile_schema(zero_fill_numeric(labelled)).select(PROFILE_COLUMNS)


def build_profiles(raw: dict[str, DataFrame], cutoff: _dt.datetime = config.CUTOFF,
                   ticket_factor: float = config.LABEL_TICKET_FACTOR,
                   regions: dict[str, list[str]] | None = None) -> DataFrame:
    """Raw tables -> labelled profiles with the 17 profile columns."""
    return profiles_from_facts(order_facts_from_raw(raw, regions), cutoff, ticket_factor)


def build_profiles_as_of(raw: dict[str, DataFrame], as_of: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Profiles from what was known before ``as_of``, with credit use from then until ``end`` as their label.

    Later purchases, reviews and deliveries count as absent. ``credito_futuro`` is 1
    for people who pay an order of the later period by credit card, and 0 for all
    others, also for those who never return.
    """
    start, stop = (F.lit(t).cast("timestamp_ntz") for t in (as_of, end))
    when = {c: parse_timestamp(F.col(c)) for c in ("order_purchase_timestamp", "order_delivered_customer_date", "review_creation_date")}
    purchased, delivered = when["order_purchase_timestamp"], "order_delivered_customer_date"
    past = raw | {
        "purchases": raw["purchases"].where(purchased < start).withColumn(delivered, F.when(when[delivered] < start, F.col(delivered))),
        "order_reviews": raw["order_reviews"].where(when["review_creation_date"] < start),
    }
    later = orders.orders_with_customer(raw["purchases"].where((purchased >= start) & (purchased < stop)), raw["shoppers"])
    credit = orders.payments_per_order(cleaning.clean_payments(raw["order_payments"])).where("uso_credito = 1")
    users = later.join(credit.select("order_id"), "order_id", "left_semi").select("customer_unique_id").distinct()
    return (
        build_profiles(past, cutoff=as_of).drop("propenso_credito")
        .join(users.withColumn("credito_futuro", F.lit(1)), "customer_unique_id", "left")
        .fillna(0, subset=["credito_futuro"])
    )
