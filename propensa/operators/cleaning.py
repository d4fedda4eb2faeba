"""Row-level cleaning of the raw exports.

Every step is a projection or a filter built from Spark expressions, so the
steps fuse into the scan's code-generated stage and filters reach Parquet.
No step deduplicates: repeated raw rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa import config
from propensa.functions.dates import WHITE_SPACE, at_least, at_most, day_diff, parse_timestamp
from propensa.functions.regions import region_of_state

ORDER_DATE_COLUMNS = {
    "purchase_ts": "order_purchase_timestamp",
    "approved_ts": "order_approved_at",
    "carrier_ts": "order_delivered_carrier_date",
    "delivered_ts": "order_delivered_customer_date",
    "estimated_ts": "order_estimated_delivery_date",
}

# A plain decimal number, optionally signed, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_order_dates(purchases: DataFrame) -> DataFrame:
    """Add the five parsed order timestamps (``purchase_ts`` ... ``estimated_ts``)."""
    return purchases.withColumns(
        {name: parse_timestamp(F.col(raw)) for name, raw in ORDER_DATE_COLUMNS.items()})


def impute_approval(orders: DataFrame) -> DataFrame:
    """A missing approval takes the purchase time. Delivery is never imputed."""
    return orders.withColumn("approved_ts", F.coalesce("approved_ts", "purchase_ts"))


def delivery_days(orders: DataFrame) -> DataFrame:
    """``dias_entrega``: whole days purchase -> delivery; negative is a recording error -> null."""
    d = day_diff(F.col("purchase_ts"), F.col("delivered_ts"))
    return orders.withColumn("dias_entrega", F.when(d >= 0, d))


def delay_days(orders: DataFrame) -> DataFrame:
    """``dias_retraso``: whole days past the estimate, 0 when on time, null when undelivered."""
    return orders.withColumn(
        "dias_retraso", at_least(day_diff(F.col("estimated_ts"), F.col("delivered_ts")), 0))


def clean_orders(purchases: DataFrame) -> DataFrame:
    """All order cleaning: parsed dates, imputed approval, delivery and delay days."""
    return delay_days(delivery_days(impute_approval(parse_order_dates(purchases))))


def fill_review_text(reviews: DataFrame) -> DataFrame:
    """Missing title and message become empty text; present text is untouched."""
    return reviews.fillna("", subset=["review_comment_title", "review_comment_message"])


def normalize_review_score(reviews: DataFrame) -> DataFrame:
    """Score text -> number in [1, 5]; missing or non-numeric -> 3 (default first, clamp second)."""
    t = F.btrim(F.col("review_score"), F.lit(WHITE_SPACE))
    parsed = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    filled = F.coalesce(parsed, F.lit(config.REVIEW_SCORE_DEFAULT))
    clamped = at_most(at_least(filled, config.REVIEW_SCORE_MIN), config.REVIEW_SCORE_MAX)
    return reviews.withColumn("review_score", clamped)


def negative_review_flag(reviews: DataFrame) -> DataFrame:
    """``review_negativa`` = 1 when the cleaned score is at most 2."""
    return reviews.withColumn(
        "review_negativa", (F.col("review_score") <= config.NEGATIVE_REVIEW_MAX).cast("int"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    return negative_review_flag(normalize_review_score(fill_review_text(reviews)))


def floor_installments(payments: DataFrame) -> DataFrame:
    """Instalment counts below 1 become 1; null stays null."""
    return payments.withColumn("payment_installments", at_least(F.col("payment_installments"), 1))


def drop_payment_reversals(payments: DataFrame) -> DataFrame:
    """Keep payments with a value of at least 0 (a null value is dropped too)."""
    return payments.filter(F.col("payment_value") >= 0)


def clean_payments(payments: DataFrame) -> DataFrame:
    return drop_payment_reversals(floor_installments(payments))


def state_to_region(geo: DataFrame, regions: dict[str, list[str]] | None = None) -> DataFrame:
    """Add ``region`` from ``geolocation_state``; unknown codes give 'Desconocido'."""
    return geo.withColumn("region", region_of_state(F.col("geolocation_state"), regions))
