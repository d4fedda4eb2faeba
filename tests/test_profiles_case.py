"""A small hand-worked case through the whole profile plan, plus cleaning edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from propensa.functions.dates import day_diff, parse_timestamp
from propensa.operators import cleaning
from propensa.operators.profiles import build_profiles
from propensa.schemas import RAW_TABLES, raw_schema


def _table(spark, name, rows):
    cols = [c for c, _ in RAW_TABLES[name]]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, raw_schema(name))


@pytest.fixture(scope="module")
def hand_raw(spark):
    # A tiny marketplace made up for the test, small enough to work out by hand.
    orders = [
        ("o1", "k1", "2018-01-01 10:00:00", "2018-01-11 09:00:00", "2018-01-08 00:00:00"),
        ("o2", "k2", "2018-06-01 12:00:00", "2018-06-01 11:00:00", "2018-06-10 00:00:00"),
        ("o3", "k3", "2018-10-05 08:00:00", "bad", "2018-10-20 00:00:00"),
        ("o4", "k4", "2018-09-01 00:00:00", "2018-09-06 00:00:00", "2018-09-10 00:00:00"),
        ("o5", "k5", "2018-08-02 00:00:00", "2018-08-04 00:00:00", "2018-08-10 00:00:00"),
        ("o6", "k9", "2018-08-02 00:00:00", None, "2018-08-10 00:00:00"),
    ]
    return {
        "purchases": _table(spark, "purchases", [
            {"order_id": o, "customer_id": c, "order_purchase_timestamp": p,
             "order_delivered_customer_date": d, "order_estimated_delivery_date": e}
            for o, c, p, d, e in orders]),
        "shoppers": _table(spark, "shoppers", [
            {"customer_id": c, "customer_unique_id": u, "customer_zip_code_prefix": z}
            for c, u, z in [("k1", "A", 99999), ("k2", "A", 1037), ("k3", "B", 99999),
                            ("k4", "C", 70000), ("k5", "D", 1037)]]),
        "geo_points": _table(spark, "geo_points", [
            {"geolocation_zip_code_prefix": z, "geolocation_state": s, "geolocation_lat": 0.0,
             "geolocation_lng": 0.0, "geolocation_city": "x"}
            for z, s in [(1037, "SP"), (1037, "PR"), (70000, "XX")]]),
        "catalog_products": _table(spark, "catalog_products", [
            {"product_id": p, "product_category_name": c} for p, c in [("p1", "livros"), ("p2", "jogos"), ("p3", None)]]),
        "category_translation": _table(spark, "category_translation", [
            {"product_category_name": "livros", "product_category_name_english": "books"}]),
        "order_lines": _table(spark, "order_lines", [
            {"order_id": o, "product_id": p, "price": float(v), "order_item_id": 1, "freight_value": 0.0}
            for o, p, v in [("o1", "p1", 10), ("o1", "p2", 20), ("o1", "p3", 20), ("o2", "p1", 450),
                            ("o4", "p404", 80), ("o5", "p1", 300)]]),
        "order_payments": _table(spark, "order_payments", [
            {"order_id": o, "payment_type": t, "payment_installments": i, "payment_value": float(v),
             "payment_sequential": 1}
            for o, t, i, v in [("o1", "credit_card", 0, 40), ("o1", "voucher", 1, 16), ("o2", "boleto", 10, 470),
                               ("o4", "credit_card", 12, -85), ("o5", "credit_card", 3, 310)]]),
        "order_reviews": _table(spark, "order_reviews", [
            {"order_id": o, "review_score": s, "review_id": f"r{i}"}
            for i, (o, s) in enumerate([("o1", "1"), ("o1", None), ("o2", "9"), ("o5", "4")])]),
    }


def test_hand_worked_profiles(hand_raw):
    rows = {r["customer_unique_id"]: r.asDict() for r in build_profiles(hand_raw).collect()}
    assert sorted(rows) == ["A", "B", "C", "D"]
    expected = {
        "total_ordenes": (2, 1, 1, 1),
        "ticket_promedio_historico": (250, 0, 80, 300),
        "ticket_maximo": (450, 0, 80, 300),
        "cuotas_maximas_historico": (10, 0, 0, 3),
        "uso_credito_historico": (1, 0, 0, 1),
        "score_promedio_historico": (3.5, 0, 0, 4),
        "reviews_negativas": (1, 0, 0, 0),
        "dias_entrega_promedio": (9, 0, 5, 2),
        "retrasos_promedio": (1.5, 0, 0, 0),
        "categorias_exploradas": (3, 0, 0, 1),
        "antiguedad_dias": (272, 0, 30, 60),
        "dias_desde_ultima_compra": (121, 0, 30, 60),
        # zip 1037 has states SP and PR; the smallest code, PR, decides: Sul
        "region": ("Sul", None, "Desconocido", "Sul"),
        "propenso_credito": (1, 0, 0, 0),
    }
    for col, values in expected.items():
        for person, value in zip("ABCD", values):
            assert rows[person][col] == value, (col, person, rows[person][col], value)


def test_day_difference_floors(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 10), dt.datetime(2018, 1, 2, 9)),
         (dt.datetime(2018, 1, 1, 10), dt.datetime(2018, 1, 1, 9)),
         (dt.datetime(2018, 1, 1, 0), dt.datetime(2018, 1, 3, 0)),
         (None, dt.datetime(2018, 1, 3, 0))],
        "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(day_diff(F.col("a"), F.col("b"))).collect()]
    assert got == [0, -1, 2, None]


def test_date_text_parsing(spark):
    texts = ["2018-01-31 10:00:00", " 2018-01-31 10:00:00 ", "2018-01-31", "2018-01-31T10:00:00",
             "2018-01-31 10:00:00.000", "31/01/2018 10:00", "0000-00-00 00:00:00", "2018-02-30 00:00:00",
             "N/A", "", None, "2018-1-31"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    ten = dt.datetime(2018, 1, 31, 10)
    assert got == [ten, ten, dt.datetime(2018, 1, 31), ten, ten, None, None, None, None, None, None, None]


def test_review_score_default_then_clamp(spark):
    raw = ["5.0", " 4", "", "nota 5", "0", "6", "10", "-1", None, "2", "NaN"]
    df = spark.createDataFrame([(s, "o", "r") for s in raw], "review_score string, order_id string, review_id string")
    out = cleaning.clean_reviews(df.withColumn("review_comment_title", F.lit(None).cast("string"))
                                 .withColumn("review_comment_message", F.lit(None).cast("string")))
    got = [(r["review_score"], r["review_negativa"]) for r in out.collect()]
    assert got == [(5.0, 0), (4.0, 0), (3.0, 0), (3.0, 0), (1.0, 1), (5.0, 0), (5.0, 0), (1.0, 1),
                   (3.0, 0), (2.0, 1), (3.0, 0)]


def test_instalments_and_reversals(spark):
    df = spark.createDataFrame(
        [("o", 1, "credit_card", 0, 10.0), ("o", 2, "voucher", None, 0.0), ("o", 3, "boleto", -2, -5.0),
         ("o", 4, "boleto", 3, None)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double")
    got = [(r["payment_sequential"], r["payment_installments"]) for r in cleaning.clean_payments(df).collect()]
    assert got == [(1, 1), (2, None)]


def test_profile_plan_has_no_python_and_no_cartesian_product(hand_raw):
    plan = build_profiles(hand_raw)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_date_text_with_an_explicit_format(spark):
    df = spark.createDataFrame([("31/01/2018 10:00",), ("2018-01-31 10:00:00",), ("31/02/2018 10:00",)], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"), "dd/MM/yyyy HH:mm")).collect()]
    assert got == [dt.datetime(2018, 1, 31, 10), None, None]
