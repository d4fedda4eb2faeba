"""Profiles at a past date: what came later shows only in the label."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from propensa.functions.dates import parse_timestamp
from propensa.operators.profiles import build_profiles_as_of
from propensa.plans.profiles import point_in_time_profiles
from propensa.sources.raw import read_raw_tables
from tests.test_profiles_case import hand_raw

AS_OF, END = dt.datetime(2018, 7, 1), dt.datetime(2018, 10, 1)


def test_hand_worked_case(hand_raw):
    rows = {r["customer_unique_id"]: r for r in build_profiles_as_of(hand_raw, AS_OF, END).collect()}
    assert set(rows) == {"A"}  # the others bought nothing before July
    assert (rows["A"]["total_ordenes"], rows["A"]["credito_futuro"]) == (2, 0)
    assert rows["A"]["score_promedio_historico"] == 0  # no review has a date
    early = build_profiles_as_of(hand_raw, dt.datetime(2018, 1, 5), END).first()
    assert (early["total_ordenes"], early["dias_entrega_promedio"], early["antiguedad_dias"]) == (1, 0, 3)


def test_later_purchases_change_only_the_label(spark, sf0001):
    raw, as_of = read_raw_tables(spark, sf0001), dt.datetime(2018, 4, 1)
    before = raw | {"purchases": raw["purchases"].where(parse_timestamp(F.col("order_purchase_timestamp")) < F.lit(as_of).cast("timestamp_ntz"))}
    full, cut = point_in_time_profiles(spark, sf0001), build_profiles_as_of(before, as_of, END)
    assert full.drop("credito_futuro").exceptAll(cut.drop("credito_futuro")).count() == 0
    assert full.count() == cut.count() > 0
    assert cut.where("credito_futuro = 1").count() == 0 < full.where("credito_futuro = 1").count()
