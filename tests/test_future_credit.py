"""The model of future credit use sees nothing of the period that it is tested on."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from propensa.operators.training import TrainConfig
from propensa.plans.future_credit import future_credit_model
from propensa.plans.profiles import point_in_time_profiles


def test_later_purchases_change_labels_only(spark, sf0001, tmp_path):
    cfg = TrainConfig(epochs=2, shards=2)
    label = "credito_futuro"
    found = future_credit_model(spark, sf0001, cfg)
    wanted = point_in_time_profiles(spark, sf0001).select("customer_unique_id", label)
    assert found.count() == wanted.count() > 0
    assert found.select("customer_unique_id", label).exceptAll(wanted).count() == 0

    for name in os.listdir(sf0001):
        if name != "purchases.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    spark.read.parquet(f"{sf0001}/purchases.parquet").where(F.col("order_purchase_timestamp") < "2018-04-01").write.parquet(f"{tmp_path}/purchases.parquet")
    without = {r.customer_unique_id: r for r in future_credit_model(spark, str(tmp_path), cfg).collect()}
    rows = found.collect()
    assert sum(r[label] for r in rows) > 0 == sum(r[label] for r in without.values())
    for r in rows:
        assert 0 <= r.probability <= 1 and r.probability == pytest.approx(without[r.customer_unique_id].probability, abs=1e-6)
