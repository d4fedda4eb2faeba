"""Properties: results independent of partitioning, bounded approximation, contract violations."""

from __future__ import annotations

import numpy as np
import pytest

from propensa.operators.profiles import build_profiles
from propensa.operators.quality import ProfileContractError, assert_profile_contract, profile_contract
from propensa.plans import profiles as profile_jobs
from propensa.sources.raw import read_raw_tables


def test_profiles_do_not_depend_on_partitioning(spark, odd_dir):
    raw = read_raw_tables(spark, odd_dir)
    base = build_profiles(raw)
    reshuffled = build_profiles({name: df.repartition(7) for name, df in raw.items()})
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        fewer = build_profiles(read_raw_tables(spark, odd_dir))
        rows_fewer = sorted(map(tuple, fewer.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = sorted(map(tuple, base.collect()), key=str)
    assert rows == sorted(map(tuple, reshuffled.collect()), key=str) == rows_fewer
    ids = [r[0] for r in rows]
    assert len(ids) == len(set(ids))


def test_approximate_median_rank_is_within_one_percent(spark, sf001):
    approx = profile_jobs.approx_ticket_median(spark, sf001).first()["approx_median"]
    values = np.array([r[0] for r in profile_jobs.profiles_from_tables(spark, sf001)
                       .select("ticket_promedio_historico").collect()])
    n = len(values)
    below, at_most = (values < approx).sum(), (values <= approx).sum()
    # some rank of the returned value lies within 0.01 n of the middle rank
    assert below - 0.01 * n <= n / 2 <= at_most + 0.01 * n


def test_contract_violations_are_reported(spark):
    bad = spark.createDataFrame([(None, 2), ("b", 3), ("c", None), ("d", 1)],
                                "customer_unique_id string, propenso_credito int")
    r = profile_contract(bad).first()
    assert r["missing_columns"] == ["ticket_promedio_historico", "total_ordenes"]
    assert (r["rows"], r["null_ids"], r["bad_labels"], r["passed"]) == (4, 1, 3, False)
    with pytest.raises(ProfileContractError, match="1 null ids, 3 bad labels"):
        assert_profile_contract(bad)


def test_hot_product_join_is_split_by_adaptive_execution(spark):
    from pyspark.sql import functions as F

    from propensa.operators import orders

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # half of all lines name one product, as a best-seller does
        lines = spark.range(40000).select(
            F.col("id").cast("string").alias("order_id"), F.lit(1).alias("order_item_id"),
            F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 1000).cast("string"))
            .alias("product_id"), F.lit(1.0).alias("price"), F.lit(0.5).alias("freight_value"))
        cats = spark.range(1000).select(F.col("id").cast("string").alias("product_id"), F.lit("c").alias("category")) \
            .unionByName(spark.createDataFrame([("hot", "h")], "product_id string, category string"))
        joined = orders.items_with_category(lines, cats)
        rows = joined.collect()
        assert len(rows) == 40000 and sum(r["category"] == "h" for r in rows) == 20000
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
