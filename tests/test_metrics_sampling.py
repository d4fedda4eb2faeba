"""Metrics, exact order statistics and reproducible sampling against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from propensa.functions.counts import count_leading
from propensa.operators import metrics
from propensa.operators.ranking import exact_median, kth_values
from propensa.operators.sampling import holdout_count, stratified_split, weighted_resample


def _brute_metrics(y, p):
    y, p = np.asarray(y), np.asarray(p)
    pos, neg = p[y == 1], p[y == 0]
    auc = np.mean([(1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg])
    ap, prev = 0.0, 0.0
    for t in sorted(set(p), reverse=True):
        sel = p >= t
        rec = (y[sel] == 1).sum() / len(pos)
        prec = (y[sel] == 1).sum() / sel.sum()
        ap += (rec - prev) * prec
        prev = rec
    return ap, auc


def test_hand_case(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, probability double")
    r = metrics.ranking_metrics(df).first()
    assert abs(r["average_precision"] - 0.833333) < 1e-6
    assert abs(r["roc_auc"] - 0.75) < 1e-12
    c = metrics.confusion_counts(df).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (1, 1, 0, 2)
    rep = {row["row_name"]: row for row in metrics.classification_report(metrics.confusion_counts(df)).collect()}
    assert rep["1"]["precision"] == pytest.approx(2 / 3) and rep["1"]["recall"] == 1.0
    assert rep["0"]["precision"] == 1.0 and rep["0"]["recall"] == 0.5
    assert rep["accuracy"]["f1"] == 0.75 and rep["accuracy"]["precision"] is None


def test_ranking_metrics_match_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    p = np.round(rng.random(600), 2)  # rounding creates many tied scores
    y = (rng.random(600) < 0.2 + 0.5 * p).astype(int)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)], "label int, probability double")
    r = metrics.ranking_metrics(df).first()
    ap, auc = _brute_metrics(y, p)
    assert r["average_precision"] == pytest.approx(ap, abs=1e-9)
    assert r["roc_auc"] == pytest.approx(auc, abs=1e-9)


def test_ranking_metrics_undefined_for_one_class(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5)], "label int, probability double")
    r = metrics.ranking_metrics(df).first()
    assert r["average_precision"] is None and r["roc_auc"] is None


def test_exact_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    assert exact_median(df, "x") == 2.5
    rng = np.random.default_rng(1)
    # a third of the values tied at zero, as zero-filled profiles are
    values = np.concatenate([np.zeros(3000), rng.exponential(100, 6001)])
    big = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    assert exact_median(big, "x") == float(np.median(values))
    assert kth_values(big, "x", [0, 8999, 9000]) == [0.0, float(np.sort(values)[8999]), float(values.max())]
    assert exact_median(spark.createDataFrame([], "x double"), "x") is None


def test_stratified_split_is_exact_and_reproducible(spark):
    rows = [(f"id{i:05d}", 1 if i % 9 == 0 else 0) for i in range(5003)]
    df = spark.createDataFrame(rows, "customer_unique_id string, label int")
    a = {r[0]: r[2] for r in stratified_split(df).collect()}
    b = {r[0]: r[2] for r in stratified_split(df.repartition(5).orderBy("label")).collect()}
    assert a == b
    for cls in (0, 1):
        n = sum(1 for _, y in rows if y == cls)
        held = sum(1 for i, y in rows if y == cls and a[i] == "holdout")
        assert held == holdout_count(n, 0.2)
    c = {r[0]: r[2] for r in stratified_split(df, seed=7).collect()}
    assert c != a
    assert holdout_count(5, 0.2) == 1 and holdout_count(2, 0.25) == 1 and holdout_count(12, 0.2) == 2


def test_weighted_resample_totals_and_determinism(spark):
    rows = [(f"id{i:05d}", 1 if i % 20 == 0 else 0) for i in range(8000)]
    df = spark.createDataFrame(rows, "customer_unique_id string, label int")
    pw = 19.0
    s1 = {r[0]: (r[1], r[2]) for r in weighted_resample(df, pw, 42, 1).select(
        "customer_unique_id", "label", "copies").collect()}
    s2 = {r[0]: (r[1], r[2]) for r in weighted_resample(df.repartition(3), pw, 42, 1).select(
        "customer_unique_id", "label", "copies").collect()}
    s3 = {r[0]: r[2] for r in weighted_resample(df, pw, 42, 2).collect()}
    assert s1 == s2
    assert {k: v[1] for k, v in s1.items()} != s3
    n = len(rows)
    total = sum(c for _, c in s1.values())
    assert abs(total - n) <= 5 * np.sqrt(n)
    pos = sum(1 for _, y in rows if y == 1)
    expect_pos = n * pw * pos / (pos * pw + (n - pos))
    got_pos = sum(c for y, c in s1.values() if y == 1)
    assert abs(got_pos - expect_pos) <= 5 * np.sqrt(expect_pos)


def test_place_among_fixed_numbers(spark):
    numbers = [0.1, 0.25, 0.25, 0.5, 0.9]
    values = [-1.0, 0.1, 0.2, 0.25, 0.3, 0.5, 0.95, float("nan"), None]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    below, upto = count_leading(numbers, "{} < v"), count_leading(numbers, "{} <= v")
    got = [tuple(r) for r in table.select(below, upto).collect()]
    assert got == [(0, 0), (0, 1), (1, 1), (1, 3), (3, 3), (3, 4), (5, 5), (5, 5), (0, 0)]
    assert table.select(count_leading([], "{} < v")).first()[0] == 0


def test_copies_are_drawn_in_compiled_code_from_one_hash(spark):
    rows = spark.createDataFrame([(f"p{i}", i % 5 == 0) for i in range(50)], "customer_unique_id string, positive boolean")
    rows = rows.select("customer_unique_id", F.col("positive").cast("int").alias("label"))
    plan = weighted_resample(rows, 4.0, 42, 1)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan and plan.count("xxhash64") == 1


def test_scores_are_put_into_ranges_in_compiled_code(spark):
    scores = spark.range(200).select((F.col("id") % 2).alias("label"), (F.col("id") / 200).alias("probability"))
    assert "lambda" not in metrics.score_steps(scores)._jdf.queryExecution().optimizedPlan().toString()
