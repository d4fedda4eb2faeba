"""Steps that decide how long a training takes."""

from __future__ import annotations

import threading

import numpy as np

from propensa.operators import training
from propensa.operators import network as nn


def test_next_epoch_trains_while_the_last_one_is_evaluated(spark, monkeypatch):
    draw = np.random.default_rng(5)
    rows = [(f"p{i:03}", draw.normal(size=17).tolist(), i % 3, i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "customer_unique_id string, features array<double>, region_encoded int, label int")
    begun, in_time = threading.Semaphore(0), []
    average, rank = training.average_shards, training.ranking_metrics

    def averaged(*args):
        begun.release()
        return average(*args)

    def ranked(scored):
        in_time.append(begun.acquire(timeout=60) and (len(in_time) > 0 or begun.acquire(timeout=60)))
        begun.release()
        return rank(scored)

    monkeypatch.setattr(training, "average_shards", averaged)
    monkeypatch.setattr(training, "ranking_metrics", ranked)
    result = training.train_network(table, table, 1.0, 3, training.TrainConfig(epochs=2, shards=2))
    assert in_time == [True, True]
    assert [h["epoch"] for h in result.history] == [1, 2] and all(h["auprc"] > 0 for h in result.history)


def test_flat_adam_step_is_the_textbook_one():
    draw = np.random.default_rng(6)
    p, m, g = draw.normal(size=(3, 50))
    v = draw.random(50)
    grad = g + 0.1 * p
    mean, square = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
    want = p - 0.01 * (mean / (1 - 0.9**4)) / (np.sqrt(square / (1 - 0.999**4)) + 1e-8)
    training._adam_step(p, m, v, g, 4, 0.01, 0.1, betas=(0.9, 0.999), eps=1e-8)
    np.testing.assert_allclose(p, want, rtol=1e-12)
    np.testing.assert_allclose(m, mean, rtol=1e-12)
    np.testing.assert_allclose(v, square, rtol=1e-12)


def test_scores_are_the_same_across_blocks_of_rows(spark):
    n, params = 2 * nn.BLOCK + 3, nn.fixed_weights(6)
    x, region = np.random.default_rng(7).normal(size=(n, 17)), np.arange(n) % 6
    rows = spark.createDataFrame([(i, x[i].tolist(), int(region[i])) for i in range(n)], "id int, features array<double>, region_encoded int")
    got = nn.with_prediction(rows.coalesce(1), params).orderBy("id").toPandas()
    np.testing.assert_allclose(got["logit"], nn.logits(params, x, region), rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(got["probability"], nn.sigmoid(got["logit"].to_numpy()), rtol=1e-12)
    assert nn.with_prediction(rows.where("id < 0"), params).count() == 0
