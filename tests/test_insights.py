"""Campaign reports: against SQL, brute force and repeated sampling."""

from __future__ import annotations

import os

import numpy as np
import pytest

from propensa.operators import attributions, calibration, intervals, matching
from propensa.operators import network as nn


def most_pairs(left, right, reach):
    """Largest number of pairs, by augmenting paths."""
    partner = {}

    def free(i, seen):
        for j, b in enumerate(right):
            if abs(left[i] - b) <= reach and j not in seen:
                seen.add(j)
                if j not in partner or free(partner[j], seen):
                    partner[j] = i
                    return True
        return False

    return sum(free(i, set()) for i in range(len(left)))


def test_matching_is_as_large_as_possible(spark):
    draw = np.random.default_rng(9)
    rows = [(f"p{i:03d}", int(draw.integers(2)), [None, "Sul", "Norte"][draw.integers(3)], int(draw.integers(1, 3)), int(draw.integers(400))) for i in range(240)]
    rows += [("q", 1, "Sul", 1, None)] + [(f"r{i}", i % 2, "Leste", 1, 7) for i in range(51)]
    people = spark.createDataFrame(rows, "id string, used int, region string, orders int, day int")
    got = matching.matched_pairs(people, "used", ("region", "orders"), "day", 10, "id").collect()
    by_id = {r[0]: r for r in rows}
    for r in got:
        a, b = by_id[r["left"]], by_id[r["right"]]
        assert (a[1], b[1]) == (1, 0) and a[2:4] == b[2:4] == (r.region, r.orders) and abs(a[4] - b[4]) <= 10
    assert len({i for r in got for i in (r["left"], r["right"])}) == 2 * len(got)
    best = 0
    for group in {r[2:4] for r in rows}:
        days = [[r[4] for r in rows if r[2:4] == group and r[1] == side and r[4] is not None] for side in (1, 0)]
        best += most_pairs(*days, 10)
    assert len(got) == best > 60


def test_intervals_equal_resampling_of_people(spark):
    draw = np.random.default_rng(2)
    labels = (draw.random(1500) < 0.04).astype(int)
    scores = np.round(1 / (1 + np.exp(-(draw.normal(size=1500) + 2.2 * labels - 1.5))), 3)
    table = spark.createDataFrame(list(zip(labels.tolist(), scores.tolist())) + [(None, 0.5), (1, None)], "label int, probability double")
    got = {r.metric: r for r in intervals.metric_intervals(table).collect()}
    assert sorted(map(tuple, intervals.metric_intervals(table.repartition(5)).collect())) == sorted(map(tuple, got.values()))

    def plain(weights):
        order = np.argsort(-scores, kind="stable")
        steps = np.unique(-scores[order], return_inverse=True)[1]
        ones, zeros = (np.bincount(steps, (weights * side)[order]) for side in (labels, 1 - labels))
        found, contacted = np.cumsum(ones), np.cumsum(ones + zeros)
        high = scores >= 0.3
        tp = (weights * labels)[high].sum()
        return (ones * found / np.maximum(contacted, 1)).sum() / ones.sum(), (zeros * (found - ones / 2)).sum() / ones.sum() / zeros.sum(), tp / weights[high].sum(), tp / ones.sum()

    samples = np.array([plain(draw.poisson(1, 1500)) for _ in range(3000)])
    for i, metric in enumerate(intervals.METRICS):
        low, high = np.percentile(samples[:, i], [2.5, 97.5])
        r = got[metric]
        assert r.estimate == pytest.approx(plain(np.ones(1500))[i])
        assert max(abs(r.low - low), abs(r.high - high)) <= 0.15 * (high - low) + 0.001
        assert (r.positives, r.rows) == (labels.sum(), 1500)
    none = {r.metric: r for r in intervals.metric_intervals(table.where("label = 0")).collect()}
    assert none["roc_auc"].estimate is none["roc_auc"].low is None and len(none) == 4
    assert len(intervals.metric_intervals(table.limit(0)).collect()) == 4


def test_contributions_add_up_and_follow_the_gradient():
    draw = np.random.default_rng(3)
    params = nn.fixed_weights(6)
    x, region = draw.normal(size=(40, 17)), draw.integers(0, 6, 40)
    inputs = np.concatenate([x, params["emb"][region]], axis=1)
    base = np.concatenate([np.zeros(17), params["emb"][2]])
    found, fine = (attributions.contributions(params, inputs, base, steps) for steps in (attributions.STEPS, 4000))
    size = np.abs(fine).sum(axis=1, keepdims=True)
    assert (np.abs(found - fine) <= 0.02 * size + 0.001).all()
    change = nn.logits(params, x, region) - nn.logits(params, np.zeros((1, 17)), np.array([2]))
    assert (np.abs(found.sum(axis=1) - change) <= 0.02 * size[:, 0] + 0.001).all()
    # Near the person, the logit changes as the derivatives say.
    step = np.zeros((1, 17))
    step[0, 4] = 1e-6
    slope = (nn.logits(params, x + step, region) - nn.logits(params, x, region)) / 1e-6
    near = attributions.contributions(params, inputs, inputs - np.append(step, np.zeros(4)), 1)[:, 4] / 1e-6
    assert near == pytest.approx(slope, abs=1e-4)


def test_calibration_is_the_best_rising_function(spark):
    draw = np.random.default_rng(8)
    p = np.round(draw.random(400), 2)
    label = (draw.random(400) < p**2).astype(int)
    table = spark.createDataFrame(list(zip(label.tolist(), p.tolist())) + [(None, 0.5), (1, None)], "label int, probability double")
    levels = calibration.calibration_levels(table.repartition(4)).orderBy("level").collect()
    values = np.unique(p)
    people, positives = np.array([(p == v).sum() for v in values]), np.array([label[p == v].sum() for v in values])
    share = lambda a, b: positives[a:b].sum() / people[a:b].sum()
    best = [max(min(share(a, b) for b in range(i + 1, len(values) + 1)) for a in range(i + 1)) for i in range(len(values))]
    for v, expected in zip(values, best):
        assert [r.calibrated for r in levels if r.p_from <= v <= r.p_to] == [pytest.approx(expected)]
    assert [r.level for r in levels] == list(range(1, len(levels) + 1)) and sum(r.people for r in levels) == 400
    assert all(a.calibrated < b.calibrated and a.p_to < b.p_from for a, b in zip(levels, levels[1:]))
    assert calibration.calibration_levels(table.limit(0)).count() == 0
