"""Reports on a stored model and on how far requests drift from its profiles."""

from __future__ import annotations

import numpy as np
import pytest

from propensa.operators.drift import category_drift, numeric_drift
from propensa.operators.metrics import threshold_tradeoff
from propensa.plans import scoring


def test_drift_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    before, after = rng.integers(0, 40, 300) / 7, rng.integers(5, 60, 200) / 7
    frame = lambda values: spark.createDataFrame([(float(v), 1.0, "a" if v < 3 else "b") for v in values] + [(float("nan"), 1.0, "b"), (None, 1.0, "b")], "x double, same double, kind string")
    found = {r["measure"]: r for r in numeric_drift(frame(before), frame(after), ["x", "same"]).collect()}
    gap = max(abs((before <= v).mean() - (after <= v).mean()) for v in [*before, *after])
    assert found["x"]["drift"] == pytest.approx(gap) and (found["x"]["before"], found["x"]["after"]) == (300, 200)
    assert found["same"]["drift"] == 0
    kinds = category_drift(frame(before), frame(after), "kind").first()
    assert kinds["drift"] == pytest.approx(abs((before < 3).sum() / 302 - (after < 3).sum() / 202))
    empty = frame(before).limit(0)
    assert numeric_drift(frame(before), empty, ["x"]).first()["drift"] is None
    assert category_drift(empty, empty, "kind").first()["drift"] is None


def test_threshold_counts_include_the_cut_itself(spark):
    rows = [(1, 0.3), (0, 0.3), (1, 0.299), (0, 0.0), (1, 1.0)]
    found = {r["threshold_pct"]: r for r in threshold_tradeoff(spark.createDataFrame(rows, "label int, probability double")).collect()}
    assert len(found) == 101
    assert [(found[t]["contacted"], found[t]["reached"]) for t in (0, 1, 29, 30, 31, 100)] == [(5, 3), (4, 3), (4, 3), (3, 2), (1, 1), (1, 1)]
    assert {(r["positives"], r["people"]) for r in found.values()} == {(3, 5)}


def test_reports_of_the_stored_model_agree(spark, sf0001):
    report = {r["model"]: r for r in scoring.holdout_report(spark, sf0001).collect()}
    cuts = {r["threshold_pct"]: r for r in scoring.threshold_tradeoff(spark, sf0001).collect()}
    last = report["last"]
    assert last["epoch"] == 20 and last["tn"] + last["fp"] + last["fn"] + last["tp"] == last["rows"] == cuts[0]["contacted"]
    if "best" in report:
        best = report["best"]
        assert best["average_precision"] >= last["average_precision"]
        assert (cuts[30]["reached"], cuts[30]["contacted"]) == (best["tp"], best["tp"] + best["fp"])


def test_request_drift_covers_every_model_input(spark, sf0001):
    rows = scoring.request_drift(spark, sf0001).collect()
    assert len({r["measure"] for r in rows}) == len(rows) == 13
    assert all(0 <= r["drift"] <= 1 for r in rows)
