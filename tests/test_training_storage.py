"""Training behaviour and storage round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from propensa.operators import network as nn
from propensa.operators.preprocessing import Preprocessor
from propensa.operators.training import TrainConfig
from propensa.plans import features, model
from propensa.schemas import PROFILE_SCHEMA
from propensa.sources import profile_store
from propensa.sources.raw import MissingColumnError, read_raw_table


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return model.run_training(spark, sf001)


def test_training_learns_the_label(trained):
    result, _, holdout, _, _ = trained
    hist = result.history
    assert [h["epoch"] for h in hist] == list(range(1, 21))
    assert hist[-1]["loss"] < hist[0]["loss"]
    rates = [h["learning_rate"] for h in hist]
    assert all(a >= b for a, b in zip(rates, rates[1:]))
    assert all(np.log2(0.001 / r) == int(np.log2(0.001 / r)) for r in rates)
    if holdout.filter("label = 1").count() >= 20:
        assert max(h["auroc"] for h in hist) >= 0.90
    best = result.best_epoch
    assert result.best_auprc == max(h["auprc"] for h in hist)
    assert best == min(h["epoch"] for h in hist if h["auprc"] == result.best_auprc)


def test_same_seed_gives_same_training(spark, sf001):
    cfg = TrainConfig(epochs=2)
    a, *_ = model.run_training(spark, sf001, cfg)
    b, *_ = model.run_training(spark, sf001, cfg)
    assert [h["loss"] for h in a.history] == [h["loss"] for h in b.history]
    for k in a.last_weights:
        assert np.array_equal(a.last_weights[k], b.last_weights[k])


def test_holdout_is_the_split_holdout(spark, sf001):
    out = model.train_propensity_model(spark, sf001)
    split = model.stratified_split(spark, sf001).filter("split = 'holdout'")
    assert out.select("customer_unique_id").subtract(split.select("customer_unique_id")).count() == 0
    assert out.count() == split.count()
    assert out.filter("probability < 0 or probability > 1").count() == 0


def test_weights_round_trip(spark):
    p = nn.init_weights(6, seed=3)
    path = tempfile.mkdtemp(prefix="propensa-w-")
    nn.save_weights(spark, p, os.path.join(path, "w"))
    q = nn.load_weights(spark, os.path.join(path, "w"))
    assert set(p) == set(q) and all(np.array_equal(p[k], q[k]) for k in p)


def test_preprocessor_round_trip_is_exact(spark, sf001):
    _, pre = features.fitted(spark, sf001)
    path = tempfile.mkdtemp(prefix="propensa-pre-")
    pre.save(spark, path)
    back = Preprocessor.load(spark, path)
    assert back == pre


# Made-up profile rows whose text fields carry CSV hazards.
ODD_PROFILES = [
    ("a,b", 2, 1.0 / 3.0, 2.5, 3, 1, 4.25, 1, 2.0, 0.5, 3, 'Sul "x"', dt.datetime(2018, 1, 2, 3, 4, 5),
     dt.datetime(2018, 5, 6, 7, 8, 9), 10, 20, 1),
    ("línea\nnueva", 1, 0.0, 0.0, 0, 0, 0.0, 0, 0.0, 0.0, 0, None, None, None, 0, 0, 0),
    ("vacío", 1, 1e-300, 1.7976931348623157e308, 0, 0, 0.0, 0, 0.0, 0.0, 0, "", None, None, 0, 0, 0),
]


def test_profile_csv_round_trip(spark):
    df = spark.createDataFrame(ODD_PROFILES, PROFILE_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="propensa-csv-"), "p")
    profile_store.write_profile_csv(df, path)
    back = profile_store.read_profile_store(spark, path, fmt="csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_profile_documents_round_trip(spark):
    df = spark.createDataFrame(ODD_PROFILES, PROFILE_SCHEMA)
    docs = profile_store.profile_documents(df)
    back = profile_store.documents_to_profiles(docs)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_store_falls_back_to_csv(spark):
    df = spark.createDataFrame(ODD_PROFILES, PROFILE_SCHEMA)
    root = tempfile.mkdtemp(prefix="propensa-fb-")
    blocked = os.path.join(root, "table")
    with open(blocked, "w") as fh:  # a plain file where the table folder should go
        fh.write("x")
    sink, path = profile_store.write_profile_store(df, blocked, csv_fallback=os.path.join(root, "csv"),
                                                   fmt="nosuchformat")
    assert sink == "csv" and path.startswith(os.path.join(root, "csv"))
    assert profile_store.read_profile_store(spark, path, fmt="csv").count() == 3
    assert profile_store.read_latest_profiles(spark, os.path.join(root, "csv"), fmt="csv").count() == 3


def test_newer_versions_replace_without_deleting(spark):
    from propensa.sources.versions import list_versions
    root = os.path.join(tempfile.mkdtemp(prefix="propensa-ver-"), "profiles")
    first = spark.createDataFrame(ODD_PROFILES[:1], PROFILE_SCHEMA)
    second = spark.createDataFrame(ODD_PROFILES, PROFILE_SCHEMA)
    _, p1 = profile_store.write_profile_store(first, root)
    _, p2 = profile_store.write_profile_store(second, root)
    assert list_versions(spark, root) == [p1, p2]
    assert profile_store.read_latest_profiles(spark, root).count() == 3
    assert profile_store.read_profile_store(spark, p1).count() == 1


def test_raw_csv_scan_keeps_quoted_line_breaks(spark):
    root = tempfile.mkdtemp(prefix="propensa-rawcsv-")
    with open(os.path.join(root, "order_reviews.csv"), "w", encoding="utf-8") as fh:
        fh.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp,extra\n")
        fh.write('r1,o1,5,,"muito bom,\nchegou cedo",2018-01-01,2018-01-02,z\n')
        fh.write("r2,o2,NA,,,2018-01-01,2018-01-02,z\n")
    df = read_raw_table(spark, root, "order_reviews", fmt="csv")
    rows = sorted(df.collect(), key=lambda r: r["review_id"])
    assert len(rows) == 2 and rows[0]["review_comment_message"] == "muito bom,\nchegou cedo"
    assert rows[1]["review_score"] is None and "extra" not in df.columns


def test_missing_declared_column_is_named(spark):
    root = tempfile.mkdtemp(prefix="propensa-miss-")
    spark.createDataFrame([("o1",)], "order_id string").write.parquet(os.path.join(root, "purchases.parquet"))
    with pytest.raises(MissingColumnError, match="purchases.*customer_id"):
        read_raw_table(spark, root, "purchases")


def test_many_shards_train_and_average(spark, sf001):
    result, *_ = model.run_training(spark, sf001, TrainConfig(shards=6))
    assert result.params["shards"] == 6
    hist = result.history
    assert hist[-1]["loss"] < hist[0]["loss"]
    assert max(h["auroc"] for h in hist) >= 0.9


def test_trained_scores_cover_every_profile(spark, sf001):
    from propensa.plans import scoring as scoring_jobs
    scores = scoring_jobs.score_profiles_trained(spark, sf001)
    profiles, _ = features.fitted(spark, sf001)
    assert scores.count() == profiles.count()
    assert scores.filter("score_credito < 0 or score_credito > 1000").count() == 0
    segs = {r[0] for r in scores.select("segmento").distinct().collect()}
    assert segs <= {"REVISAR", "PREMIUM", "CANDIDATO", "POTENCIAL", "NO_CANDIDATO"}


def test_tree_average_equals_weighted_mean(spark):
    from propensa.operators.training import SHARD_SCHEMA, average_shards
    rng = np.random.default_rng(11)
    rows = []
    for s in range(10):
        n = int(rng.integers(1, 100))
        rows.append((s, n, 3, float(rng.random()), 5 + s, rng.random(7).tolist(), rng.random(4).tolist(),
                     rng.random(4).tolist()))
    out = spark.createDataFrame(rows, SHARD_SCHEMA)
    avg = average_shards(out, 10, {"params": 7, "m": 4, "v": 4})
    w = np.array([r[1] for r in rows], dtype=float)
    for i, c in enumerate(("params", "m", "v")):
        expect = (np.array([r[5 + i] for r in rows]) * w[:, None]).sum(axis=0) / w.sum()
        assert np.allclose(avg[c], expect, rtol=1e-12)
    assert avg["rows"] == w.sum() and avg["batches"] == 30 and avg["t"] == 14


def test_fitting_on_training_rows_keeps_the_holdout(spark, sf001):
    _, base, pre_all = model.split_table(spark, sf001)
    _, only, pre_train = model.split_table(spark, sf001, fit_on_training_rows=True)
    hold = lambda t: {r[0] for r in t.filter("split = 'holdout'").select("customer_unique_id").collect()}
    assert hold(base) == hold(only)
    assert pre_train.means != pre_all.means
    train_profiles = features.fitted(spark, sf001)[0].join(
        only.filter("split = 'train'").select("customer_unique_id"), "customer_unique_id")
    from propensa.operators.ranking import exact_median
    assert pre_train.median_ticket == exact_median(train_profiles, "ticket_promedio_historico")
    result, *_ = model.run_training(spark, sf001, TrainConfig(epochs=2), fit_on_training_rows=True)
    assert len(result.history) == 2


def test_csv_without_timestamps_reads_them_as_null(spark):
    from propensa.schemas import PROFILE_COLUMNS
    df = spark.createDataFrame(ODD_PROFILES, PROFILE_SCHEMA).drop("primera_compra", "ultima_compra")
    path = os.path.join(tempfile.mkdtemp(prefix="propensa-csv2-"), "p")
    df.write.options(**profile_store.CSV_OPTIONS).csv(path)
    back = profile_store.read_profile_store(spark, path, fmt="csv")
    assert back.columns == PROFILE_COLUMNS
    assert back.filter("primera_compra IS NOT NULL OR ultima_compra IS NOT NULL").count() == 0
    assert back.count() == 3


def test_unreadable_raw_values_become_null(spark):
    root = tempfile.mkdtemp(prefix="propensa-raw-")
    # made-up rows: a zip prefix that is not a number and a price given as text
    spark.createDataFrame(
        [("c1", "u1", "01037x", "sp city", "SP"), ("c2", "u2", "1037", "x", "RJ")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string").write.parquet(os.path.join(root, "shoppers.parquet"))
    rows = sorted(read_raw_table(spark, root, "shoppers").collect())
    assert [r["customer_zip_code_prefix"] for r in rows] == [None, 1037]


def test_documents_carry_exactly_the_profile_keys(spark):
    import json

    from propensa.schemas import PROFILE_COLUMNS
    docs = profile_store.profile_documents(spark.createDataFrame(ODD_PROFILES, PROFILE_SCHEMA)).collect()
    for d in docs:
        obj = json.loads(d["document"])
        assert sorted(obj) == sorted(PROFILE_COLUMNS)
        assert obj["customer_unique_id"] == d["customer_unique_id"]
    first = json.loads([d for d in docs if d["customer_unique_id"] == "a,b"][0]["document"])
    assert first["primera_compra"] == "2018-01-02 03:04:05" and first["region"] == 'Sul "x"'


def test_resumed_training_equals_an_unbroken_run(spark, sf001):
    root = tempfile.mkdtemp(prefix="propensa-resume-")
    whole = model.run_stored_training(spark, sf001, os.path.join(root, "whole"), TrainConfig(epochs=4))
    broken = os.path.join(root, "broken")
    first = model.run_stored_training(spark, sf001, broken, TrainConfig(epochs=2))
    os.makedirs(os.path.join(broken, "epochs", "v99999999999999999999-half"))  # a checkpoint without its end mark
    resumed = model.run_stored_training(spark, sf001, broken, TrainConfig(epochs=4))
    assert resumed.history[:2] == first.history and resumed.history == whole.history
    assert all(np.array_equal(whole.last_weights[k], resumed.last_weights[k]) for k in whole.last_weights)
