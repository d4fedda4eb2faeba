"""Jobs share what is stored for a folder of raw tables: profiles, preprocessor and model."""

from __future__ import annotations

import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from propensa import __main__ as cli
from propensa.operators import network as nn
from propensa.operators import scoring as score_ops
from propensa.operators.training import TrainConfig
from propensa.plans import features, model, profiles, scoring
from propensa.schemas import PROFILE_SCHEMA, RAW_TABLE_NAMES
from propensa.sources import profile_store

#: A finite amount that the network can't take: made up for the test.
HUGE = 1.7e308


def steep_weights(pre) -> nn.Params:
    """Weights under which huge measures overflow and usual ones don't."""
    return {k: v * 1e3 if k.startswith("W") else v for k, v in nn.fixed_weights(len(pre.vocabulary)).items()}


@pytest.fixture
def growing(sf0001, tmp_path):
    """A folder of raw tables with half of the purchases, and a function that adds the rest."""
    for name in RAW_TABLE_NAMES:
        if name != "purchases":
            os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    table, folder = pq.read_table(os.path.join(sf0001, "purchases.parquet")), tmp_path / "purchases.parquet"
    folder.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), folder / "part-0.parquet")
    return str(tmp_path), lambda: pq.write_table(table.slice(half), folder / "part-1.parquet")


def test_campaign_scores_rebuilt_profiles_without_new_training(spark, growing, monkeypatch):
    folder, add_purchases = growing
    run = model.train_and_store(spark, folder, TrainConfig(epochs=2))
    monkeypatch.setattr(model, "run_training", None)
    before = scoring.campaign_summary_trained(spark, folder).first()
    assert before.total_evaluados == profiles.read_profile_store(spark, folder).count()
    add_purchases()
    assert scoring.campaign_summary_trained(spark, folder).first() == before
    monkeypatch.setattr(profile_store, "write_profile_store", partial(profile_store.write_profile_store, fmt="no-such-format"))
    built = profiles.build_customer_profiles(spark, folder)  # goes to the CSV fallback
    after = scoring.campaign_summary_trained(spark, folder).first()
    assert after.total_evaluados == built.count() > before.total_evaluados
    assert sorted(map(repr, profiles.read_profile_store(spark, folder).collect())) == sorted(map(repr, profiles.profiles_from_tables(spark, folder).collect()))
    assert model.current_run(spark, folder).path == run.path and run.epochs()["last"] == 2
    assert scoring.campaign_summary_trained(spark, folder, people=7).first().total_evaluados == 7


def test_scoring_reads_stored_profiles_only(spark, sf0001, monkeypatch):
    profiles.build_customer_profiles(spark, sf0001)
    fitted = features.fit_feature_preprocessor(spark, sf0001).collect()
    monkeypatch.setattr(profiles, "read_raw_tables", None)
    monkeypatch.setattr(features, "fit_preprocessor", None)
    n = profiles.read_profile_store(spark, sf0001).count()
    assert scoring.score_profiles_batch(spark, sf0001).count() == n
    assert scoring.campaign_summary(spark, sf0001).first().total_evaluados == n
    assert features.fitted(spark, sf0001)[1].scaler_rows(spark).collect() == fitted


def test_profiles_without_a_probability_are_rejected(spark, sf0001):
    _, pre = features.fitted(spark, sf0001)
    zero = {f.name: {"string": "Sul", "timestamp_ntz": None}.get(f.dataType.simpleString(), 0) for f in PROFILE_SCHEMA.fields}
    measures = {f.name for f in PROFILE_SCHEMA.fields if f.dataType.simpleString() == "double"}
    row = lambda name, value: tuple({k: float(v) if k in measures else v for k, v in {**zero, "customer_unique_id": name, "ticket_maximo": value, "ticket_promedio_historico": value}.items()}.values())
    people = spark.createDataFrame([row("fine", 5.0), row("huge", HUGE), row("nan", float("nan"))], PROFILE_SCHEMA)
    scores, rejects = score_ops.score_profiles(people, pre, steep_weights(pre))
    assert [r.customer_unique_id for r in scores.collect()] == ["fine"]
    assert {tuple(r) for r in rejects.collect()} == {("huge", "not_finite"), ("nan", "not_finite")}


def test_requests_without_a_probability_are_rejected(spark, sf0001, tmp_path):
    payload = '{"customer_unique_id": "%s", "ticket_maximo": %r, "ticket_promedio_historico": %r}'
    rows = [(1, payload % ("a", 10.0, 10.0)), (2, payload % ("b", HUGE, HUGE)), (3, "{")]
    spark.createDataFrame(rows, "request_id long, payload string").selectExpr(
        "request_id", "timestamp_ntz'2018-10-02' as sent_at", "timestamp_ntz'2018-10-02' as received_at", "payload").write.parquet(f"{tmp_path}/score_requests.parquet")
    _, pre = features.fitted(spark, sf0001)
    out = str(tmp_path / "out")
    scores = scoring.run_request_stream(spark, str(tmp_path), pre, steep_weights(pre), out)
    assert [r.request_id for r in scores.collect()] == [1]
    rejects = scoring.rq.read_stream_output(spark, out, "rejects")
    assert {(r.request_id, r.reason) for r in rejects.collect()} == {(2, "not_finite"), (3, "malformed")}


def test_regions_of_requests_and_parameters_of_a_run(spark, sf0001, monkeypatch):
    vocabulary = {r.region: r.region_index for r in features.region_index(spark, sf0001).collect()}
    regions = scoring.region_fallback(spark, sf0001).collect()
    assert regions and all(vocabulary[r.region] == r.region_index for r in regions)
    monkeypatch.setattr(model, "run_training", partial(model.run_training, cfg=TrainConfig(epochs=1)))
    logged = dict(map(tuple, model.training_log(spark, sf0001).collect()))
    assert int(logged["train_size"]) + int(logged["test_size"]) == profiles.read_profile_store(spark, sf0001).count()


def test_metric_jobs_run_the_network_once(spark, sf0001, monkeypatch):
    runs = []
    predict = nn.with_prediction
    monkeypatch.setattr(nn, "with_prediction", lambda *a: runs.append(1) or predict(*a))
    for job in (model.average_precision, model.roc_auc, model.evaluation_report):
        found = job(spark, sf0001)
        assert "ArrowEvalPython" not in found._jdf.queryExecution().executedPlan().toString() and found.count() == 1
    assert len(runs) == 3


def test_people_option_is_for_scoring_jobs(capsys):
    assert {n for n, f in cli.JOBS.items() if f.__code__.co_argcount == 3} == {"score_profiles_batch", "campaign_summary", "campaign_summary_trained"}
    with pytest.raises(SystemExit):
        cli.main(["build_customer_profiles", "/nowhere", "--people", "3"])
    assert "doesn't take --people" in capsys.readouterr().err
