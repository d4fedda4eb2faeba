"""Late and damaged requests, extreme class imbalance, exact CSV copies and the stored model. All inputs are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from propensa.functions.requests import decode_payload
from propensa.operators import network as nn
from propensa.operators.preprocessing import Preprocessor
from propensa.operators.sampling import weighted_resample
from propensa.plans import scoring
from propensa.schemas import PROFILE_SCHEMA
from propensa.sources import profile_store
from propensa.streaming import requests as rq


def test_damaged_payloads_become_rejects():
    assert decode_payload('{"customer_unique_id": "a", "ticket_maximo": 1' + "0" * 400 + "}")["reason"] == "not_finite"
    assert decode_payload('{"customer_unique_id": "\\ud800"}')["reason"] == "malformed"
    assert decode_payload('{"customer_unique_id": "a", "region": "\\udc00"}')["reason"] == "malformed"
    assert decode_payload('{"customer_unique_id": "a"}')["reason"] is None


def test_stream_keeps_late_requests_and_earliest_copies(spark, monkeypatch):
    monkeypatch.setattr(rq, "MERGED", 2)  # the second batch then holds the first
    day = lambda n: dt.datetime(2018, 10, 1) + dt.timedelta(days=n)
    good, bad = json.dumps({"customer_unique_id": "a"}), "{"
    batches = [[(1, day(40), good), (2, day(40), bad)], [(3, day(1), good), (1, day(80), bad)], [(2, day(2), good)]]
    folder = tempfile.mkdtemp(prefix="requests-")
    for rows in batches:
        spark.createDataFrame([(i, t, t, p) for i, t, p in rows], "request_id long, sent_at timestamp_ntz, received_at timestamp_ntz, payload string").coalesce(1).write.mode("append").parquet(folder)
    pre = Preprocessor(means=[0.0] * 17, scales=[1.0] * 17, median_ticket=1.0, vocabulary=["Desconocido", "Sudeste"], feature_names=[str(i) for i in range(17)])
    for path in (folder, f"file://{folder}"):
        out = tempfile.mkdtemp(prefix="scores-")
        rq.start_scoring_stream(spark, path, out, pre, nn.fixed_weights(2), max_files_per_trigger=1).awaitTermination()
        assert sorted(r.request_id for r in rq.read_stream_output(spark, out).collect()) == [1, 2, 3]
        assert rq.read_stream_output(spark, out, "rejects").count() == 0


@pytest.mark.parametrize("negatives", [2_000, 20_000])
def test_resampling_keeps_its_size_at_high_imbalance(spark, negatives):
    rows = spark.range(10 * negatives + 10).select(F.col("id").cast("string").alias("customer_unique_id"), (F.col("id") < 10).cast("int").alias("label"))
    n = 10 * negatives + 10
    got = {r.label: r.n for r in weighted_resample(rows, float(negatives), 1, 1).groupBy("label").agg(F.sum("copies").alias("n")).collect()}
    assert abs(sum(got.values()) - n) < 5 * n**0.5 and abs(got[1] - n / 2) < 5 * n**0.5


def test_csv_copy_is_exact(spark):
    texts = ["  padded\t", "\\N", "\\\\N", "a\nb", 'q"q', "", None, ","]
    names = [f.name for f in PROFILE_SCHEMA.fields]
    rows = [tuple(t if n in ("customer_unique_id", "region") else None for n in names) for t in texts]
    table, path = spark.createDataFrame(rows, PROFILE_SCHEMA), tempfile.mkdtemp(prefix="csv-") + "/copy"
    profile_store.write_profile_csv(table, path)
    back = profile_store.read_profile_store(spark, path, "csv")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_campaign_uses_the_stored_model(spark, sf0001):
    first = scoring.campaign_summary_trained(spark, sf0001).first()
    trained, scoring.model.run_training = scoring.model.run_training, None  # a second run must not train
    try:
        assert scoring.campaign_summary_trained(spark, sf0001).first() == first
    finally:
        scoring.model.run_training = trained
    assert sum(first.distribucion_segmentos.values()) == first.total_evaluados > 0
