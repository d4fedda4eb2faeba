"""Scores, segments, summaries, request decoding and the scoring stream."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from propensa.functions.requests import decode_payload
from propensa.operators import scoring
from propensa.plans import features, scoring as scoring_jobs
from propensa.schemas import SCORE_SCHEMA
from propensa.streaming import requests as rq


def test_segment_boundaries(spark):
    # probability, negative reviews, instalments, orders -> segment, score
    cases = [
        (0.3, 4, 12, 1, "REVISAR", 300),
        (0.3, 3, 10, 1, "PREMIUM", 300),
        (0.9999, 3, 9, 1, "CANDIDATO", 999),
        (0.29996, 4, 12, 3, "POTENCIAL", 299),
        (0.15, 0, 0, 3, "NO_CANDIDATO", 150),
        (0.25, 0, 0, 2, "NO_CANDIDATO", 250),
        (1.0, 0, 0, 1, "CANDIDATO", 1000),
    ]
    df = spark.createDataFrame([c[:4] for c in cases],
                               "probability double, reviews_negativas long, cuotas_maximas_historico int, "
                               "total_ordenes long")
    out = scoring.with_segments(df).select(
        "segmento", "motivo", scoring.credit_score(F.col("probability")).alias("s"),
        scoring.rounded_probability(F.col("probability")).alias("r")).collect()
    assert [(r["segmento"], r["s"]) for r in out] == [(c[4], c[5]) for c in cases]
    assert out[3]["r"] == 0.3
    assert out[3]["motivo"] == "Baja propensión actual pero cliente recurrente — seguimiento recomendado"


def test_campaign_summary_empty_and_filled(spark):
    empty = spark.createDataFrame([], SCORE_SCHEMA)
    r = scoring.campaign_summary(empty).first()
    assert (r["total_evaluados"], r["candidatos_credito"], r["tasa_conversion"]) == (0, 0, 0.0)
    assert r["distribucion_segmentos"] == {} and r["top_candidatos"] == []
    rows = [(f"c{i:02d}", 0.5, 500, seg, "m", "Sul", 1, 1.0, 1.0)
            for i, seg in enumerate(["CANDIDATO"] * 8 + ["PREMIUM"] * 5 + ["REVISAR"] * 2 + ["NO_CANDIDATO"])]
    r = scoring.campaign_summary(spark.createDataFrame(rows, SCORE_SCHEMA)).first()
    assert r["total_evaluados"] == 16 and r["candidatos_credito"] == 13
    assert r["tasa_conversion"] == round(13 / 16, 4)
    assert r["distribucion_segmentos"] == {"CANDIDATO": 8, "PREMIUM": 5, "REVISAR": 2, "NO_CANDIDATO": 1}
    assert [c["customer_unique_id"] for c in r["top_candidatos"]] == [f"c{i:02d}" for i in range(10)]


def test_score_limit_must_be_positive(spark):
    with pytest.raises(ValueError):
        scoring.score_profiles(spark.createDataFrame([], SCORE_SCHEMA), None, None, limit=0)


# Made-up request payloads for the test, one per validation outcome.
PAYLOADS = {
    '{"customer_unique_id": "a", "total_ordenes": 2, "region": "Sul"}': None,
    '{"customer_unique_id": "b", "canal": "app", "ticket_maximo": null}': None,
    '{"customer_unique_id": "c", "total_ordenes": 2.0}': None,
    '{"customer_unique_id": "d", "total_ordenes": 2.5}': "bad_type",
    '{"customer_unique_id": "e", "ticket_maximo": "12"}': "bad_type",
    '{"customer_unique_id": "f", "ticket_maximo": true}': "bad_type",
    '{"customer_unique_id": "g", "region": 5}': "bad_type",
    '{"customer_unique_id": "h", "ticket_maximo": NaN}': "not_finite",
    '{"customer_unique_id": "i", "ticket_maximo": Infinity, "region": 3}': "bad_type",
    '{"total_ordenes": 1}': "missing_id",
    '{"customer_unique_id": 12}': "missing_id",
    '{"customer_unique_id": "j", "total_ordenes": 1': "malformed",
    '[1, 2]': "malformed",
}


def test_request_reasons():
    for payload, reason in PAYLOADS.items():
        assert decode_payload(payload).get("reason") == reason, payload
    ok = decode_payload('{"customer_unique_id": "b", "canal": "app", "ticket_maximo": null}')
    assert ok["total_ordenes"] == "1" and ok["score_promedio_historico"] == 3.0
    assert ok["region"] == "Desconocido" and ok["ticket_maximo"] == 0.0


def test_every_request_is_valid_or_rejected_once(spark, odd_dir):
    valid = scoring_jobs.request_defaults(spark, odd_dir).select("request_id")
    bad = scoring_jobs.scoring_rejects(spark, odd_dir).select("request_id")
    ids = spark.read.parquet(os.path.join(odd_dir, "score_requests.parquet")).select("request_id").distinct()
    assert valid.intersect(bad).count() == 0
    assert valid.union(bad).count() == ids.count()
    assert valid.union(bad).distinct().count() == ids.count()


def test_stream_equals_batch_across_a_restart(spark, sf0001):
    _, pre = features.fitted(spark, sf0001)
    from propensa.operators.network import fixed_weights
    params = fixed_weights(len(pre.vocabulary))
    src = tempfile.mkdtemp(prefix="propensa-req-")
    out = tempfile.mkdtemp(prefix="propensa-stream-")
    table = pq.read_table(os.path.join(sf0001, "score_requests.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, "part-0.parquet"))
    first = rq.start_scoring_stream(spark, src, out, pre, params)
    first.awaitTermination()
    pq.write_table(table.slice(half), os.path.join(src, "part-1.parquet"))
    again = rq.start_scoring_stream(spark, src, out, pre, params)
    again.awaitTermination()
    streamed = rq.read_stream_output(spark, out)
    valid = scoring_jobs.request_defaults(spark, sf0001)
    batch = rq.scores_for_requests(valid, pre, params)
    assert streamed.count() == streamed.select("request_id").distinct().count()
    assert sorted(map(tuple, streamed.orderBy("request_id").collect())) == \
        sorted(map(tuple, batch.select(streamed.columns).collect()))


def test_serving_features_of_the_worked_example(spark):
    from propensa.operators import features as feats
    # A made-up profile for the test: 3 equal orders in half a year, mixed reviews, two days late on average.
    df = spark.createDataFrame(
        [("p-17", 3, 90.0, 90.0, 2.0, 0.0, 3.5, 1.0, 11.0, 2.0, 2.0, 180.0, 44.0, "Norte")],
        "customer_unique_id string, total_ordenes long, ticket_promedio_historico double, ticket_maximo double, "
        "cuotas_maximas_historico double, uso_credito_historico double, score_promedio_historico double, "
        "reviews_negativas double, dias_entrega_promedio double, retrasos_promedio double, "
        "categorias_exploradas double, antiguedad_dias double, dias_desde_ultima_compra double, region string")
    r = feats.with_derived_features(df, feats.OWN_MEAN_RULE, serving=True).first()
    assert r["ratio_flete_ticket"] == 0.0
    assert r["frecuencia_compra"] == pytest.approx(0.5)
    assert r["score_comportamiento"] == pytest.approx(0.4 * 3.5 + 0.3 / 2 + 0.3 * 0.5)
    assert (r["es_recurrente"], r["alto_valor"]) == (1, 0)


def test_serving_defaults_for_absent_columns(spark):
    from propensa.operators import features as feats
    df = spark.createDataFrame([("x", 100.0)], "customer_unique_id string, ticket_maximo double")
    d = feats.with_feature_vector(df, feats.OWN_MEAN_RULE, serving=True).first()
    # inside the formulas: 1 order over 30 days, review 3, delay 1
    assert d["frecuencia_compra"] == 1.0
    assert d["score_comportamiento"] == pytest.approx(0.4 * 3 + 0.3 * 1 + 0.3 * 1)
    assert d["features"][0] == 0.0 and d["features"][2] == 100.0 and d["features"][10] == 0.0


def test_promised_row_orders(spark, sf0001):
    seg = [(r["segmento"], r["customers"]) for r in scoring_jobs.segment_distribution(spark, sf0001).collect()]
    assert seg == sorted(seg, key=lambda s: (-s[1], s[0]))
    top = [r["customer_unique_id"] for r in scoring_jobs.top_candidates(spark, sf0001).collect()]
    assert top == sorted(top) and len(top) <= 10
    summary = scoring_jobs.campaign_summary(spark, sf0001).first()
    assert [c["customer_unique_id"] for c in summary["top_candidatos"]] == top
