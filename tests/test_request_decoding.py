"""Ordinary payloads are read by Spark just as Python reads them, and stream results are merged over many batches."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from propensa.functions.requests import decode_ordinary, decode_payload, decode_requests, is_ordinary
from propensa.streaming import requests as rq

# Payloads made up for the test: near the edge of what counts as ordinary.
EDGE = [
    '{"customer_unique_id": "a"}', '{"customer_unique_id": ""}', '{"customer_unique_id": "a", "region": "Sul é"}',
    '{"customer_unique_id": "a", "total_ordenes": 2, "ticket_maximo": 0.1}', '{"customer_unique_id": "a", "ticket_maximo": 123456789012345.12345678901234567}',
    '{"customer_unique_id": "a", "total_ordenes": 2.0}', '{"customer_unique_id": "a", "total_ordenes": 02}', '{"customer_unique_id": "a", "ticket_maximo": -0}',
    '{"customer_unique_id": "a", "ticket_maximo": 1e3}', '{"customer_unique_id": "a", "ticket_maximo": 5, "total_ordenes": 3}',
    '{"customer_unique_id": "a", "total_ordenes": 3, "total_ordenes": 4}', '{"customer_unique_id": "a\\u0041"}', '{"customer_unique_id": "a\tb"}',
    '{"customer_unique_id": "a"}\n', '{"customer_unique_id": "a"} x', '{"customer_unique_id": "a", "region": null}', '{"customer_unique_id": "a", "ticket_maximo": NaN}', None, "",
]


def test_ordinary_payloads_are_read_alike(spark, sf001, odd_dir):
    given = [spark.read.parquet(os.path.join(d, "score_requests.parquet")).select("payload") for d in (sf001, odd_dir)]
    payloads = given[0].union(given[1]).union(spark.createDataFrame([(p,) for p in EDGE], "payload string")).distinct()
    both = payloads.where(is_ordinary(F.col("payload"))).select("payload", decode_ordinary(F.col("payload")).alias("jvm"), decode_requests(F.col("payload")).alias("python"))
    rows = both.collect()
    assert all(r.jvm == r.python and decode_payload(r.payload)["reason"] is None for r in rows)
    assert {r.payload for r in rows} & set(EDGE) == set(EDGE[:5])
    assert len(rows) > 0.8 * payloads.count()
    assert all(set(json.loads(r.payload)) <= set(r.jvm.asDict()) for r in rows)


def test_results_of_many_batches_lie_in_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rq, "MERGED", 3)
    assert [rq.batches_held(b) for b in range(9)] == [1, 1, 3, 1, 1, 3, 1, 1, 9]
    for batch in (0, 1, 2, 3, 5, 6):  # batch 4 left nothing complete
        spark.range(1).write.parquet(f"{tmp_path}/batch={batch}/v1")
    spark.range(1).write.parquet(f"{tmp_path}/batch=5/v2")
    held = lambda last, first=0: [os.path.relpath(p, tmp_path) for p in rq._folders(spark, str(tmp_path), last, first)]
    assert held(6) == ["batch=6/v1", "batch=5/v2", "batch=2/v1"]
    assert held(4, 3) == ["batch=3/v1"] and held(-1) == []
