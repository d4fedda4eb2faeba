"""Scoring requests: batch decoding and the exactly-once scoring stream.

Batch: each request id keeps one copy (earliest ``received_at``, then the
smallest payload text); valid copies become typed, defaulted profiles and
invalid ones become rejects with a reason, so every id lands in exactly one
of the two outputs.

Stream: the same decoding and scoring per micro-batch, without any state and
so without a limit on how late a request or its retry may come. Each result
keeps the arrival time and payload of its copy, and readers take the earliest
copy of each id over all batches, scores and rejects alike. Each micro-batch
writes its scores and rejects as a new version inside its own batch folder,
and readers take the newest complete version of each batch, so a batch
replayed after a failure supersedes its earlier attempt without deleting it
and never repeats a request; the checkpoint records progress so a restart
neither loses nor repeats one.

Every ``MERGED``-th batch also holds the results of the batches since the last
such one, every ``MERGED``-th of these all since the last of its kind, and so on.
Readers skip what a later batch holds. So they open few folders however long the
stream has run, and a result is rewritten only as often as there are levels.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.functions.requests import decode_ordinary, decode_requests, is_ordinary
from propensa.operators import features as feats
from propensa.operators.network import Params
from propensa.operators.preprocessing import Preprocessor
from propensa.operators.scoring import has_probability, score_frame
from propensa.schemas import REQUEST_FIELDS, SCORE_SCHEMA
from propensa.sources.raw import parquet_stream
from propensa.sources.versions import list_versions, new_version, subfolders

REQUEST_COLUMNS = [n for n, _ in REQUEST_FIELDS]
COPY = ("received_at", "payload")  # which copy of a request a result comes from
MERGED = 50


def first_copies(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest received copy, then the smallest payload."""
    first = F.min(F.struct("received_at", "payload", "sent_at"))
    return requests.groupBy("request_id").agg(first.alias("c")).select(
        "request_id", "c.sent_at", "c.received_at", "c.payload")


def decoded(requests: DataFrame) -> DataFrame:
    """Requests with the decode struct ``d`` (reason plus typed fields); only payloads out of the ordinary reach Python."""
    ordinary = is_ordinary(F.col("payload"))
    read = requests.where(ordinary).withColumn("d", decode_ordinary(F.col("payload")))
    return read.union(requests.where(~ordinary).withColumn("d", decode_requests(F.col("payload"))))


def valid_requests(decoded_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return decoded_rows.filter(F.col("d.reason").isNull()).select(
        "request_id", *keep, *[F.col(f"d.{c}").alias(c) for c in REQUEST_COLUMNS])


def rejected_requests(decoded_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return decoded_rows.filter(F.col("d.reason").isNotNull()).select(
        "request_id", *keep, "payload", F.col("d.reason").alias("reason"))


def scores_for_requests(valid: DataFrame, pre: Preprocessor, params: Params, keep: tuple[str, ...] = ()) -> DataFrame:
    """request_id, the nine score columns and the unrounded ``p``, scored exactly as stored profiles are."""
    return score_frame(valid, pre, params, feats.OWN_MEAN_RULE, keep=("request_id", *keep))


def batches_held(batch_id: int) -> int:
    """How many batches, up to this one, the folder of a batch holds."""
    held = 1
    while (batch_id + 1) % (held * MERGED) == 0:
        held *= MERGED
    return held


def _folders(spark: SparkSession, root: str, last: int, first: int = 0) -> list[str]:
    """Folders that together hold the batches from ``first`` to ``last``: the newest complete attempt of each."""
    found = []
    while last >= first:
        attempts = list_versions(spark, os.path.join(root, f"batch={last}"))
        found += attempts[-1:]
        last -= batches_held(last) if attempts else 1
    return found


def start_scoring_stream(spark: SparkSession, source: str, out_dir: str, pre: Preprocessor,
                         params: Params,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the scoring stream; scores and rejects land under ``out_dir``."""
    schema = spark.read.parquet(source).schema
    stream = parquet_stream(spark, source, schema, max_files_per_trigger)

    def publish(results: DataFrame, part: str, batch_id: int) -> None:
        root = os.path.join(out_dir, part)
        earlier = _folders(spark, root, batch_id - 1, batch_id - batches_held(batch_id) + 1)
        if earlier:
            results = results.unionByName(spark.read.schema(OUTPUT_SCHEMAS[part]).parquet(*earlier))
        results.write.parquet(new_version(os.path.join(root, f"batch={batch_id}")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = decoded(first_copies(batch).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))).persist()
        scored = scores_for_requests(valid_requests(rows, COPY), pre, params, COPY).persist()
        publish(scored.where(has_probability()).drop("p"), "scores", batch_id)
        unscored = scored.where(~has_probability()).select("request_id", *COPY, F.lit("not_finite").alias("reason"))
        publish(rejected_requests(rows, ("received_at",)).union(unscored), "rejects", batch_id)
        scored.unpersist()
        rows.unpersist()

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


_SCORES = "request_id bigint, received_at timestamp_ntz, payload string, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in SCORE_SCHEMA.fields)
OUTPUT_SCHEMAS = {"scores": _SCORES, "rejects": "request_id bigint, received_at timestamp_ntz, payload string, reason string"}


def _written(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    """All results of one kind that the stream has written."""
    root = os.path.join(out_dir, part)
    last = max((int(name.removeprefix("batch=")) for name in subfolders(spark, root)), default=-1)
    paths = _folders(spark, root, last)
    return spark.read.schema(OUTPUT_SCHEMAS[part]).parquet(*paths) if paths else spark.createDataFrame([], OUTPUT_SCHEMAS[part])


def read_stream_output(spark: SparkSession, out_dir: str, part: str = "scores") -> DataFrame:
    """The stream's ``scores`` or ``rejects``: one row for each request whose earliest copy ended there."""
    scores, rejects = (_written(spark, out_dir, p).withColumn("part", F.lit(p)) for p in OUTPUT_SCHEMAS)
    first = F.min_by(F.struct("*"), F.struct(*COPY)).alias("first")
    rows = scores.unionByName(rejects, allowMissingColumns=True).groupBy("request_id").agg(first).select("first.*")
    kept = [c for c in (scores if part == "scores" else rejects).columns if c not in ("part", "received_at", *(["payload"] if part == "scores" else []))]
    return rows.where(F.col("part") == part).select(kept)
