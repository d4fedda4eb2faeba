"""Scoring jobs: batch scores, segments, campaign summaries and scoring requests.

Checks use the fixed network weights; a trained network is passed the same
way (see :mod:`propensa.plans.model`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.operators import drift
from propensa.operators import features as feats
from propensa.operators import metrics
from propensa.operators import network as nn
from propensa.operators import scoring
from propensa.operators.preprocessing import Preprocessor
from propensa.plans.features import fitted
from propensa.plans import model
from propensa.plans.model import scored_profiles
from propensa.plans.profiles import stored_profiles
from propensa.schemas import PROFILE_MEASURES
from propensa.session import run_dir, source_dir, store_dir
from propensa.sources.versions import new_version
from propensa.streaming import requests as rq

KEY = "customer_unique_id"


def _scores(spark: SparkSession, profiles: DataFrame, pre: Preprocessor, params: nn.Params, people: int | None = None,
            rule: str = feats.OWN_MEAN_RULE) -> DataFrame:
    """Scores as a table; profiles that can't be scored are written beside it with a reason."""
    scores, rejects = scoring.score_profiles(profiles, pre, params, limit=people, rule=rule)
    rejects.write.parquet(new_version(store_dir(spark, "scoring_rejects_profiles")))
    return scores


def _batch_scores(spark: SparkSession, tables_dir: str, people: int | None = None, rule: str = feats.OWN_MEAN_RULE) -> DataFrame:
    profiles, pre = fitted(spark, tables_dir)
    return _scores(spark, profiles, pre, nn.fixed_weights(len(pre.vocabulary)), people, rule)


def credit_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-1000 score (truncated) and 4-place probability per person."""
    d, _ = scored_profiles(spark, tables_dir)
    return d.select(KEY, scoring.credit_score(F.col("probability")).alias("score_credito"),
                    scoring.rounded_probability(F.col("probability")).alias("probabilidad"))


def segment_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business segment and reason per person."""
    d, _ = scored_profiles(spark, tables_dir)
    return scoring.with_segments(d).select(KEY, "segmento", "motivo")


def score_profiles_batch(spark: SparkSession, tables_dir: str, people: int | None = None) -> DataFrame:
    """Scores of all stored profiles, or of the first ``people`` by id (skipped ones are written with a reason)."""
    return _batch_scores(spark, tables_dir, people)


def score_profiles_fitted_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with the training-time (population median) high-value flag."""
    return _batch_scores(spark, tables_dir, rule=feats.MEDIAN_RULE)


def score_profiles_trained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the network, then score every profile with the best-epoch weights.

    This is the campaign run as the service performs it: the stored best
    checkpoint and the stored preprocessor, loaded once, score all profiles.
    """
    run = model.train_and_store(spark, tables_dir)
    return _scores(spark, stored_profiles(spark, tables_dir), run.preprocessor(), run.weights())


def holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the stored model on its holdout people: best and last epoch, each named. Also logged under the run's id."""
    run = model.current_run(spark, tables_dir)
    holdout, epochs = run.holdout(), run.epochs()
    path = run_dir(spark, "holdout_report")
    for name in ("best", "last"):
        if epochs[name] is not None:
            predicted = nn.with_prediction(holdout, run.weights(name)).select("label", "probability").persist()
            report = metrics.evaluation_report(predicted)
            report.select(F.lit(name).alias("model"), F.lit(epochs[name]).alias("epoch"), "*").write.mode("append").parquet(path)
            predicted.unpersist()
    report = spark.read.parquet(path)
    report.withColumn("run", F.lit(epochs["run"])).write.mode("append").parquet(store_dir(spark, "training_log", "holdout_reports"))
    return report


def threshold_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People contacted and credit-prone people reached at each probability cut, on the stored model's holdout."""
    run = model.current_run(spark, tables_dir)
    return metrics.threshold_tradeoff(nn.with_prediction(run.holdout(), run.weights()))


def request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far valid scoring requests differ from the profiles that the model is fitted on, for each of its inputs."""
    profiles, pre = fitted(spark, tables_dir)
    path = run_dir(spark, "valid_requests")
    request_defaults(spark, tables_dir).withColumn("region", pre.fallback_region(F.col("region"))).write.parquet(path)
    requests = spark.read.parquet(path)
    profiles = profiles.fillna(config.UNKNOWN_REGION, subset=["region"])
    found = drift.numeric_drift(profiles, requests, PROFILE_MEASURES).union(drift.category_drift(profiles, requests, "region"))
    return found.select("measure", F.col("before").alias("profiles"), F.col("after").alias("requests"), "drift")


def campaign_summary_trained(spark: SparkSession, tables_dir: str, people: int | None = None) -> DataFrame:
    """One-row campaign summary of all stored profiles, or the first ``people`` by id, scored with the stored trained model."""
    run = model.current_run(spark, tables_dir)
    path = new_version(source_dir(spark, tables_dir, "campaign_scores"))
    _scores(spark, stored_profiles(spark, tables_dir), run.preprocessor(), run.weights(), people).write.parquet(path)
    return scoring.campaign_summary(spark.read.parquet(path))


def score_requests_trained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the request table as a stream with the stored trained model."""
    run = model.current_run(spark, tables_dir)
    return run_request_stream(spark, tables_dir, run.preprocessor(), run.weights())


def candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored people in the CANDIDATO and PREMIUM segments."""
    return scoring.candidates(_batch_scores(spark, tables_dir))


def top_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten candidates by person id."""
    return scoring.top_candidates(_batch_scores(spark, tables_dir))


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored people per segment, largest first."""
    return scoring.segment_distribution(_batch_scores(spark, tables_dir))


def campaign_summary(spark: SparkSession, tables_dir: str, people: int | None = None) -> DataFrame:
    """One-row campaign summary of a scoring run over all profiles, or the first ``people`` by id."""
    return scoring.campaign_summary(_batch_scores(spark, tables_dir, people))


# --- scoring requests ------------------------------------------------------------

def _decoded_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = spark.read.parquet(os.path.join(tables_dir, "score_requests.parquet"))
    return rq.decoded(rq.first_copies(reqs))


def request_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid scoring requests as typed, defaulted profiles (one per request id)."""
    return rq.valid_requests(_decoded_requests(spark, tables_dir))


def scoring_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests that cannot be scored, with the reason."""
    return rq.rejected_requests(_decoded_requests(spark, tables_dir))


def region_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request regions outside the fitted vocabulary replaced by 'Desconocido', with index."""
    _, pre = fitted(spark, tables_dir)
    valid = rq.valid_requests(_decoded_requests(spark, tables_dir))
    region = pre.fallback_region(F.col("region"))
    return valid.select("request_id", region.alias("region"), pre.region_index(region).alias("region_index"))


def score_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the request table as a stream (exactly once) and return the scores written."""
    _, pre = fitted(spark, tables_dir)
    return run_request_stream(spark, tables_dir, pre, nn.fixed_weights(len(pre.vocabulary)))


def run_request_stream(spark: SparkSession, tables_dir: str, pre: Preprocessor, params: nn.Params,
                       out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "score_stream")
    source = os.path.join(tables_dir, "score_requests.parquet")
    query = rq.start_scoring_stream(spark, source, out_dir, pre, params)
    query.awaitTermination()
    return rq.read_stream_output(spark, out_dir, "scores")



# --- SQL statements of the same results, for checks with the fixed network ------

_SCORE_COLS = ("customer_unique_id, probabilidad, score_credito, segmento, motivo, region, "
               "total_ordenes, ticket_maximo, uso_credito_historico")

CREDIT_SCORE_SQL = model.SCORES_SQL_CTE + " SELECT customer_unique_id, score_credito, probabilidad FROM score_rows"
SEGMENT_RULES_SQL = model.SCORES_SQL_CTE + " SELECT customer_unique_id, segmento, motivo FROM score_rows"
SCORE_PROFILES_BATCH_SQL = model.SCORES_SQL_CTE + f" SELECT {_SCORE_COLS} FROM score_rows"
SCORE_PROFILES_FITTED_MEDIAN_SQL = (model._network_sql("alto_valor_train")
                                    + f" SELECT {_SCORE_COLS} FROM score_rows")
CANDIDATES_SQL = (model.SCORES_SQL_CTE
                  + f" SELECT {_SCORE_COLS} FROM score_rows WHERE segmento IN ('CANDIDATO', 'PREMIUM')")
TOP_CANDIDATES_SQL = (model.SCORES_SQL_CTE + f""" SELECT {_SCORE_COLS} FROM score_rows
WHERE segmento IN ('CANDIDATO', 'PREMIUM') ORDER BY customer_unique_id COLLATE "C" LIMIT 10""")
SEGMENT_DISTRIBUTION_SQL = model.SCORES_SQL_CTE + """ SELECT segmento, count(*) AS customers FROM score_rows
GROUP BY segmento ORDER BY customers DESC, segmento"""
