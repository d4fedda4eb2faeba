"""Scoring: probability -> 0-1000 score -> business segment, and campaign summaries.

Scoring is a projection plus one Arrow-batched inference step; nothing
shuffles until a summary is asked for. The network and the preprocessor are
loaded once on the driver and shipped once per worker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa import config
from propensa.operators import features as feats
from propensa.operators.network import Params, with_prediction
from propensa.operators.preprocessing import Preprocessor
from propensa.schemas import PROFILE_MEASURES, SCORE_COLUMNS
from propensa.session import run_dir


def credit_score(p: Column) -> Column:
    """floor(1000 p): truncated, so 0.29996 gives 299 and 1 gives 1000."""
    return F.floor(p * 1000).cast("int")


def rounded_probability(p: Column) -> Column:
    """p rounded to 4 places, halves away from zero."""
    return F.round(p, 4)


def segment(p: Column, complaints: Column, installments: Column, orders: Column) -> tuple[Column, Column]:
    """(segmento, motivo) by the first matching rule on the unrounded probability."""
    high = p >= F.lit(config.CREDIT_THRESHOLD)
    rules = [
        (high & (complaints > config.REVIEW_COMPLAINTS_OVER), "REVISAR"),
        (high & (installments >= config.PREMIUM_MIN_INSTALLMENTS), "PREMIUM"),
        (high, "CANDIDATO"),
        ((p > F.lit(config.POTENTIAL_THRESHOLD)) & (orders >= config.POTENTIAL_MIN_ORDERS), "POTENCIAL"),
    ]
    seg = None
    for cond, name in rules:
        seg = F.when(cond, F.lit(name)) if seg is None else seg.when(cond, F.lit(name))
    seg = seg.otherwise(F.lit("NO_CANDIDATO"))
    reasons = F.create_map(*[x for k, v in config.SEGMENT_REASONS.items() for x in (F.lit(k), F.lit(v))])
    return seg, reasons[seg]


def with_segments(df: DataFrame, p: str = "probability") -> DataFrame:
    seg, reason = segment(F.col(p), F.col("reviews_negativas"), F.col("cuotas_maximas_historico"),
                          F.col("total_ordenes"))
    return df.withColumn("segmento", seg).withColumn("motivo", reason)


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def invalid_reason(df: DataFrame) -> Column:
    """Why a profile cannot be scored, or null: a missing id or a non-finite measure."""
    bad_measure = reduce(lambda a, b: a | b, [
        ~_finite(F.col(c).cast("double")) for c in PROFILE_MEASURES if c in df.columns])
    return (F.when(F.col("customer_unique_id").isNull(), F.lit("missing_id"))
            .when(F.coalesce(bad_measure, F.lit(False)), F.lit("not_finite")))


def has_probability(p: str = "p") -> Column:
    """Whether the network gave a probability; finite measures near the largest number can still overflow in it."""
    return F.coalesce(_finite(F.col(p)), F.lit(False))


def split_scorable(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scorable rows, rejected rows with ``reason``); one bad row never stops the rest."""
    tagged = profiles.withColumn("_reason", invalid_reason(profiles))
    ok = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return ok, bad


def score_frame(profiles: DataFrame, pre: Preprocessor, params: Params,
                rule: str = feats.OWN_MEAN_RULE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score valid profiles: ``keep`` columns, the nine score columns and the unrounded ``p``.

    ``rule`` picks the high-value flag: the serving rule (own mean ticket, the
    default) or the training rule (fitted population median).
    """
    d = feats.with_feature_vector(profiles, rule, pre.median_ticket, serving=True, name="raw_features")
    region = pre.fallback_region(F.col("region"))
    d = d.withColumn("region_out", region).withColumn("region_encoded", pre.region_index(F.col("region_out")))
    d = d.withColumn("features", pre.scaled(F.col("raw_features")))
    d = with_prediction(d, params)
    d = with_segments(d)
    return d.select(
        *keep,
        "customer_unique_id",
        rounded_probability(F.col("probability")).alias("probabilidad"),
        credit_score(F.col("probability")).alias("score_credito"),
        "segmento", "motivo",
        F.col("region_out").alias("region"),
        F.col("total_ordenes").cast("bigint").alias("total_ordenes"),
        F.col("ticket_maximo").cast("double").alias("ticket_maximo"),
        F.col("uso_credito_historico").cast("double").alias("uso_credito_historico"),
        F.col("probability").alias("p"),
    )


def score_profiles(profiles: DataFrame, pre: Preprocessor, params: Params, limit: int | None = None,
                   rule: str = feats.OWN_MEAN_RULE) -> tuple[DataFrame, DataFrame]:
    """(scores, rejects) for the first ``limit`` profiles by id, or all of them.

    The limit is applied before inference, so only those rows reach Python. The
    network runs once and its output is written as a table, which both results
    read. A profile without a finite probability is rejected like one with a
    measure that isn't finite.
    """
    if limit is not None and limit < 1:
        raise ValueError("limit must be at least 1 (or None for all profiles)")
    if limit is not None:
        profiles = profiles.orderBy("customer_unique_id").limit(limit)
    ok, bad = split_scorable(profiles)
    path = run_dir(profiles.sparkSession, "scored")
    score_frame(ok, pre, params, rule).write.parquet(path)
    scored = profiles.sparkSession.read.parquet(path)
    rejects = bad.select("customer_unique_id", "reason").union(scored.where(~has_probability()).select("customer_unique_id", F.lit("not_finite")))
    return scored.where(has_probability()).drop("p"), rejects


def candidates(scores: DataFrame) -> DataFrame:
    """Scored rows in the CANDIDATO or PREMIUM segments."""
    return scores.filter(F.col("segmento").isin(config.CANDIDATE_SEGMENTS))


def top_candidates(scores: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` candidates in id order (not the most likely ones)."""
    return candidates(scores).orderBy("customer_unique_id").limit(n)


def segment_distribution(scores: DataFrame) -> DataFrame:
    """Rows per occurring segment, largest first, then by name."""
    return (scores.groupBy("segmento").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), "segmento"))


def campaign_summary(scores: DataFrame, top: int = 10) -> DataFrame:
    """One row summarising a scoring run for a campaign.

    The segment counts (at most five rows) and the first ``top`` candidates
    are unioned and folded in one final aggregation, so the summary stays
    lazy and no step holds more than those few rows.
    """
    score_struct = F.struct(*[F.col(c) for c in SCORE_COLUMNS])
    seg = scores.groupBy("segmento").agg(F.count(F.lit(1)).alias("cnt"))
    seg_part = seg.select(
        F.col("segmento"), F.col("cnt"), F.lit(None).cast(score_struct_type(scores)).alias("cand"))
    top_part = top_candidates(scores, top).select(
        F.lit(None).cast("string").alias("segmento"), F.lit(None).cast("bigint").alias("cnt"),
        score_struct.alias("cand"))
    both = seg_part.unionByName(top_part)
    total = F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint")
    cand = F.coalesce(F.sum(F.when(F.col("segmento").isin(config.CANDIDATE_SEGMENTS), F.col("cnt"))),
                      F.lit(0)).cast("bigint")
    entries = F.filter(F.collect_list(F.struct("segmento", "cnt")), lambda e: e["segmento"].isNotNull())
    tops = F.array_sort(F.collect_list("cand"),
                        lambda a, b: F.when(a["customer_unique_id"] < b["customer_unique_id"], -1)
                        .when(a["customer_unique_id"] > b["customer_unique_id"], 1).otherwise(0))
    return both.agg(
        total.alias("total_evaluados"),
        F.map_from_entries(entries).alias("distribucion_segmentos"),
        cand.alias("candidatos_credito"),
        F.round(cand / F.greatest(total, F.lit(1)), 4).alias("tasa_conversion"),
        tops.alias("top_candidatos"),
    )


def score_struct_type(scores: DataFrame) -> str:
    return "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}"
                                for f in scores.schema.fields if f.name in SCORE_COLUMNS) + ">"
