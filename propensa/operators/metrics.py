"""Ranking and threshold metrics of probabilities against 0/1 labels.

Average precision and ROC AUC need running totals over scores in descending
order. A window without a partition key would run in one task, so the totals
are computed in two levels: rows are first reduced to one row per distinct
score, distinct scores are cut into ranges by approximate quantiles, and each
range computes its running sums in parallel on top of the totals of all
higher ranges (a handful of numbers). The result is exact; only the range
cut is approximate, which affects balance and not the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa import config
from propensa.functions.counts import count_leading

RANGES = 64


def score_steps(df: DataFrame, label: str = "label", score: str = "probability",
                ranges: int = RANGES) -> DataFrame:
    """One row per distinct score with its positives, negatives and running totals.

    ``cum_pos`` / ``cum_all`` count rows with a score at least this one.
    """
    steps = (
        df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("int").alias("y"))
        .groupBy("s")
        .agg(F.sum("y").cast("bigint").alias("pos"), F.count(F.lit(1)).alias("n"))
        .withColumn("neg", F.col("n") - F.col("pos"))
    )
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(steps.approxQuantile("s", probs, 0.001))) if ranges > 1 else []
    # Range id grows with the score: the number of cut points below it.
    steps = steps.withColumn("rng", count_leading(cuts, "{} < s"))
    totals = steps.groupBy("rng").agg(F.sum("pos").alias("rpos"), F.sum("n").alias("rn"))
    # Rows of higher ranges come first in descending order: their totals are the offset.
    higher = Window.orderBy(F.desc("rng")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "rng",
        F.coalesce(F.sum("rpos").over(higher), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("rn").over(higher), F.lit(0)).alias("off_n"),
    )
    within = Window.partitionBy("rng").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        steps.join(F.broadcast(offsets), "rng")
        .withColumn("cum_pos", F.col("off_pos") + F.sum("pos").over(within))
        .withColumn("cum_all", F.col("off_n") + F.sum("n").over(within))
    )


def ranking_metrics(df: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """One row: ``average_precision`` and ``roc_auc`` (null when undefined).

    Average precision is step-wise: each distinct score adds its share of the
    positives times the precision at that score. ROC AUC counts a tied
    positive/negative pair as one half.
    """
    steps = score_steps(df, label, score)
    agg = steps.agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * F.col("cum_pos") / F.col("cum_all")).alias("ap_num"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("auc_num"),
    )
    return agg.select(
        F.when(F.col("P") > 0, F.col("ap_num") / F.col("P")).alias("average_precision"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("auc_num") / (F.col("P") * F.col("N"))).alias("roc_auc"),
    )


def confusion_counts(df: DataFrame, label: str = "label", score: str = "probability",
                     threshold: float = config.CREDIT_THRESHOLD) -> DataFrame:
    """One row: tn, fp, fn, tp at ``score >= threshold``."""
    y = F.col(label)
    pred = F.col(score) >= F.lit(threshold)
    return df.agg(
        F.count_if((y == 0) & ~pred).alias("tn"), F.count_if((y == 0) & pred).alias("fp"),
        F.count_if((y == 1) & ~pred).alias("fn"), F.count_if((y == 1) & pred).alias("tp"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", score: str = "probability",
                     threshold: float = config.CREDIT_THRESHOLD) -> DataFrame:
    """Four rows (actual, predicted, count), zero-count cells included."""
    c = confusion_counts(df, label, score, threshold)
    return c.select(F.explode(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
    )).alias("c")).select("c.actual", "c.predicted", F.col("c.count").cast("bigint").alias("count"))


def threshold_tradeoff(df: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """For each whole percentage t: rows with ``score >= t / 100`` and the positives among them.

    Rows are first reduced to one per percentage, so the running sums cover 101 rows.
    """
    cuts = F.array(*[F.lit(t / 100) for t in range(101)])
    reached = F.size(F.filter(cuts, lambda c: c <= F.col(score))) - 1
    steps = df.groupBy(reached.alias("threshold_pct")).agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("pos"))
    from_here = Window.orderBy(F.desc("threshold_pct")).rowsBetween(Window.unboundedPreceding, 0)
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    count = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0)).cast("bigint")
    rows = (
        df.sparkSession.range(101).select(F.col("id").cast("int").alias("threshold_pct")).join(steps, "threshold_pct", "left")
        .select("threshold_pct", count("n", from_here).alias("contacted"), count("pos", from_here).alias("reached"),
                count("pos", everyone).alias("positives"), count("n", everyone).alias("people"))
    )
    return rows.select("threshold_pct", "contacted", "reached", _div(F.col("reached"), F.col("contacted")).alias("precision"),
                       _div(F.col("reached"), F.col("positives")).alias("recall"), "positives", "people")


def _div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def _f1(p, r):
    return F.when((p + r) != 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F-score, support, accuracy and averages; 0/0 is 0.

    ``counts`` is the one-row output of :func:`confusion_counts`.
    """
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    s0, s1 = tn + fp, tp + fn
    row = F.struct

    def entry(name, p, r, f, s):
        return row(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                   f.alias("f1"), s.cast("bigint").alias("support"))

    rows = F.array(
        entry("0", p0, r0, f0, s0),
        entry("1", p1, r1, f1, s1),
        entry("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), _div(tn + tp, total), total),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        entry("weighted avg", _div(p0 * s0 + p1 * s1, total), _div(r0 * s0 + r1 * s1, total),
              _div(f0 * s0 + f1 * s1, total), total),
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def evaluation_report(df: DataFrame, label: str = "label", score: str = "probability",
                      threshold: float = config.CREDIT_THRESHOLD) -> DataFrame:
    """One row: ranking metrics, confusion counts and positive-class quality."""
    rank = ranking_metrics(df, label, score)
    counts = confusion_counts(df, label, score, threshold)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    prec, rec = _div(tp, tp + fp), _div(tp, tp + fn)
    quality = counts.select(
        "tn", "fp", "fn", "tp",
        prec.alias("precision_pos"), rec.alias("recall_pos"), _f1(prec, rec).alias("f1_pos"),
        _div(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        (tp + fn).alias("positives"), (tn + fp + fn + tp).alias("rows"),
    )
    # Both sides are single-row aggregates; a join on a constant key pairs them.
    joined = rank.withColumn("_k", F.lit(1)).join(quality.withColumn("_k", F.lit(1)), "_k")
    return joined.select(
        "average_precision", "roc_auc", "tn", "fp", "fn", "tp", "precision_pos",
        "recall_pos", "f1_pos", "accuracy", "positives", "rows")
