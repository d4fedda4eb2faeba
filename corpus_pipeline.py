"""From raw documents to a training mix, in five stages that each work on what the last one kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm import decontaminate, mixing, near_duplicates, secrets, toxicity
from propensa.llm.common import one_label_each, stored, table

TOXIC_FROM = 0.3


def _aside(docs: DataFrame, name: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with ``name`` free for a stage's findings, and the columns that bring back what they held."""
    spare = name
    while spare.lower() in [c.lower() for c in docs.columns]:
        spare += "_"
    own = [c for c in docs.columns if c.lower() == name.lower()]
    return docs.withColumnsRenamed({c: spare for c in own}), [F.col(spare).alias(c) if c in own else F.col(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels, doesn't reject.

    A null text is judged like an empty one; repeated rows are judged alike.
    """
    model = toxicity.train(docs, one_label_each(table(spark, sf_dir, "labels"), "toxic"))
    free, columns = _aside(docs, "toxicity")
    return toxicity.score_toxicity(free, model).where(F.col("toxicity") < TOXIC_FROM).select(*columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Of rows with the same id and text one stays. Texts too short to compare stay.
    """
    dropped = near_duplicates.link_texts(docs).where(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti")
    return kept.withColumn("_same", F.xxhash64("text")).dropDuplicates(["doc_id", "_same"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark; those without text stay."""
    free, columns = _aside(docs, "benchmark_hits")
    hits = decontaminate.match_benchmark(free, table(spark, sf_dir, "benchmark"))
    return hits.where(F.size("benchmark_hits.spans") == 0).select(*columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential; ``n_chars``, if there, follows the new text."""
    free, columns = _aside(docs, "secrets")
    found = secrets.scan_secrets(free).withColumn("text", secrets.redact_secrets(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return found.select(*columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the final mix, with how many of their words it takes, repeats counted."""
    return mixing.mix_to_weights(docs, keep=["text", "lang"]).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
