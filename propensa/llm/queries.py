"""Corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm import decontaminate, manifest, mixing, near_duplicates, negatives, packing, passages, quality, secrets, toxicity, url_filter, vectors
from propensa.llm.common import held_out, one_label_each, stored, table

#: (verdict, host, path)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix as large as the corpus takes from each document, sources weighing 1, 2, 3 in turn."""
    return mixing.mix_to_weights(table(spark, tables, "documents"))


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of each document; a third of the ids is held out from learning."""
    docs = table(spark, tables, "documents")
    named = quality.statistics(F.col("text"))
    names = list(named)
    measured = stored(docs.select("doc_id", *[c.alias(n) for n, c in named.items()]), "quality-statistics")
    out = held_out(F.col("doc_id"), 3, 1)
    labels = one_label_each(table(spark, tables, "labels"), "quality").where(~out)
    model = quality.fit(measured.join(labels, "doc_id"), names)
    scored = quality.score_quality(measured, names, model)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict and deciding rule for the URL of each page."""
    return url_filter.judge_urls(table(spark, tables, "pages"), url_filter.rule_table(spark, URL_RULES))


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in each document: counts by kind, a digest of the plain-pattern spans, and all spans."""
    found = secrets.scan_secrets(table(spark, tables, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("secrets", lambda s: s["kind"] != "checked")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.span_list(plain), 256).alias("base_sha256"), secrets.span_list(F.col("secrets")).alias("spans"),
    )


def match_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in each document: words hit, items found and a digest of their ids."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    hits = decontaminate.match_benchmark(docs, table(spark, tables, "benchmark")).select("doc_id", "benchmark_hits.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of each document; a quarter of the ids is held out from learning."""
    docs, out = table(spark, tables, "documents").select("doc_id", "text"), held_out(F.col("doc_id"), 4, 2)
    model = toxicity.train(docs, one_label_each(table(spark, tables, "labels"), "toxic").where(~out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted")
    )


def link_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class and number of links of each document, on sets of five words."""
    return near_duplicates.link_texts(table(spark, tables, "documents"))


def link_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and component of each embedding at a cosine of 0.9 or more."""
    return vectors.link_vectors(table(spark, tables, "embeddings"))


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones: sizes and a digest."""
    return passages.remove_repeated(table(spark, tables, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def verify_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Proof of each document in a manifest by language, and the root as it would be if some documents' ``n_chars`` were off by one."""
    docs = table(spark, tables, "documents")
    digest = lambda n_chars: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    altered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(altered, digest(F.col("n_chars") + 1)).alias("current"))
    return manifest.verify(rows, "lang", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place of each piece of each document in training sequences of 2048 tokens. The vocabulary lies in the folder that ``TOKENIZER_DIR`` names."""
    pieces = packing.cut_into_pieces(table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")))


def mine_hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding. Every seventh has its label moved on by one, as noise in the labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine_negatives(table(spark, tables, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)
