"""Allow or block URLs by host and path rules.

Each URL is expanded into its host suffixes and the folders of its path. Those
expressions meet the rules in an equi-join on a short prefix of their SHA-256;
the full digest and the rest of the rule's path are then confirmed, and the
longest rule wins. No rule is compared with every URL.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SHORT = 8  # hex digits of a digest that the join compares


def host_of(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, URL, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _folder(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules as rows, from (verdict, host, path) triples."""
    return spark.createDataFrame([tuple(r) for r in rules], "verdict string, rule_host string, rule_path string")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for each row of ``pages`` (page_id, url).

    A rule (verdict, rule_host, rule_path) fits its host and all subdomains where
    the URL's path starts with the rule's. The longest rule wins; of equally long
    ones the longer host, then ``block``. Without a rule ``rule`` is null and the
    verdict is ``otherwise``.

    A null URL, or one without ``://``, has an empty host and path and fits no
    rule. Repeated rows are judged alike; empty tables give an empty result or
    only ``otherwise``. Other columns are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    digest = lambda host, folder: F.sha2(F.concat_ws("\n", host, folder), 256)
    known = rules.where("rule_host is not null and rule_path is not null").select(
        "verdict", "rule_host", "rule_path", digest(F.col("rule_host"), _folder(F.col("rule_path"))).alias("rule_digest")
    )
    # Deeper expressions than the deepest rule can match nothing.
    depth = known.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")))).first()
    labels, folders = F.split("host", r"\."), F.split("path", "/", (depth[1] or 1) + 1)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth[0] or 1))), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.sequence(F.lit(1), F.size(folders)), lambda n: F.when(n == 1, "").otherwise(F.concat(F.array_join(F.slice(folders, 1, n - 1), "/"), F.lit("/"))))
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("verdict"))
    best = (
        urls.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
        .withColumn("digest", digest(F.col("suffix"), F.col("prefix")))
        .join(known, F.substring("digest", 1, SHORT) == F.substring("rule_digest", 1, SHORT))
        .where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("best"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
