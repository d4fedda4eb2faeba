"""Links between similar rows: tasks of bounded size that compare the members of groups, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.llm.common import stored

TASK = ["_pack", "_group", "_low", "_high"]


def comparison_tasks(members: DataFrame, group: str, member: str, size: str, limit: int) -> DataFrame:
    """``members`` with the tasks that compare each member with all others of its group.

    Sizes within a task add up to about ``limit``, twice that at most on average.
    Small groups share a task. A group beyond the limit is cut into chunks by
    hash, and each pair of chunks is a task, so that no task holds a whole large
    group and yet every pair of its members meets in exactly one.
    Adds the columns of ``TASK`` and ``_chunk``, the member's own chunk.
    """
    totals = members.groupBy(group).agg(F.sum(size).alias("_total"))
    packs = int((totals.agg(F.sum("_total")).first()[0] or 0) // limit + 1)
    plan = totals.select(F.col(group).alias("_of"), F.ceil(F.col("_total") / limit).cast("int").alias("_chunks"))
    split, chunk = F.col("_chunks") > 1, F.col("_chunk")
    other = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    return (
        members.join(plan, F.col(group) == F.col("_of"))
        .withColumn("_chunk", F.pmod(F.xxhash64(member), F.col("_chunks")).cast("int")).withColumn("_other", other)
        .withColumn("_pack", F.when(split, -1).otherwise(F.pmod(F.xxhash64(group), F.lit(packs))).cast("int"))
        .withColumn("_group", F.when(split, F.col(group)).otherwise(-1).cast("long"))
        .withColumn("_low", F.least(chunk, "_other")).withColumn("_high", F.greatest(chunk, "_other"))
        .drop("_of", "_chunks", "_other")
    )


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked members the smallest label that either can reach, in place. Labels are member numbers."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def components(links: DataFrame, name: str) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); a component is named by its smallest node.

    Each round first links every node's larger neighbours to the smallest one
    around it, then its smaller neighbours likewise; the links turn into stars.
    Rounds are about the logarithm of the longest path. Only a count and a
    checksum reach the driver.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    before = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = seen
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        small = large.join(lower, F.col("a") == F.col("n"))
        links = stored(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lower).distinct(), name)
