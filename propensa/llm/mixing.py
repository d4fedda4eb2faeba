"""Mix sources to target weights: each source contributes an exact number of words, in hash-random order.

Only DataFrame functions run here. Documents get a hash-random key; within a
source they are ordered by it. The key's leading bits cut every source into
ranges that hold about equally many documents, so a source with a third of all
rows is ordered by many tasks. A prefix sum over the ranges' word counts gives
each range its offset, and each document then knows how many words precede it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.llm.common import stored

RANGE_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Words each source gives: its share by weight, at most ``max_epochs`` times its size.

    ``totals`` has one row per source (source, source_size). The weights are
    dealt in source order, repeating, nulls last. What a source cannot give is
    shared among the others by weight. Sources are filled in order of size per
    weight, so one pass finds all that reach their limit.
    """
    cap = F.col("source_size") * max_epochs
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = lambda c: F.coalesce(F.sum(c).over(fill), F.lit(0))
    return (
        totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int")))
        .withColumn("ratio", cap / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(all_rows) * share)
        .withColumn("full", (F.col("total") - before(cap)) >= F.col("ratio") * (F.sum("weight").over(all_rows) - before(F.col("weight"))))
        .withColumn("left", F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), cap)).over(all_rows), F.lit(0)))
        .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(all_rows))
        .select("source", "source_size", F.when(F.col("full"), cap.cast("double")).otherwise(F.least(cap.cast("double"), F.col("left") * F.col("weight") / F.col("open"))).alias("target"))
    )


def mix_to_weights(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, max_epochs: int = 3, keep: Sequence[str] = (), seed: int = 17) -> DataFrame:
    """How many words the mix takes from each row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size, source_size, target and taken, and the columns
    in ``keep``. The sum of ``taken`` over a source is its target, rounded. A
    source larger than its target is cut in hash-random order, the document at
    the cut in part; a smaller one is repeated whole before the cut.

    A null or empty text has size 0 and gives nothing. A null source is a source
    of its own, last in order. Equal rows are taken one after the other. An empty
    table gives an empty result; other columns are ignored unless kept.
    """
    def measured(columns: Sequence[str]) -> DataFrame:
        key = F.xxhash64(F.lit(seed), "doc_id")
        return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("_key"), F.shiftrightunsigned(key, 64 - RANGE_BITS).cast("int").alias("_range"), *columns)

    sizes = stored(measured([]), "mix-sizes")
    ranges = sizes.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, max_epochs)
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.withColumn("_offset", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
        .alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select(F.col("r.source").alias("_source"), F.col("_range").alias("_at"), "_offset", "source_size", "target")
    )
    rows = measured(keep) if keep else sizes
    in_range = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget, size = F.round("target").cast("long"), F.col("source_size")
    epochs = F.when(size > 0, F.floor(budget / size)).otherwise(0)
    rest = budget - epochs * size - F.col("_offset") - F.coalesce(F.sum("size").over(in_range), F.lit(0))
    return (
        rows.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_at")))
        .withColumn("taken", (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "taken", *keep)
    )
