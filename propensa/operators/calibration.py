"""Calibrate probabilities: the share of positives as a function that never falls as the probability rises.

The function with the least squared error pools neighbouring probabilities wherever
their shares fall. What is pooled within a range of probabilities stays pooled in the
whole, so ranges are reduced side by side, and only their few levels meet at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = "p_from double, p_to double, people long, positives long"


def pooled(blocks: Iterable[tuple[float, float, int, int]]) -> list[tuple[float, float, int, int]]:
    """(from, to, people, positives) in ascending order, merged until the share of positives strictly rises."""
    out: list[tuple[float, float, int, int]] = []
    for block in blocks:
        while out and out[-1][3] * block[2] >= block[3] * out[-1][2]:
            first = out.pop()
            block = (first[0], block[1], first[2] + block[2], first[3] + block[3])
        out.append(block)
    return out


def calibration_levels(predictions: DataFrame, places: int = 9) -> DataFrame:
    """(level, p_from, p_to, people, positives, calibrated) from ``predictions`` (label, probability).

    Probabilities count as rounded to ``places``. Rows without a label or probability
    are left out.
    """
    p = F.round("probability", places)
    counts = (
        predictions.where(F.col("label").isNotNull() & F.col("probability").isNotNull()).groupBy(p.alias("p_from"))
        .agg(F.first(p).alias("p_to"), F.count(F.lit(1)).alias("people"), F.sum("label").cast("long").alias("positives"))
    )

    def reduce_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels: list[tuple[float, float, int, int]] = []
        for rows in batches:
            levels = pooled([*levels, *rows.sort_values("p_from").itertuples(index=False, name=None)])
        yield pd.DataFrame(levels, columns=["p_from", "p_to", "people", "positives"])

    ranges = counts.repartitionByRange("p_from").sortWithinPartitions("p_from").mapInPandas(reduce_range, LEVELS)
    whole = ranges.repartition(1).sortWithinPartitions("p_from").mapInPandas(reduce_range, LEVELS)
    numbered = whole.withColumn("level", (F.monotonically_increasing_id() + 1).cast("int"))
    return numbered.select("level", "p_from", "p_to", "people", "positives", (F.col("positives") / F.col("people")).alias("calibrated"))
