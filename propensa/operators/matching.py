"""One-to-one matching of two kinds of people on shared traits and a measure that may differ a little."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_days(left: list[tuple[int, int]], right: list[tuple[int, int]], reach: int) -> list[tuple[int, int, int, int, int]]:
    """Blocks of pairs (left day, first member, right day, first member, size) from (day, members) in ascending order.

    Taking the earliest that still fit gives as many pairs as there can be.
    """
    i = j = used_i = used_j = 0
    out = []
    while i < len(left) and j < len(right):
        (a, n), (b, m) = left[i], right[j]
        if abs(a - b) <= reach:
            size = min(n - used_i, m - used_j)
            out.append((a, used_i, b, used_j, size))
            used_i, used_j = used_i + size, used_j + size
        if a < b - reach or (abs(a - b) <= reach and used_i == n):
            i, used_i = i + 1, 0
        if b < a - reach or (abs(a - b) <= reach and used_j == m):
            j, used_j = j + 1, 0
    return out


def matched_pairs(people: DataFrame, side: str, traits: Sequence[str], measure: str, reach: int, key: str) -> DataFrame:
    """(pair, ``traits``, left, right): keys of people with ``side`` 1 and 0, each in one pair at most, and as many pairs as possible.

    Partners have equal ``traits``, null being equal to null, and their ``measure``, a
    whole number, differs by ``reach`` at most. Only counts per value of ``measure`` are
    brought together, so a group of any size is matched without meeting in one task. People
    without a ``measure`` stay unpaired.
    """
    group = F.struct(*traits)
    rows = people.where(F.col(measure).isNotNull()).select(F.to_json(group, {"ignoreNullFields": "false"}).alias("group"), *traits, F.col(measure).cast("long").alias("day"), F.col(side).alias("side"), F.col(key).alias("key"))
    numbered = rows.withColumn("n", F.row_number().over(Window.partitionBy("group", "side", "day").orderBy("key")) - 1)
    counts = rows.groupBy("group", "day").agg(F.count_if(F.col("side") == 1).alias("ones"), F.count_if(F.col("side") == 0).alias("zeros"))

    def plan(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        blocks = match_days(*([(d, n) for d, n in zip(days["day"], days[c]) if n] for c in ("ones", "zeros")), reach)
        out = pd.DataFrame(blocks, columns=["day_1", "from_1", "day_0", "from_0", "size"]).astype("int64")
        return out.assign(group=days["group"].iloc[0], first=out["size"].cumsum() - out["size"])

    blocks = counts.groupBy("group").applyInPandas(plan, "group string, day_1 long, from_1 long, day_0 long, from_0 long, size long, first long")

    def members(which: int, name: str) -> DataFrame:
        place = F.col("n") - F.col(f"from_{which}")
        mine = blocks.withColumnRenamed(f"day_{which}", "day").join(numbered.where(F.col("side") == which), ["group", "day"])
        return mine.where((place >= 0) & (place < F.col("size"))).select("group", (F.col("first") + place).alias("pair"), F.col("key").alias(name), *(traits if which else ()))

    return members(1, "left").join(members(0, "right"), ["group", "pair"]).select("pair", *traits, "left", "right")
