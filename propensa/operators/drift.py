"""How far two tables differ, column by column.

Running shares of ordered values are computed in two levels, ranges of values
and then values within a range, so that no task holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propensa.session import run_dir

PLACES = 6  # values are compared after rounding to so many


def _counts(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Rows of each side (``n_before``, ``n_after``) for each value of ``key``."""
    both = before.select(*key, F.lit(1).alias("b"), F.lit(0).alias("a")).union(after.select(*key, F.lit(0), F.lit(1)))
    return both.groupBy(*key).agg(F.sum("b").alias("n_before"), F.sum("a").alias("n_after"))


def numeric_drift(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """(measure, before, after, drift) for each of ``columns``.

    ``drift`` is the largest difference between the shares of rows at or below any
    value (the two-sample Kolmogorov-Smirnov distance), null if a side is empty.
    Nulls and values that aren't finite are left out.
    """
    spark = before.sparkSession

    def long_form(df: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.round(F.col(c).cast("double"), PLACES).alias("value")) for c in columns])
        return df.select(F.explode(pairs).alias("p")).select("p.*").where("abs(value) < double('infinity')")

    path = run_dir(spark, "drift_values")
    _counts(long_form(before), long_form(after), ["measure", "value"]).repartitionByRange("measure", "value") \
        .withColumn("part", F.spark_partition_id()).write.parquet(path)
    values = spark.read.parquet(path)
    earlier = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("measure")
    parts = values.groupBy("measure", "part").agg(F.sum("n_before").alias("b"), F.sum("n_after").alias("a"))
    offsets = parts.select("measure", "part", *[
        c for n in "ba" for c in (F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_from"), F.sum(n).over(whole).alias(f"{n}_all"))])
    upto = Window.partitionBy("measure", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda n, side: (F.col(f"{n}_from") + F.sum(f"n_{side}").over(upto)) / F.nullif(F.col(f"{n}_all"), F.lit(0))
    found = (
        values.join(offsets, ["measure", "part"]).withColumn("gap", F.abs(share("b", "before") - share("a", "after")))
        .groupBy("measure").agg(F.sum("n_before").alias("before"), F.sum("n_after").alias("after"), F.max("gap").alias("drift"))
    )
    every = spark.createDataFrame([(c,) for c in columns], "measure string")
    return every.join(found, "measure", "left").fillna(0, subset=["before", "after"])


def category_drift(before: DataFrame, after: DataFrame, column: str) -> DataFrame:
    """One row as in :func:`numeric_drift`: half the summed differences between the shares of each value."""
    counts = _counts(before, after, [column])
    total = counts.agg(F.coalesce(F.sum("n_before"), F.lit(0)).alias("before"), F.coalesce(F.sum("n_after"), F.lit(0)).alias("after"))
    gap = F.abs(F.col("n_before") / F.nullif(F.col("before"), F.lit(0)) - F.col("n_after") / F.nullif(F.col("after"), F.lit(0)))
    drift = counts.join(F.broadcast(total)).agg(F.first("before").alias("b"), F.first("after").alias("a"), (F.sum(gap) / 2).alias("drift"))
    return drift.select(F.lit(column).alias("measure"), F.coalesce("b", F.lit(0)).alias("before"), F.coalesce("a", F.lit(0)).alias("after"), "drift")
