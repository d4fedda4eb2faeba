"""Time to the next purchase, with people who haven't returned yet counted for as long as they were seen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repurchase_times(purchases: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """(customer_unique_id, uso_credito, days, returned) from ``purchases`` (customer_unique_id, purchase_ts, uso_credito).

    ``days`` runs from the first purchase to the second, or to ``cutoff`` without one.
    Orders at the same instant are one purchase. Rows without a person or time, or from
    the cutoff on, are left out.
    """
    person = "customer_unique_id"
    times = (
        purchases.where(F.col(person).isNotNull() & (F.col("purchase_ts") < F.lit(cutoff)))
        .groupBy(person, "purchase_ts").agg(F.max(F.coalesce("uso_credito", F.lit(0))).alias("uso_credito"))
    )
    # Only two rows of a person are ever shuffled from one task.
    first_two = times.withColumn("n", F.row_number().over(Window.partitionBy(person).orderBy("purchase_ts"))).where("n <= 2")
    people = first_two.groupBy(person).agg(
        F.max(F.when(F.col("n") == 1, F.col("uso_credito"))).alias("uso_credito"), F.min("purchase_ts").alias("first"), F.max(F.when(F.col("n") == 2, F.col("purchase_ts"))).alias("second")
    )
    until = F.coalesce("second", F.lit(cutoff))
    return people.select(person, "uso_credito", F.timestamp_diff("DAY", F.col("first"), until).cast("int").alias("days"), F.col("second").isNotNull().alias("returned"))


def survival_curve(times: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate for each ``group`` from (days, returned): a row for each day on which someone returned."""
    counts = times.groupBy(group, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("repurchases"))
    by_day = Window.partitionBy(group).orderBy("days")  # as many rows as there are days
    still = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return counts.withColumn("at_risk", still).where("repurchases > 0").select(
        group, "days", "at_risk", "repurchases", F.product(1 - F.col("repurchases") / F.col("at_risk")).over(by_day).alias("survival")
    )
