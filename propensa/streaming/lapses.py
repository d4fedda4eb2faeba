"""Report people who haven't bought for a given time, as purchases arrive.

Time is that of the purchases: it is as late as the latest one received. A person's
purchases are kept as the first and last one in each stretch of the given length. No
one lapses within a stretch, so these few values tell all lapses, and repeated or late
purchases only widen them.

A batch works on the people who bought in it and on those whose time ran out since
the batch before. Their rows, with all their lapses, replace earlier ones, which
withdraws a lapse that a late purchase disproves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from propensa.functions.dates import day_diff
from propensa.operators.cleaning import parse_order_dates
from propensa.operators.orders import orders_with_customer
from propensa.sources.raw import parquet_stream, read_raw_table, with_declared_types
from propensa.sources.versions import new_version
from propensa.streaming.profiles import FULL, batch_folder, batch_parts

PERSON = "customer_unique_id"
LAPSE_DAYS = 180
_LAPSE = "struct<last_purchase:timestamp_ntz,lapsed_at:timestamp_ntz,returned_at:timestamp_ntz>"
PEOPLE = (f"{PERSON} string, stretches array<struct<stretch:bigint,first:timestamp_ntz,last:timestamp_ntz>>, "
          f"due timestamp_ntz, lapses array<{_LAPSE}>, batch bigint")


def _after(moment: Column, days: int) -> Column:
    return moment + F.make_dt_interval(F.lit(days))


def in_stretches(purchases: DataFrame, days: int = LAPSE_DAYS) -> DataFrame:
    """First and last purchase of each person in each stretch of ``days``; rows without a person or time are left out."""
    number = F.floor(day_diff(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("purchase_ts")) / days).alias("stretch")
    known = purchases.where(F.col(PERSON).isNotNull() & F.col("purchase_ts").isNotNull())
    return known.groupBy(PERSON, number).agg(F.min("purchase_ts").alias("first"), F.max("purchase_ts").alias("last"))


def with_lapses(stretches: DataFrame, now: Column, days: int = LAPSE_DAYS) -> DataFrame:
    """(person, stretches, due, lapses) from rows of :func:`in_stretches`, which may overlap.

    ``due`` is when the person lapses unless they buy again; ``lapses`` holds those up to ``now``.
    """
    merged = stretches.groupBy(PERSON, "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    people = merged.groupBy(PERSON).agg(F.sort_array(F.collect_list(F.struct("stretch", "first", "last"))).alias("stretches"))
    breaks = F.transform("stretches", lambda s, i: F.struct(
        s["last"].alias("last_purchase"), _after(s["last"], days).alias("lapsed_at"), F.get("stretches", i + 1)["first"].alias("returned_at")))
    lapsed = lambda b: (b["lapsed_at"] <= now) & (b["returned_at"].isNull() | (b["returned_at"] > b["lapsed_at"]))
    return people.select(PERSON, "stretches", _after(F.element_at("stretches", -1)["last"], days).alias("due"), F.filter(breaks, lapsed).alias("lapses"))


def _newest(rows: DataFrame) -> DataFrame:
    """The row of each person from the latest batch that has one."""
    return rows.groupBy(PERSON).agg(F.max_by(F.struct(*rows.columns), "batch").alias("p")).select("p.*")


def read_lapses(spark: SparkSession, out_dir: str) -> DataFrame:
    """All lapses that hold as of the last complete batch."""
    parts = batch_parts(spark, os.path.join(out_dir, "people"))
    rows = spark.read.schema(PEOPLE).parquet(*parts) if parts else spark.createDataFrame([], PEOPLE)
    return _newest(rows).select(PERSON, F.explode("lapses").alias("lapse")).select(PERSON, "lapse.*")


def start_lapse_report(spark: SparkSession, tables_dir: str, purchases: str, out_dir: str, days: int = LAPSE_DAYS,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the ``purchases`` files; it ends when all present ones are taken in.

    ``shoppers`` in ``tables_dir`` must be complete. Starting again with the same
    ``out_dir`` goes on where the last run stopped.
    """
    accounts, stored, clock = read_raw_table(spark, tables_dir, "shoppers"), os.path.join(out_dir, "people"), os.path.join(out_dir, "clock")

    def update(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(batch_id)
        dated = parse_order_dates(with_declared_types(batch, "purchases")).select("customer_id", "purchase_ts").distinct().persist()
        times = batch_parts(spark, clock, before=folder)[:1]  # the newest
        before = spark.read.parquet(*times).first()["now"] if times else None
        latest = dated.agg(F.max("purchase_ts")).first()[0]
        now = max((t for t in (before, latest) if t), default=None)
        moment = lambda t: F.lit(t).cast("timestamp_ntz")

        arrived = in_stretches(orders_with_customer(dated, accounts), days).persist()
        parts = batch_parts(spark, stored, before=folder)
        earlier = spark.read.schema(PEOPLE).parquet(*parts) if parts else spark.createDataFrame([], PEOPLE)
        ran_out = earlier.where((F.col("due") > moment(before)) & (F.col("due") <= moment(now)))
        concerned = arrived.select(PERSON).union(ran_out.select(PERSON)).distinct().persist()
        concerned.count()  # its size decides how earlier rows are found
        theirs = _newest(earlier.join(concerned, PERSON, "left_semi")).select(PERSON, F.inline("stretches"))
        changed = with_lapses(arrived.unionByName(theirs), moment(now), days).withColumn("batch", F.lit(batch_id).cast("bigint"))
        if folder.endswith(FULL):
            changed = changed.unionByName(_newest(earlier.join(concerned, PERSON, "left_anti")))
        changed.write.parquet(new_version(os.path.join(stored, folder)))
        spark.createDataFrame([(now,)], "now timestamp_ntz").coalesce(1).write.parquet(new_version(os.path.join(clock, folder)))
        for kept in (dated, arrived, concerned):
            kept.unpersist()

    stream = parquet_stream(spark, purchases, spark.read.parquet(purchases).schema, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(update).trigger(availableNow=True)
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).start())
