"""Keep customer profiles current as purchases arrive.

Each micro-batch stores its purchases, finds the people they belong to, and
rebuilds the profiles of those people alone from all their purchases so far.
What doesn't depend on purchases (measures per order, zip locations, accounts)
is reduced once, when the stream first starts. Of the measures per order, a batch
joins only those of the orders that it rebuilds from.

A batch has a folder of its own, in which each attempt is a new version, so a
batch replayed after a failure supersedes its earlier attempt. Readers take a
person's row from the newest batch that has one. Every ``FULL_EVERY``-th batch
holds all rows, so that nobody has to read further back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from propensa.operators import cleaning, orders
from propensa.operators.profiles import order_measures, profiles_from_facts
from propensa.schemas import PROFILE_COLUMNS, PROFILE_SCHEMA, RAW_TABLE_NAMES
from propensa.sources.raw import parquet_stream, read_raw_tables, with_declared_types
from propensa.sources.versions import latest_version, list_versions, new_version, subfolders

PERSON = "customer_unique_id"
FULL_EVERY = 50
FULL = "-full"


def batch_folder(batch_id: int) -> str:
    return f"{batch_id:012d}" + (FULL if (batch_id + 1) % FULL_EVERY == 0 else "")


def batch_parts(spark: SparkSession, root: str, before: str | None = None) -> list[str]:
    """The newest complete attempt of each batch before the named one, back to the last full batch."""
    parts = []
    for name in reversed(subfolders(spark, root)):
        versions = list_versions(spark, os.path.join(root, name)) if before is None or name < before else []
        parts += versions[-1:]
        if versions and name.endswith(FULL):
            break
    return parts


def read_profiles(spark: SparkSession, out_dir: str, before: str | None = None) -> DataFrame:
    """The stored profiles, as of the last complete batch."""
    parts = batch_parts(spark, os.path.join(out_dir, "profiles"), before)
    if not parts:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    newest = spark.read.parquet(*parts).groupBy(PERSON).agg(F.max_by(F.struct(*PROFILE_COLUMNS), "batch").alias("p"))
    return newest.select("p.*")


def _reduced_once(df: DataFrame, root: str) -> DataFrame:
    spark = df.sparkSession
    if not list_versions(spark, root):
        df.write.parquet(new_version(root))
    return spark.read.parquet(latest_version(spark, root))


def measures_of(orders_: DataFrame, measures: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``measures`` cut down to ``orders_`` where they are per order.

    Few orders are sent to the measures, so these aren't shuffled.
    """
    ids = orders_.select("order_id").distinct()
    return {name: m.join(ids, "order_id", "left_semi") if "order_id" in m.columns else m for name, m in measures.items()}


def start_profile_refresh(spark: SparkSession, tables_dir: str, purchases: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the ``purchases`` files; it ends when all present ones are taken in.

    The other tables in ``tables_dir`` must be complete. Starting again with the
    same ``out_dir`` goes on where the last run stopped.
    """
    raw = read_raw_tables(spark, tables_dir, [t for t in RAW_TABLE_NAMES if t not in ("purchases", "merchants")])
    measures = {name: _reduced_once(df, os.path.join(out_dir, "measures", name)) for name, df in order_measures(raw).items()}
    accounts = raw["shoppers"].select("customer_id", PERSON, "customer_zip_code_prefix")
    received, stored = os.path.join(out_dir, "purchases"), os.path.join(out_dir, "profiles")

    def update(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(batch_id)
        earlier = batch_parts(spark, received, before=folder)
        arrived = with_declared_types(batch, "purchases").persist()
        so_far = arrived.union(spark.read.schema(arrived.schema).parquet(*earlier)) if earlier else arrived
        (so_far if folder.endswith(FULL) else arrived).write.parquet(new_version(os.path.join(received, folder)))

        people = accounts.join(arrived, "customer_id", "left_semi").select(PERSON).dropna().distinct().persist()
        theirs = accounts.join(people, PERSON, "left_semi")
        bought = cleaning.clean_orders(so_far.join(theirs, "customer_id", "left_semi")).persist()
        bought.count()  # its size decides how the measures are joined
        changed = profiles_from_facts(orders.order_facts(orders.orders_with_customer(bought, theirs), **measures_of(bought, measures)))
        if folder.endswith(FULL):
            changed = changed.union(read_profiles(spark, out_dir, before=folder).join(people, PERSON, "left_anti"))
        changed.withColumn("batch", F.lit(batch_id)).write.parquet(new_version(os.path.join(stored, folder)))
        for kept in (people, arrived, bought):
            kept.unpersist()

    stream = parquet_stream(spark, purchases, spark.read.parquet(purchases).schema, max_files_per_trigger)
    return (stream.writeStream.foreachBatch(update).trigger(availableNow=True)
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")).start())
