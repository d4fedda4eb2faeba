"""Profile jobs: build and store the profiles, summarise them, export and read them.

``build_customer_profiles`` is the ingest job proper: it builds the profile
plan, replaces the profile table (falling back to CSV), checks the table's
contract and publishes the data-quality counts and label distribution beside
it. All other jobs read the newest stored profiles of their folder of raw tables,
and build them only when none are stored yet.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa import config
from propensa.operators import quality
from propensa.operators.profiles import build_profiles, build_profiles_as_of
from propensa.operators.ranking import exact_median
from propensa.plans import ingest
from propensa.session import run_dir, source_dir, store_dir
from propensa.sources import profile_store
from propensa.schemas import RAW_TABLE_NAMES
from propensa.sources.raw import read_raw_tables
from propensa.sources.versions import list_versions, new_version
from propensa.streaming.profiles import read_profiles, start_profile_refresh

log = logging.getLogger(__name__)

# Spark's approximate percentile with this accuracy has a rank error of 1/1000.
APPROX_MEDIAN_ACCURACY = 1000


def profiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled profiles of the raw tables in ``tables_dir`` (lazy)."""
    return build_profiles(read_raw_tables(spark, tables_dir))


def publish_profiles(spark: SparkSession, tables_dir: str, profiles: DataFrame) -> DataFrame:
    """Store ``profiles`` as the current ones of ``tables_dir``; if the table can't be written, as CSV.

    They become current only once they keep the table's contract. A record then
    names the sink and the folder, and readers follow the newest record.
    """
    sink, path = profile_store.write_profile_store(
        profiles, source_dir(spark, tables_dir, "profiles"), csv_fallback=source_dir(spark, tables_dir, "profiles_csv"))
    stored = profile_store.read_profile_store(spark, path, sink)
    quality.assert_profile_contract(stored)
    spark.createDataFrame([(sink, path)], "sink string, path string").coalesce(1).write.parquet(
        new_version(source_dir(spark, tables_dir, "profile_sink")))
    log.info("profiles written to the %s sink at %s", sink, path)
    return stored


def current_build(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """(sink, folder) of the newest stored profiles; builds them when there are none."""
    records = source_dir(spark, tables_dir, "profile_sink")
    if not list_versions(spark, records):
        publish_profiles(spark, tables_dir, profiles_from_tables(spark, tables_dir))
    newest = spark.read.parquet(list_versions(spark, records)[-1]).first()
    return newest["sink"], newest["path"]


def stored_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored profiles, from the table or its CSV fallback."""
    sink, path = current_build(spark, tables_dir)
    return profile_store.read_profile_store(spark, path, sink)


def build_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the profiles, publish a new version of the profile table and its checks."""
    stored = publish_profiles(spark, tables_dir, profiles_from_tables(spark, tables_dir))
    ingest.data_quality_counts(spark, tables_dir).write.parquet(new_version(source_dir(spark, tables_dir, "data_quality_counts")))
    quality.label_distribution(stored).write.parquet(new_version(source_dir(spark, tables_dir, "label_distribution")))
    return stored


def build_profiles_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the profiles from CSV exports alone and publish them as the profile table.

    Every value is kept as written: only an unquoted empty field is null.
    """
    used = [t for t in RAW_TABLE_NAMES if t != "merchants"]
    profiles = build_profiles(read_raw_tables(spark, tables_dir, used, "csv", null_tokens=()))
    return publish_profiles(spark, tables_dir, profiles)


def point_in_time_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles as they stood half a year before the cutoff, labelled with credit use since."""
    return build_profiles_as_of(read_raw_tables(spark, tables_dir), _dt.datetime(2018, 4, 1), config.CUTOFF)


def refresh_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in purchases as a stream, updating the stored profiles of the people concerned batch by batch."""
    out_dir = run_dir(spark, "profile_refresh")
    start_profile_refresh(spark, tables_dir, os.path.join(tables_dir, "purchases.parquet"), out_dir).awaitTermination()
    return read_profiles(spark, out_dir)


BUILD_CUSTOMER_PROFILES_SQL = ingest.ZERO_FILL_NUMERIC_SQL


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles per label value and their share."""
    return quality.label_distribution(stored_profiles(spark, tables_dir))


LABEL_DISTRIBUTION_SQL = ingest.ORDER_FACTS_SQL_CTE + """,
lv AS (SELECT * FROM (VALUES (0), (1)) t(propenso_credito))
SELECT lv.propenso_credito, count(p.customer_unique_id) AS customers,
  CASE WHEN (SELECT count(*) FROM profiles) > 0
       THEN 100.0 * count(p.customer_unique_id) / (SELECT count(*) FROM profiles) ELSE 0.0 END AS percentage
FROM lv LEFT JOIN profiles p ON p.propenso_credito = lv.propenso_credito
GROUP BY lv.propenso_credito"""


def imbalance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives, negatives, their ratio and the positive-class weight."""
    return quality.imbalance_ratio(stored_profiles(spark, tables_dir))


IMBALANCE_RATIO_SQL = ingest.ORDER_FACTS_SQL_CTE + """,
c AS (SELECT count(*) FILTER (WHERE propenso_credito = 1) AS positives,
             count(*) FILTER (WHERE propenso_credito = 0) AS negatives FROM profiles)
SELECT positives, negatives, negatives / greatest(positives, 1) AS ratio,
  CAST(greatest(floor(negatives / greatest(positives, 1)), 1) AS BIGINT) AS pos_weight FROM c"""


def ticket_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of the mean ticket over all profiles."""
    med = exact_median(stored_profiles(spark, tables_dir), "ticket_promedio_historico")
    return spark.createDataFrame([(med,)], "median double")


TICKET_MEDIAN_SQL = ingest.ORDER_FACTS_SQL_CTE + " SELECT median(ticket_promedio_historico) AS median FROM profiles"


def approx_ticket_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of the mean ticket, from a mergeable quantile sketch."""
    return stored_profiles(spark, tables_dir).agg(
        F.percentile_approx("ticket_promedio_historico", 0.5, APPROX_MEDIAN_ACCURACY).alias("approx_median"))


def profile_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract check of the stored profile table; a table that breaks it fails the job, naming the violations."""
    profiles = stored_profiles(spark, tables_dir)
    quality.assert_profile_contract(profiles)
    return quality.profile_contract(profiles)


PROFILE_CONTRACT_CHECK_SQL = ingest.ORDER_FACTS_SQL_CTE + """
SELECT count(*) AS rows, CAST([] AS VARCHAR[]) AS missing_columns,
  count(*) FILTER (WHERE customer_unique_id IS NULL) AS null_ids,
  count(*) FILTER (WHERE propenso_credito IS NULL OR propenso_credito NOT IN (0, 1)) AS bad_labels,
  (count(*) FILTER (WHERE customer_unique_id IS NULL) = 0
   AND count(*) FILTER (WHERE propenso_credito IS NULL OR propenso_credito NOT IN (0, 1)) = 0) AS passed
FROM profiles"""


def export_profile_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each profile as a JSON document (JSON lines) and return what was written."""
    path = profile_store.write_profile_documents(stored_profiles(spark, tables_dir),
                                                 store_dir(spark, "profile_documents"))
    return profile_store.read_profile_documents(spark, path)


def export_profile_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the profiles as CSV with a header and read them back with the profile schema."""
    path = profile_store.publish_profile_csv(stored_profiles(spark, tables_dir),
                                             store_dir(spark, "profiles_csv_export"))
    return profile_store.read_profile_store(spark, path, fmt="csv")


EXPORT_PROFILE_CSV_SQL = ingest.ZERO_FILL_NUMERIC_SQL


def read_profile_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest profiles that were stored, whichever sink they went to."""
    return stored_profiles(spark, tables_dir)


READ_PROFILE_STORE_SQL = ingest.ZERO_FILL_NUMERIC_SQL
