"""The profile store: write, export and read back customer profiles.

The main sink is a versioned table (Parquet by default): each build publishes
a new version and readers take the newest, so a build replaces the table
without deleting anything. When that write fails, the profiles go to a CSV
folder with a header instead, and the caller is told which sink was used.
Documents (one JSON object per profile, timestamps as text) serve document
stores and data exchange.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.schemas import PROFILE_COLUMNS, PROFILE_SCHEMA
from propensa.sources.versions import latest_version, new_version

log = logging.getLogger(__name__)

TEXT_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Null is written as \N, the common database convention, so that null and
# empty text stay distinct on the way back.
CSV_NULL = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "timestampNTZFormat": CSV_TIMESTAMP,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _text_columns() -> list[str]:
    return [f.name for f in PROFILE_SCHEMA.fields if f.dataType.simpleString() == "string"]


def write_profile_csv(profiles: DataFrame, path: str) -> None:
    """CSV with a header into the new folder ``path``; null is \\N, empty text is empty.

    Text that starts with a backslash gets another one, so that it never looks like null.
    """
    marked = {c: F.regexp_replace(c, r"^\\", r"\\\\") for c in _text_columns()}
    profiles.select(PROFILE_COLUMNS).withColumns(marked).write.options(**CSV_OPTIONS).csv(path)


def publish_profile_csv(profiles: DataFrame, root: str) -> str:
    """Write a new CSV version under ``root``; returns its folder."""
    path = new_version(root)
    write_profile_csv(profiles, path)
    return path


def write_profile_store(profiles: DataFrame, root: str, csv_fallback: str | None = None,
                        fmt: str = "parquet") -> tuple[str, str]:
    """Publish a new version of the profile table; on failure fall back to CSV.

    Returns (sink used, folder written).
    """
    path = new_version(root)
    try:
        profiles.select(PROFILE_COLUMNS).write.format(fmt).save(path)
        return fmt, path
    except Exception as exc:  # the fallback exists for any failure of the main sink
        if csv_fallback is None:
            raise
        log.warning("profile table write failed (%s); writing CSV fallback", exc)
        return "csv", publish_profile_csv(profiles, csv_fallback)


def read_latest_profiles(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest stored version of the profile table under ``root``."""
    return read_profile_store(spark, latest_version(spark, root), fmt)


def read_profile_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored profiles with the fixed profile schema, selected by name.

    Extra stored columns (a record id, say) are dropped; a CSV copy without
    the two timestamp columns reads with both null.
    """
    if fmt == "csv":
        df = spark.read.options(**CSV_OPTIONS).csv(path)
        df = df.withColumns({c: F.regexp_replace(c, r"^\\\\", r"\\") for c in _text_columns() if c in df.columns})
    else:
        df = spark.read.format(fmt).load(path)
    cols = []
    for f in PROFILE_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)


def profile_documents(profiles: DataFrame) -> DataFrame:
    """(customer_unique_id, document): each profile as one JSON object, timestamps as text."""
    fields = []
    for f in PROFILE_SCHEMA.fields:
        c = F.col(f.name)
        if f.name in ("primera_compra", "ultima_compra"):
            c = F.date_format(c, TEXT_TIMESTAMP)
        fields.append(c.alias(f.name))
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return profiles.select("customer_unique_id", doc.alias("document"))


def write_profile_documents(profiles: DataFrame, root: str) -> str:
    """Publish a new version of JSON lines (one document per line); returns its folder."""
    path = new_version(root)
    profile_documents(profiles).select("document").write.text(path)
    return path


def read_profile_documents(spark: SparkSession, path: str) -> DataFrame:
    docs = spark.read.text(path).withColumnRenamed("value", "document")
    return docs.select(F.get_json_object("document", "$.customer_unique_id").alias("customer_unique_id"),
                       "document")


def documents_to_profiles(docs: DataFrame) -> DataFrame:
    """Parse documents back into profile rows."""
    parsed = docs.select(F.from_json("document", PROFILE_SCHEMA).alias("p"))
    return parsed.select("p.*")
