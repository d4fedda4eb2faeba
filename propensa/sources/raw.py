"""Readers for the nine raw marketplace exports.

Each table is read by column name and cast to its declared type. A value that
cannot take its type becomes null instead of failing the read; a declared
column that is missing is an error naming the table and the column. Extra
columns are ignored, so the scan reads only the declared ones (and Catalyst
prunes further to what a job actually uses).
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from propensa.schemas import RAW_TABLE_NAMES, RAW_TABLES

# Text that hand-edited CSV exports use for a missing value.
CSV_NULL_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None"]


class MissingColumnError(ValueError):
    """A declared column is absent from a raw table."""


def with_declared_types(df: DataFrame, table: str) -> DataFrame:
    """The declared columns of a raw table; a value that can't take its type becomes null."""
    present = set(df.columns)
    for col, _ in RAW_TABLES[table]:
        if col not in present:
            raise MissingColumnError(f"table {table!r} has no column {col!r}")
    return df.select([F.col(c).try_cast(t).alias(c) for c, t in RAW_TABLES[table]])


def stored_format(spark: SparkSession, tables_dir: str, table: str) -> str:
    """``csv`` if the folder holds the table as CSV only, else ``parquet``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(tables_dir).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = {fmt: fs.exists(path(os.path.join(tables_dir, f"{table}.{fmt}"))) for fmt in ("parquet", "csv")}
    return "csv" if held["csv"] and not held["parquet"] else "parquet"


def read_raw_table(spark: SparkSession, tables_dir: str, table: str, fmt: str | None = None,
                   multiline: bool = True, null_tokens: Sequence[str] = CSV_NULL_TOKENS) -> DataFrame:
    """Read one raw table from ``tables_dir`` with its declared schema.

    ``fmt`` is ``parquet`` (one ``<table>.parquet`` file or folder) or ``csv``
    (``<table>.csv``, a file or a folder of files, each with a header; quoted
    fields may hold line breaks unless ``multiline`` is off, which lets Spark
    split large files). By default it is what the folder holds.

    In CSV an empty field is null, and so is text among ``null_tokens``. Without
    such tokens a quoted empty field stays empty text.
    """
    fmt = fmt or stored_format(spark, tables_dir, table)
    if fmt == "parquet":
        df = spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))
    elif fmt == "csv":
        df = (
            spark.read.option("header", True).option("multiLine", multiline)
            .option("escape", '"').option("quote", '"').option("enforceSchema", False)
            .csv(os.path.join(tables_dir, f"{table}.csv"))
        )
        if null_tokens:
            df = df.select([
                F.when(F.col(f"`{c}`").isin(list(null_tokens)), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
                for c in df.columns
            ])
    else:
        raise ValueError(f"unsupported raw format {fmt!r}")
    return with_declared_types(df, table)


def read_raw_tables(spark: SparkSession, tables_dir: str, tables: list[str] | None = None,
                    fmt: str | None = None, **options) -> dict[str, DataFrame]:
    """All (or the named) raw tables, lazily. ``options`` are those of :func:`read_raw_table`."""
    return {t: read_raw_table(spark, tables_dir, t, fmt, **options) for t in (tables or RAW_TABLE_NAMES)}


def raw_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in raw.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def parquet_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of Parquet files: a folder of them, or one file's name within its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(folder).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
