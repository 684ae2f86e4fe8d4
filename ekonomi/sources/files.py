"""Readers for data kept as files: Parquet folders, per-month files, CSV, JSON envelopes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_name(col: str) -> Column:
    """A file's name or path as it was given; Spark reports it as in a URL, where only a plus sign stands for itself."""
    return F.url_decode(F.replace(F.col(col), F.lit("+"), F.lit("%2B")))


def read_parquet_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a lookup or time-series Parquet dataset, keeping only ``columns``."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_prefixed(spark: SparkSession, directory: str, prefix: str, columns: list[str] | None = None) -> DataFrame:
    """One scan over every Parquet file in ``directory`` whose name starts with ``prefix``.

    Adds ``src_file``, the name of the file each row came from.
    """
    df = spark.read.option("pathGlobFilter", f"{prefix}*").parquet(directory)
    df = df.withColumn("src_file", file_name("_metadata.file_name"))
    return df.select(*(columns + ["src_file"])) if columns else df


def monthly_file_names(months: list[dt.date], pattern: str = "prices_{:%Y-%m}.parquet") -> list[str]:
    """File names of the given months under ``pattern``."""
    return [pattern.format(m) for m in months]


def read_monthly(
    spark: SparkSession, directory: str, months: list[dt.date], pattern: str = "prices_{:%Y-%m}.parquet",
    schema: StructType | str | None = None,
) -> DataFrame | None:
    """One read over the monthly files of ``months`` that exist; missing months are skipped.

    Spark fails on an absent path even with ``ignoreMissingFiles``, so the
    folder is listed first (names only) and only existing files are read.
    Returns None when no month is available.
    """
    wanted = set(monthly_file_names(months, pattern))
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(directory)
    present = [r.path for r in listing.select("path").where(
        F.element_at(F.split("path", "/"), -1).isin(list(wanted))
    ).collect()]
    if not present:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*sorted(present)).withColumn("src_file", file_name("_metadata.file_name"))


def load_csv(spark: SparkSession, paths: list[str] | str, schema: StructType | str) -> DataFrame:
    """Headed CSV files whose fields bind to ``schema`` by position.

    The header line is skipped, not used for names; a malformed line is an
    error (FAILFAST) rather than a row of nulls. ``_file`` holds the path of
    the file each row came from.
    """
    df = (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .schema(schema)
        .csv(paths)
    )
    return df.withColumn("_file", file_name("_metadata.file_path"))


def read_envelope_files(spark: SparkSession, paths: list[str] | str, schema: StructType) -> DataFrame:
    """JSON envelope files (one document per file), one row per element of ``data``.

    Rows are tagged with ``fund``, the file's name, and ``pos``, the element's
    0-based position in the file.
    """
    docs = spark.read.option("multiLine", True).schema(schema).json(paths)
    docs = docs.withColumn("fund", file_name("_metadata.file_name"))
    return docs.select("fund", F.posexplode("data").alias("pos", "r")).select(
        "fund", F.col("pos").cast("int").alias("pos"), "r.*"
    )
