"""Datasets stored as JSON envelopes: records under ``data``, provenance under ``meta``.

A dataset is a folder ``<root>/dataset=<name>/`` of JSON-lines files whose
every line is one envelope ``{"data": [record, ...], "meta": {...}}``. A dataset
has one envelope for each part that the caller names, such as a trading year,
so no single document (and no single task) has to hold a whole dataset; every
envelope of a dataset carries the same provenance, and a dataset without
records is one empty envelope. Reading
the folder back and unnesting ``data`` gives the dataset's records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

SOURCE = StructType(
    [
        StructField("name", StringType()),
        StructField("url", StringType()),
        StructField("date_collected", StringType()),
        StructField("notes", StringType()),
    ]
)
META = StructType([StructField("data_sources", ArrayType(SOURCE))])


def envelope_schema(record: StructType) -> StructType:
    """Schema of an envelope whose ``data`` holds ``record`` structs."""
    return StructType([StructField("data", ArrayType(record)), StructField("meta", META)])


def default_meta(name: str, url: str | None = None) -> Column:
    """Provenance with a single source, before it is stamped."""
    src = F.struct(
        F.lit(name).alias("name"),
        F.lit(url).cast("string").alias("url"),
        F.lit(None).cast("string").alias("date_collected"),
        F.lit(None).cast("string").alias("notes"),
    )
    return F.struct(F.array(src).alias("data_sources"))


def write_envelopes(
    records: DataFrame, fields: list[str], meta: DataFrame, path: str, part: Column, by: str = "dataset"
) -> None:
    """Write the records of each ``by`` value and ``part`` as one envelope under ``path``.

    ``meta`` holds one provenance struct per dataset (columns ``by``, ``meta``)
    and decides which datasets are written. ``path`` must be new: a refresh
    reads the history it replaces, so it writes the replacement elsewhere.
    """
    parts = records.groupBy(by, part.alias("_part")).agg(F.collect_list(F.struct(*fields)).alias("data"))
    docs = meta.select(by, "meta").join(parts, by, "left").select(by, F.coalesce("data", F.array()).alias("data"), "meta")
    docs.write.mode("errorifexists").partitionBy(by).json(path)


def read_envelopes(spark: SparkSession, path: str, record: StructType) -> DataFrame:
    """Envelopes under ``path``: columns data, meta and the partition column."""
    return spark.read.schema(envelope_schema(record)).json(path)


def envelope_records(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of every envelope, with the ``keep`` columns."""
    return docs.select(*keep, F.inline("data"))
