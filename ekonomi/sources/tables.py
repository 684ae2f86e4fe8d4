"""Reading the delivered tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Readers select only the columns a job needs so the scan prunes the rest,
and they turn NaN measures into nulls, because NaN is not missing in Spark
and ``NaN >= 0.5`` is true.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

LABOUR_MEASURES = ["lf", "lf_employed", "lf_unemployed", "lf_outside", "p_rate", "ep_ratio", "u_rate"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of the delivered table ``name`` in a data folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one delivered table; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def nan_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (or every floating-point) column."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in cols})


def price_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed price files: one row per row of a source file, tagged with file and position."""
    return read_table(spark, tables_dir, "price_landing").select(
        "src_file", "src_pos", "date", "premise_code", "item_code", "price"
    )


def price_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item lookup as delivered."""
    return read_table(spark, tables_dir, "price_items").select(
        "item_code", "item", "unit", "item_group", "item_category"
    )


def price_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The premise lookup as delivered (codes held as floating point)."""
    return read_table(spark, tables_dir, "price_premises").select(
        "premise_code", "premise", "address", "premise_type", "state", "district"
    )


def bond_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bond feed's fetch log."""
    return read_table(spark, tables_dir, "bond_responses").select(
        "fetch_id", "request_date", "fetched_at", "status", "body"
    )


def ingest_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The append-only ingest state."""
    return read_table(spark, tables_dir, "ingest_marks").select("tablename", "latest_date")


def fund_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fund return envelopes, one row per file."""
    return read_table(spark, tables_dir, "fund_envelopes").select("fund", "data", "meta")


def labour_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly labour series with NaN measures read as null and repeated rows once.

    Rows sharing (series_id, date) are copies, so one row per key is kept.
    Rows are hash-partitioned by series once: that serves both the dedup and
    the per-series windows that follow, so they add no further shuffle. A
    series holds one row per month, so no partition grows with the data.
    """
    df = read_table(spark, tables_dir, "labour_force").select(
        "series_id", "area", "segment", "date", *LABOUR_MEASURES
    )
    return nan_to_null(df, LABOUR_MEASURES).repartition("series_id").dropDuplicates(["series_id", "date"])
