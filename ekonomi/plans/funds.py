"""Annual fund returns delivered as JSON envelopes.

An envelope holds one fund's yearly returns under ``data`` and provenance
under ``meta.data_sources``. Jobs unnest the returns, load them into the
declared fund_returns table with the year as a date, and restamp provenance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import year_start
from ..operators.incremental import stamp_provenance as stamp
from ..session import work_dir
from ..sinks.tables import FUND_RETURNS, LoadReport, write_table
from ..sources.files import load_csv
from ..sources.tables import fund_envelopes

FEED_START = dt.date(2006, 9, 29)


def envelope_returns(envelopes: DataFrame) -> DataFrame:
    """One row per element of ``data`` with its 0-based position, tagged with the fund."""
    return envelopes.select("fund", F.posexplode("data").alias("pos", "r")).select(
        "fund",
        F.col("pos").cast("int").alias("pos"),
        F.col("r.year").alias("year"),
        F.col("r.dividend").alias("dividend"),
        F.col("r.bonus").alias("bonus"),
    )


def fund_rows(returns: DataFrame) -> DataFrame:
    """Returns in the declared shape: fund without '.json', year as 1 January."""
    return returns.select(
        F.regexp_replace("fund", r"\.json$", "").alias("fund"),
        year_start("year").alias("year"),
        "dividend",
        "bonus",
    )


def read_fund_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per yearly return of every fund envelope, with its file name and position."""
    return envelope_returns(fund_envelopes(spark, tables_dir))


def load_fund_returns(rows: DataFrame, path: str) -> LoadReport:
    """Append fund rows to the declared table; ``extra["per_fund"]`` counts the rows of each fund."""
    report = write_table(rows, FUND_RETURNS, path, "append", "year")
    report.extra = {"per_fund": {r["fund"]: r["count"] for r in rows.groupBy("fund").count().collect()}}
    return report


def bulk_load_funds(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Load every fund's returns into fund_returns and read the table back."""
    out_path = out_path or work_dir(spark, "fund_returns")
    load_fund_returns(fund_rows(read_fund_envelopes(spark, tables_dir)), out_path)
    return spark.read.parquet(out_path).select(*FUND_RETURNS.columns)


def load_fund_csv_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Fund returns from headed CSV files named after their fund.

    Fields bind by position to (year date, dividend double, bonus double);
    a malformed line fails the load instead of becoming nulls.
    """
    df = load_csv(spark, paths, "year date, dividend double, bonus double")
    name = F.regexp_extract(F.col("_file"), r"([^/]+?)(\.csv)?$", 1)
    return df.select(name.alias("fund"), "year", "dividend", "bonus")


def load_fund_csv_folders(spark: SparkSession, path: str) -> DataFrame:
    """Fund returns from a folder that holds headed CSV files in one sub-folder ``fund=<name>`` per fund.

    Fields bind as in :func:`load_fund_csv_files`. This is the layout that Spark
    and other engines write, where a large fund may have many files.
    """
    df = load_csv(spark, path, "year date, dividend double, bonus double, fund string")
    return df.select("fund", "year", "dividend", "bonus")


def stamp_provenance(
    spark: SparkSession, tables_dir: str, today: dt.date | str, start: dt.date | str = FEED_START
) -> DataFrame:
    """Every envelope's provenance with the first source restamped."""
    env = fund_envelopes(spark, tables_dir)
    return env.select("fund", stamp(F.col("meta"), today, start).alias("meta"))


def return_summary(rows: DataFrame) -> DataFrame:
    """Per fund: years covered, mean and sample deviation of the dividend, the best and
    worst year (earliest on ties) and the number of years paying a bonus."""
    div = F.col("dividend")
    best_key = F.when(div.isNotNull(), F.struct((-div).alias("neg"), F.col("year")))
    worst_key = F.when(div.isNotNull(), F.struct(div.alias("div"), F.col("year")))
    return rows.groupBy("fund").agg(
        F.countDistinct("year").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.avg(div).alias("mean_dividend"),
        F.stddev_samp(div).alias("std_dividend"),
        F.min_by("year", best_key).alias("best_year"),
        F.min_by("year", worst_key).alias("worst_year"),
        F.countDistinct(F.when(F.col("bonus") > 0, F.col("year"))).alias("bonus_years"),
    )


def fund_return_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dividend level, volatility and extremes of every fund over its delivered years."""
    return return_summary(envelope_returns(fund_envelopes(spark, tables_dir)).withColumn(
        "fund", F.regexp_replace("fund", r"\.json$", "")
    ))
