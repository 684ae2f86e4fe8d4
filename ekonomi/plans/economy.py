"""Overviews that bring labour, bond, fund and price data together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.indices import chained_index, yearly_inflation
from . import bonds, funds, labour, prices

SHORT, LONG = "3Y", "10Y"


def _government_yields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing yields of the investment issues by trading date and tenure."""
    quotes = bonds.investment_issues(spark, tables_dir)
    return quotes.where(F.col("tra_yie_close").isNotNull() & F.col("trading_date").isNotNull())


def economy_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployment, bond yields and consumer prices side by side, a row for each month that any of them has.

    Nothing is carried forward: where a source lacks a month, its columns are null.
    """
    national = labour.sahm_rule_by_area(spark, tables_dir).where(F.col("area") == "national")
    work = national.select(F.trunc("date", "month").alias("month"), "u_rate", "sahm_value", "triggered")
    yields = _government_yields(spark, tables_dir).where(F.col("tenure").isin(SHORT, LONG))
    curve = bonds.curve_slope(yields.withColumn("month", F.trunc("trading_date", "month")), "month", SHORT, LONG).select(
        "month", F.col("short_mean").alias("yield_3y"), F.col("long_mean").alias("yield_10y"), "spread"
    )
    index = chained_index(prices.positive_prices(spark, tables_dir), [], "item_code", "price", "date").select("month", "price_index")
    return work.join(curve, "month", "full").join(index, "month", "full")


def investment_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fund's yearly return beside the 10-year government yield and the inflation of that year, in percent.

    A figure is null when anything it needs is missing; no year is left out.
    """
    returns = funds.read_fund_envelopes(spark, tables_dir).select(
        "fund", "pos", "year", (F.col("dividend") + F.col("bonus")).alias("total_return")
    )
    ten_years = _government_yields(spark, tables_dir).where(F.col("tenure") == LONG)
    yields = ten_years.groupBy(F.year("trading_date").alias("year")).agg(F.avg("tra_yie_close").alias("bond_yield"))
    inflation = yearly_inflation(prices.positive_prices(spark, tables_dir), "item_code", "price", "date")
    # One row for each calendar year on the right sides.
    both = returns.join(F.broadcast(yields), "year", "left").join(F.broadcast(inflation), "year", "left")
    growth = (1 + F.col("total_return") / 100) / (1 + F.col("inflation") / 100)
    return both.select(
        "fund", "pos", "year", "total_return", "bond_yield", (F.col("total_return") - F.col("bond_yield")).alias("excess_return"),
        "inflation", (100 * (growth - 1)).alias("real_return"),
    )
