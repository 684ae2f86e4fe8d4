"""Labour-force series and the Sahm recession indicator.

Each series (one area and segment) is a monthly table of seven measures.
The indicator as originally coded is the 3-row trailing mean minus the
12-row trailing mean of every measure; the rule as usually stated subtracts
the low of the 3-month mean over the prior twelve months instead. Both are
provided. All windows are partitioned by series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import norm_lower
from ..operators.windows import first_crossing as crossing_of
from ..operators.windows import rolling_means, sahm_indicator as indicator_of, sahm_rule as rule_of
from ..session import work_dir
from ..sources.tables import LABOUR_MEASURES, labour_force

BY = ["series_id"]
RECESSION_THRESHOLD = 0.5


def rolling_labour_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 3-row and 12-row means of every measure within each series."""
    means = rolling_means(labour_force(spark, tables_dir), LABOUR_MEASURES, BY, "date", (3, 12))
    return means.select(*BY, "date", *[f"{m}_ma{n}" for m in LABOUR_MEASURES for n in (3, 12)])


def sahm_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-row mean minus 12-row mean of every measure, per series."""
    return indicator_of(labour_force(spark, tables_dir), LABOUR_MEASURES, BY, "date")


def first_crossing(spark: SparkSession, tables_dir: str, threshold: float = RECESSION_THRESHOLD) -> DataFrame:
    """Earliest month each series' unemployment indicator reaches the threshold."""
    ind = indicator_of(labour_force(spark, tables_dir), ["u_rate"], BY, "date")
    return crossing_of(ind, "u_rate", BY, threshold)


def sahm_rule(spark: SparkSession, tables_dir: str, threshold: float = RECESSION_THRESHOLD) -> DataFrame:
    """The rule as stated, with its trigger flag, per series and month."""
    return rule_of(labour_force(spark, tables_dir), "u_rate", BY, "date", threshold=threshold)


def sahm_rule_by_area(spark: SparkSession, tables_dir: str, threshold: float = RECESSION_THRESHOLD) -> DataFrame:
    """The rule for each area's overall unemployment rate, per area and month.

    Areas are told apart by name, whatever its case and surrounding white
    space. Where an area has several series, their mean rate counts, and
    ``n_series`` is how many had one that month. The mean is taken first, so
    the windows see one row per area and month.
    """
    overall = labour_force(spark, tables_dir).where(F.col("segment") == "all")
    rates = overall.groupBy(norm_lower("area").alias("area"), "date").agg(
        F.count("u_rate").alias("n_series"), F.avg("u_rate").alias("u_rate")
    )
    rule = rule_of(rates, "u_rate", ["area"], "date", threshold=threshold, keep=["n_series", "u_rate"])
    rule = rule.withColumn("sahm_value", F.round("sahm_value", 6))
    return rule.withColumn("triggered", F.col("sahm_value") >= threshold)


def recession_report(indicator: DataFrame, threshold: float = RECESSION_THRESHOLD) -> DataFrame:
    """Per series: first signal, peak value, the earliest date of the peak, months covered."""
    ind = F.col("u_rate")
    peak_key = F.when(ind.isNotNull(), F.struct((-ind).alias("neg"), F.col("date")))
    return indicator.groupBy(*BY).agg(
        F.min(F.when(ind >= threshold, F.col("date"))).alias("crossing_date"),
        F.max(ind).alias("peak_value"),
        F.min_by("date", peak_key).alias("peak_date"),
        F.countDistinct("date").alias("n_months"),
    )


def recession_indicator(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, threshold: float = RECESSION_THRESHOLD
) -> DataFrame:
    """Whole job: compute the monthly indicator, store it, and report each series.

    The per-month table is written (partitioned by nothing: it is one row per
    series and month) and the report is computed from the stored table.
    """
    out_path = out_path or work_dir(spark, "recession_indicator")
    ind = indicator_of(labour_force(spark, tables_dir), ["u_rate"], BY, "date")
    ind.write.mode("errorifexists").parquet(out_path)
    stored = spark.read.parquet(out_path)
    return recession_report(stored, threshold)
