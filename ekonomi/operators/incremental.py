"""Ingest state: stored marks, pending periods, high-water marks and provenance stamps.

The state table is append-only, one row per mark update; the current mark of
a table is the latest date among rows whose name equals the table's exactly.
Appending instead of updating keeps the state writable on plain Parquet and
lets a mark be written only after the rows it covers are stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, iso_text
from ..functions.text import parse_iso_date

# Day before the first trading day the bond feed serves; the mark of an
# instrument with no stored quotes.
BOND_FEED_DEFAULT_MARK = dt.date(2006, 9, 28)


def mark_frame(marks: DataFrame, table: str) -> DataFrame:
    """One row with the current mark of ``table`` (null when it has none).

    Names must match exactly; null or unparseable dates are ignored.
    """
    rows = marks.where(F.col("tablename") == F.lit(table))
    return rows.agg(F.max(parse_iso_date("latest_date")).alias("mark"))


def current_mark(marks: DataFrame, table: str) -> dt.date | None:
    """The current mark as a Python date: a single aggregated value for job control."""
    return mark_frame(marks, table).first()["mark"]


def watermark_status(marks: DataFrame, table: str, today: dt.date | str) -> DataFrame:
    """The table's mark, today's date and whether the mark is on or after today."""
    today = as_date(today)
    return mark_frame(marks, table).select(
        F.lit(table).alias("tablename"),
        "mark",
        F.lit(today).alias("today"),
        F.coalesce(F.col("mark") >= F.lit(today), F.lit(False)).alias("up_to_date"),
    )


def month_file_name(month: Column) -> Column:
    """Name of a month's landed price file: prices_YYYY-MM.parquet."""
    return F.concat(F.lit("prices_"), F.date_format(month, "yyyy-MM"), F.lit(".parquet"))


def pending_months(marks: DataFrame, table: str, today: dt.date | str, landing: DataFrame) -> DataFrame:
    """Every month from the mark's month to today's, with its file name and availability.

    The mark's own month is included even when the mark is its last day. No
    rows when the mark is null or after today. A month is available when the
    landing table holds rows of its file.
    """
    today = as_date(today)
    start = F.trunc(F.col("mark"), "month")
    end = F.trunc(F.lit(today), "month")
    months = (
        mark_frame(marks, table)
        .where(F.col("mark").isNotNull() & (F.col("mark") <= F.lit(today)))
        .select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .withColumn("file_name", month_file_name(F.col("month")))
    )
    files = landing.select(F.col("src_file").alias("file_name")).distinct().withColumn("_seen", F.lit(True))
    return months.join(files, "file_name", "left").select(
        "month", "file_name", F.coalesce("_seen", F.lit(False)).alias("available")
    )


def pending_days(start: DataFrame, today: dt.date | str) -> DataFrame:
    """Calendar days from ``start.mark`` to today, newest first with a 1-based position.

    ``start`` is a one-row frame with a ``mark`` column. No rows when the mark
    is after today.
    """
    today = as_date(today)
    days = F.sequence(F.lit(today), F.col("mark"), F.expr("INTERVAL -1 DAY"))
    return (
        start.where(F.col("mark") <= F.lit(today))
        .select(F.posexplode(days).alias("pos", "day"))
        .select("day", (F.col("pos") + 1).cast("int").alias("position"))
    )


def high_water_mark(
    records: DataFrame,
    instruments: list[str],
    default: dt.date = BOND_FEED_DEFAULT_MARK,
    key: str = "instrument",
    date_col: str = "trading_date",
) -> DataFrame:
    """Latest stored date per instrument, over every record, with a default for empty ones.

    Text that is not an ISO date is ignored. Every listed instrument gets a row.
    """
    spark: SparkSession = records.sparkSession
    latest = records.groupBy(key).agg(F.max(parse_iso_date(date_col)).alias("_latest"))
    wanted = spark.createDataFrame([(i,) for i in instruments], f"{key} string")
    return wanted.join(latest, key, "left").select(
        key, F.coalesce("_latest", F.lit(default)).alias("mark_date")
    )


def stamp_provenance(meta: Column, today: dt.date | str, start: dt.date | str) -> Column:
    """``meta`` with the first data source's collection date and coverage note rewritten.

    Other sources, their order and count stay as they are.
    """
    today_s, start_s = iso_text(F.lit(as_date(today))), iso_text(F.lit(as_date(start)))
    note = F.concat(F.lit("Data from "), start_s, F.lit(" to "), today_s)

    def restamp(src: Column, i: Column) -> Column:
        stamped = src.withField("date_collected", today_s).withField("notes", note)
        return F.when(i == 0, stamped).otherwise(src)

    return meta.withField("data_sources", F.transform(meta.getField("data_sources"), restamp))
