"""Trailing means and the Sahm recession indicator over monthly series.

Windows are partitioned by series, so each series is one group whose size is
bounded by the calendar (one row per month), and different series run in
parallel. Frames count rows, not calendar months: a missing month is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _frame(by: list[str], order: str, start: int, end: int = 0):
    return Window.partitionBy(*by).orderBy(order).rowsBetween(start, end)


def trailing_mean(c: str, n: int, by: list[str], order: str = "date") -> Column:
    """Mean of ``c`` over this row and the n - 1 before it; null unless all n are present."""
    w = _frame(by, order, 1 - n)
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def rolling_mean(df: DataFrame, cols: list[str], n: int, by: list[str], order: str = "date") -> DataFrame:
    """Add ``<col>_ma<n>`` for every measure."""
    return df.withColumns({f"{c}_ma{n}": trailing_mean(c, n, by, order) for c in cols})


def rolling_means(
    df: DataFrame, cols: list[str], by: list[str], order: str = "date", sizes: tuple[int, ...] = (3, 12)
) -> DataFrame:
    """Trailing means of every measure for each window size, in one sort per series."""
    return df.withColumns({f"{c}_ma{n}": trailing_mean(c, n, by, order) for c in cols for n in sizes})


def sahm_indicator(
    df: DataFrame, cols: list[str], by: list[str], order: str = "date", short: int = 3, long: int = 12
) -> DataFrame:
    """Short trailing mean minus long trailing mean of every measure, as coded in the
    original notebook (the stated rule subtracts the prior low; see ``sahm_rule``)."""
    means = rolling_means(df, cols, by, order, (short, long))
    return means.select(
        *by, order, *[(F.col(f"{c}_ma{short}") - F.col(f"{c}_ma{long}")).alias(c) for c in cols]
    )


def sahm_rule(
    df: DataFrame, col: str, by: list[str], order: str = "date", short: int = 3, lookback: int = 12,
    threshold: float = 0.5, keep: list[str] | None = None,
) -> DataFrame:
    """The rule as stated: the 3-month mean minus its low over the prior 12 months.

    ``prior_low`` is null unless all 12 earlier rows exist with a mean.
    ``triggered`` is true when the value reaches the threshold. Columns named
    in ``keep`` are returned too.
    """
    ma = df.withColumn("ma3", trailing_mean(col, short, by, order))
    prior = _frame(by, order, -lookback, -1)
    low = F.when(F.count("ma3").over(prior) == lookback, F.min("ma3").over(prior))
    out = ma.withColumn("prior_low", low).withColumn("sahm_value", F.col("ma3") - F.col("prior_low"))
    return out.select(
        *by, order, *(keep or []), "ma3", "prior_low", "sahm_value", (F.col("sahm_value") >= threshold).alias("triggered")
    )


def first_crossing(
    df: DataFrame, col: str, by: list[str], threshold: float = 0.5, order: str = "date", name: str = "crossing_date"
) -> DataFrame:
    """Earliest ``order`` value at which ``col`` is at least the threshold; null if never.

    NaN never counts as a crossing.
    """
    hit = F.col(col).isNotNull() & ~F.isnan(col) & (F.col(col) >= threshold)
    return df.groupBy(*by).agg(F.min(F.when(hit, F.col(order))).alias(name))
