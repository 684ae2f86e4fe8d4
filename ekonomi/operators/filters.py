"""Row filters: event windows, equality slices and rows after a stored mark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date


def event_window(
    df: DataFrame, center: dt.date | str, days: int = 7, date_col: str = "trading_date",
    equals: dict[str, object] | None = None,
) -> DataFrame:
    """Rows within ``days`` either side of ``center`` (both ends included), optionally
    restricted to exact column values such as one tenure."""
    c = as_date(center)
    lo, hi = c - dt.timedelta(days=days), c + dt.timedelta(days=days)
    out = df.where(F.col(date_col).between(F.lit(lo), F.lit(hi)))
    return slice_rows(out, equals or {})


def slice_rows(df: DataFrame, equals: dict[str, object], columns: list[str] | None = None) -> DataFrame:
    """Rows whose columns equal the given values exactly (nulls never match), then a projection."""
    for name, value in equals.items():
        df = df.where(F.col(name) == F.lit(value))
    return df.select(*columns) if columns else df


def after_watermark(df: DataFrame, mark: dt.date | str | None, date_col: str = "date") -> DataFrame:
    """Rows strictly later than ``mark``; a row dated on the mark itself is dropped.

    With no mark every row is kept.
    """
    if mark is None:
        return df
    return df.where(F.col(date_col) > F.lit(as_date(mark)))
