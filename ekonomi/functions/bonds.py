"""Bond maturity arithmetic on quote columns.

A quote carries its tenure as text such as '3Y' or '10Y' and its maturity as
a month and a year. Remaining payments and months ignore the day of month,
as the quotes do not carry the maturity day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import safe_make_date
from .text import col_, parse_int


def tenure_years(tenure: Column | str = "tenure") -> Column:
    """The tenure text without its last character, as an integer: '10Y' gives 10.

    The unit letter is not checked; text that is not an integer gives null.
    """
    t = col_(tenure)
    return parse_int(t.substr(F.lit(1), F.length(t) - 1))


def maturity_date(year: Column | str = "maturity_year", month: Column | str = "maturity_month") -> Column:
    """Day 1 of the maturity month; null when either part is null or invalid."""
    return safe_make_date(col_(year), col_(month), 1)


def issued_date(
    year: Column | str = "maturity_year",
    month: Column | str = "maturity_month",
    years: Column | str = "tenure_years",
) -> Column:
    """Day 1 of the maturity month in (maturity year - tenure years)."""
    return safe_make_date(col_(year) - col_(years), col_(month), 1)


def _valid_month(month: Column) -> Column:
    return month.between(1, 12)


def remaining_annual_payments(
    trade_date: Column | str = "trading_date",
    year: Column | str = "maturity_year",
    month: Column | str = "maturity_month",
) -> Column:
    """maturity_year - year(d), plus one when the maturity month is on or after month(d)."""
    d, y, m = col_(trade_date), col_(year), col_(month)
    value = y - F.year(d) + (m >= F.month(d)).cast("int")
    return F.when(_valid_month(m), value)


def remaining_months(
    trade_date: Column | str = "trading_date",
    year: Column | str = "maturity_year",
    month: Column | str = "maturity_month",
) -> Column:
    """12 * (maturity_year - year(d)) + maturity_month - month(d); may be negative."""
    d, y, m = col_(trade_date), col_(year), col_(month)
    value = (y - F.year(d)) * 12 + m - F.month(d)
    return F.when(_valid_month(m), value)
