"""Text cleaning and strict parsing of numbers and dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of feed keys and values: space, tab, CR, LF.
WHITESPACE = " \t\r\n"

# Every white-space character (Unicode white space, no-break spaces included,
# and the ASCII separators 0x1C-0x1F), for names compared up to white space.
ANY_WHITESPACE = "".join(ch for ch in map(chr, range(0x10000)) if ch.isspace())

_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^-?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_(c: Column | str) -> Column:
    """A Column from a Column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF; inner white space stays."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def parse_decimal(c: Column | str) -> Column:
    """Plain decimal text (optional leading minus) to double; anything else gives null."""
    c = col_(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """Integer text (optional leading minus) to int; anything else gives null."""
    c = col_(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def parse_iso_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' text to a date; other text or impossible dates give null."""
    c = col_(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def strip_any_ws(c: Column | str) -> Column:
    """Remove every kind of leading and trailing white space, no-break spaces included."""
    return F.btrim(col_(c), F.lit(ANY_WHITESPACE))


def norm_upper(c: Column | str) -> Column:
    """Trimmed, upper-cased text, used to compare names that vary in case and spacing."""
    return F.upper(strip_any_ws(c))


def norm_lower(c: Column | str) -> Column:
    """Trimmed, lower-cased text."""
    return F.lower(strip_any_ws(c))
