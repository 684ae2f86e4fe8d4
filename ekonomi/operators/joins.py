"""Lookup joins whose broadcast side is size-checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookups up to this many rows and this many bytes are shipped to every
# executor; larger ones fall back to a shuffle join, where adaptive execution
# splits skewed keys.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024

# Bytes held by one value of a fixed-width type.
_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
    T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def _value_bytes(field: T.StructField) -> Column:
    """Bytes of one row's value of ``field``: exact for text, fixed for numbers."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    width = _FIXED_WIDTH.get(type(field.dataType))
    if width is not None:
        return F.lit(width)
    # Nested values are measured by their JSON text.
    return F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))


def row_bytes(df: DataFrame) -> Column:
    """Estimated in-memory bytes of a row of ``df`` (values plus a small header)."""
    total: Column = F.lit(8)
    for field in df.schema.fields:
        total = total + _value_bytes(field)
    return total


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows and
    about ``max_bytes`` bytes.

    The check stops early: only ``max_rows + 1`` rows are ever read, in one
    aggregation that counts them and sums their sizes.
    """
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes(df)).alias("b")).first()
    n, b = size["n"], size["b"] or 0
    return F.broadcast(df) if n <= max_rows and b <= max_bytes else df


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left join ``facts`` to ``lookup`` on ``key``; every fact row survives."""
    return facts.join(broadcast_if_small(lookup, max_rows), key, "left")
