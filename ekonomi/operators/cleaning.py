"""Cleaning and deduplication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import broadcast_if_small

# Rows that one task deduplicates in memory; it needs about 300 bytes for each.
TASK_ROWS = 3_000_000


def drop_zero_yield(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows where any of ``cols`` (closing yield by default) is exactly zero.

    Missing values are kept: the test is null-safe, where a plain ``!= 0``
    would also drop nulls. ``-0.0`` equals zero.
    """
    cols = cols or ["tra_yie_close"]
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.col(c).eqNullSafe(F.lit(0.0))
    return df.where(cond)


def clean_lookup(df: DataFrame, key: str, key_type: str = "long") -> DataFrame:
    """Drop rows without a key (null or NaN) and cast the key to an integer type."""
    k = F.col(key)
    return df.where(k.isNotNull() & ~F.isnan(k)).withColumn(key, k.cast(key_type))


def dedup_first(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """Keep, for each key, the first row by ``order`` (ascending), with its payload.

    One aggregation of ``min(struct(order..., payload...))`` per key: it is
    combined map-side before the shuffle, and unlike ``dropDuplicates`` it
    promises which row survives, whatever the partitioning.
    """
    first = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload + order])


def dedup_first_by_file(
    df: DataFrame, keys: list[str], file_col: str, pos_col: str, payload: list[str], together: list[str] | None = None
) -> DataFrame:
    """Keep, for each key, the first row by (file name, position in the file).

    The result equals ``dedup_first(df, keys, [file_col, pos_col], payload)``.
    Each file name is replaced by its rank among the distinct files (a table
    with one row per file) and joined with the position into one integer,
    from which both are read again afterwards. So few bytes are shuffled for a
    row, and Spark runs a hash aggregate. Keys seldom repeat within a file, so
    rows are shuffled before they are aggregated, into tasks small enough to
    do it in memory. Any 64-bit position is ordered, negative ones included; a
    missing one sorts first. Payload columns should be fixed-width (numbers,
    dates) for the hash path.

    Rows that are equal in ``together``, some of the keys (all by default), end
    in one task, so grouping by these columns next needs no further shuffle.
    """
    spark = df.sparkSession
    files = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("n"), F.min(pos_col).alias("lo"), F.max(pos_col).alias("hi"))
    n_files, n_rows, lo, hi = files.agg(F.count(F.lit(1)), F.sum("n"), F.min("lo"), F.max("hi")).first()
    lo, hi = lo or 0, hi or 0
    places = hi - lo + 2  # in a file; the first one is for rows without a position
    if n_files * places >= 2**63:
        return dedup_first(df, keys, [file_col, pos_col], payload)
    # One row per file, so this ranking window is small by construction.
    ranks = df.select(file_col).distinct().select(
        file_col, (F.row_number().over(Window.orderBy(file_col)) - 1).cast("long").alias("_file_rank")
    )
    ranks = broadcast_if_small(ranks)
    # Null-safe, so rows without a file name sort first, as in ``dedup_first``.
    by_name = ranks.withColumnRenamed(file_col, "_rank_file")
    place = F.coalesce(F.col(pos_col).cast("long") - F.lit(lo) + 1, F.lit(0))
    tagged = df.join(by_name, df[file_col].eqNullSafe(by_name["_rank_file"])).select(
        *keys, *payload, (F.col("_file_rank") * F.lit(places) + place).alias("_order")
    )
    n_tasks = max(math.ceil((n_rows or 0) / TASK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    first = tagged.repartition(n_tasks, *(together or keys)).groupBy(*keys).agg(
        *[F.min_by(c, "_order").alias(c) for c in payload], F.min("_order").alias("_order")
    )
    place = F.col("_order") % F.lit(places)
    first = first.withColumn("_file_rank", F.expr(f"_order div {places}L"))
    first = first.withColumn(pos_col, F.when(place > 0, place - 1 + F.lit(lo)).cast(df.schema[pos_col].dataType))
    return first.join(ranks, "_file_rank").select(*keys, *payload, file_col, pos_col)


def append_distinct(history: DataFrame, fresh: DataFrame, cols: list[str]) -> DataFrame:
    """Union two record sets by column name and keep rows distinct over ``cols``.

    Nulls equal nulls; empty text differs from null. A record fetched twice
    collapses to one row, a revised record leaves both versions.
    """
    both = history.select(*cols).unionByName(fresh.select(*cols), allowMissingColumns=True)
    return both.distinct()

