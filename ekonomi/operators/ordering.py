"""Global positions in a sort order, computed without funnelling rows into one task.

``number_rows`` sorts with range partitioning (so a hot key is split across
partitions by value), cuts lineage with a reliable checkpoint so partition
contents stay fixed, counts rows per partition, and adds each partition's
offset. Only the per-partition counts (one row per partition) pass through a
single task; the data itself stays spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def _sorted_parts(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted globally and kept that way, with the number of each row's partition as ``_part``."""
    shared_dir(df.sparkSession)
    # The range partitioner samples its input in a job of its own; keeping the
    # input saves computing it twice. The checkpoint then fixes the sorted rows.
    kept = df.persist()
    ordered = kept.orderBy(*order).checkpoint(eager=True)
    kept.unpersist()
    return ordered.withColumn("_part", F.spark_partition_id())


def _part_offsets(parts: DataFrame, size: Column) -> DataFrame:
    """For each partition the sum of ``size`` over all partitions before it, to be broadcast."""
    sizes = parts.groupBy("_part").agg(size.alias("_size"))
    # One row per partition, so this small window runs in one task by design.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sizes.select("_part", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset")))


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based long position following ``order``; ``order`` must break every tie."""
    tagged = _sorted_parts(df, order).withColumn(
        "_row", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    out = tagged.join(_part_offsets(tagged, F.count(F.lit(1))), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("long")).drop("_part", "_row", "_offset")


def running_total(df: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """Add the sum of the whole-number column ``amount`` over all rows before each one; ``order`` must break every tie.

    Sums run inside the partitions of a global sort, so a large group is split like any other.
    """
    parts = _sorted_parts(df, order)
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = parts.withColumn(name, F.coalesce(F.sum(amount).over(before), F.lit(0)))
    out = inside.join(_part_offsets(parts, F.sum(amount)), "_part")
    return out.withColumn(name, F.col("_offset") + F.col(name)).drop("_part", "_offset")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other; keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def dense_rank_by(
    df: DataFrame, partition: list[str], order: list[tuple[str, bool]], name: str = "rank"
) -> DataFrame:
    """Dense rank within ``partition`` by ``order`` (column, nulls_last) pairs, ascending.

    Distinct sort keys are numbered globally with ``number_rows``, each
    partition's first number is subtracted, and the ranks are joined back.
    """
    key_cols = partition + [c for c, _ in order]
    keys = df.select(*key_cols).distinct()
    sort = [F.col(c).asc_nulls_last() for c in partition] + [
        F.col(c).asc_nulls_last() if nulls_last else F.col(c).asc_nulls_first() for c, nulls_last in order
    ]
    numbered = number_rows(keys, sort, "_pos")
    if partition:
        firsts = numbered.groupBy(*partition).agg(F.min("_pos").alias("_first"))
        numbered = null_safe_join(numbered, firsts, partition)
    else:
        numbered = numbered.withColumn("_first", F.lit(1))
    ranks = numbered.select(*key_cols, (F.col("_pos") - F.col("_first") + 1).cast("int").alias(name))
    return null_safe_join(df, ranks, key_cols)


def _sort(col: str, nulls_last: bool) -> Column:
    return F.col(col).asc_nulls_last() if nulls_last else F.col(col).asc_nulls_first()


def positions_by_major(
    df: DataFrame,
    major: list[tuple[str, bool]],
    minor: list[tuple[str, bool]],
    name: str = "position",
    dense: bool = False,
    partition: list[str] | None = None,
) -> DataFrame:
    """Position in the order (major..., minor...) within each ``partition``, ascending.

    The position is the number of rows (or, when ``dense``, distinct sort
    keys) in earlier major groups plus the rank inside the row's own major
    group. Both windows are small by construction: one runs over a table with
    one row per major value (such as a trading day or a tenure, bounded by the
    calendar), the other inside one major group. Nothing is sorted globally
    and no data passes through one task.

    With ``dense`` rows that tie on every sort key share a position; without
    it ``minor`` must break every tie.
    """
    part = partition or []
    major_cols = [c for c, _ in major]
    minor_cols = [c for c, _ in minor]
    keys = part + major_cols
    base = df.select(*keys, *minor_cols).distinct() if dense else df
    counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*part).orderBy(*[_sort(c, nl) for c, nl in major]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*keys).orderBy(*[_sort(c, nl) for c, nl in minor])
    rank = F.dense_rank() if dense else F.row_number()
    ranked = base.withColumn("_inner", rank.over(inner))
    ranked = null_safe_join(ranked, offsets, keys)
    ranked = ranked.withColumn(name, (F.col("_offset") + F.col("_inner")).cast("int")).drop("_offset", "_inner")
    if not dense:
        return ranked
    return null_safe_join(df, ranked.select(*keys, *minor_cols, name), keys + minor_cols)
