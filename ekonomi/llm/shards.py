"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source. A row's
rank as a fraction of its source's size spreads every source evenly over the
range from 0 to 1, so any stretch of the rows sorted by that fraction has the
corpus's mixture. Cutting the sorted rows into equal stretches gives the
shards; their row counts differ by one at most.

Ranks within a source and positions in the whole order are both counted cell
by cell: a cell is a narrow range of hashes or fractions with about
``CELL_ROWS`` rows, numbered by itself and moved up by the rows of the cells
before it. No source, however large, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import null_safe_join

CELL_ROWS = 50_000


def _number(df: DataFrame, within: list[str], cell: str, order: list[Column], name: str) -> DataFrame:
    """Add the row's position from 1 by cell and ``order`` within ``within``, and the row count there."""
    sizes = df.groupBy(*within, cell).agg(F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*within)
    before = group.orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *within, cell, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(group).alias("_all")
    )
    inner = Window.partitionBy(*within, cell).orderBy(*order)
    numbered = null_safe_join(df.withColumn("_inner", F.row_number().over(inner)), sizes, [*within, cell])
    return numbered.withColumn(name, F.col("_before") + F.col("_inner")).drop("_before", "_inner")


def mixture_shards(
    rows: DataFrame, n_shards: int, id_col: str = "doc_id", source_col: str = "source", seed: int = 0
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the row's place in its shard without gaps.

    All columns are kept; ``shard`` and ``slot`` replace columns of these
    names. Rows without a source form a source of their own. The result
    depends on the rows and the seed only, not on how they are partitioned.
    Rows that are equal in every column share their shuffle position and take
    neighbouring ranks. No rows give no shards.
    """
    rows = rows.drop("shard", "slot")
    n = rows.count()
    cells = n // CELL_ROWS + 1
    shuffled = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)
    work = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(source_col).alias("source"), shuffled.alias("shuffled")
    ).withColumn("cell", (F.col("shuffled") / F.lit(2.0**63) * cells).cast("long"))
    ranked = _number(work, ["source"], "cell", [F.col("shuffled"), F.xxhash64("row")], "rank")
    ranked = ranked.withColumn("fraction", (F.col("rank") - 0.5) / F.col("_all")).select(
        "row", "source", "fraction", (F.col("fraction") * cells).cast("long").alias("cell")
    )
    placed = _number(ranked.withColumn("whole", F.lit(0)), ["whole"], "cell", [F.col("fraction"), F.col("source")], "place")
    at = F.col("place") - 1
    shard = F.expr(f"(place - 1) * {n_shards} div {max(n, 1)}")
    first = F.expr(f"(shard * {n} + {n_shards - 1}) div {n_shards}")
    return placed.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (at - first).alias("slot"))
