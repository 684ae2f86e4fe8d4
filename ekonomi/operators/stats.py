"""Summary statistics, correlations, histograms and grouped series.

Everything here is an aggregation that combines partially on each executor
before the shuffle. Exact quantiles avoid holding a whole group in one task:
distinct values are counted, then sorted globally, and the order statistics
that the interpolation needs are found by running totals of the counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .ordering import null_safe_join, running_total


def quarterly_volume(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per tenure and calendar quarter: the first trading date and the total volume.

    The sum ignores nulls and is 0 when every volume of a group is null.
    """
    by = by or ["tenure"]
    return df.groupBy(*by, F.trunc("trading_date", "quarter").alias("quarter")).agg(
        F.min("trading_date").alias("first_trading_date"),
        F.coalesce(F.sum("tot_vol"), F.lit(0.0)).cast("double").alias("total_volume"),
    )


def _pair_r(x: str, y: str, alias: str) -> list[Column]:
    """Aggregates giving the Pearson r of x and y over rows where both are set."""
    return [
        F.regr_count(y, x).alias(f"{alias}_n"),
        F.regr_sxx(y, x).alias(f"{alias}_sxx"),
        F.regr_syy(y, x).alias(f"{alias}_syy"),
        F.regr_sxy(y, x).alias(f"{alias}_sxy"),
    ]


def correlation_matrix(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, pairwise complete.

    One pass computes co-moments for each unordered pair (per ``by`` group);
    both orders are emitted from the same value, so r(x, y) == r(y, x). r is
    null when fewer than two rows have both values or either is constant.
    The diagonal is 1 wherever it is defined.
    """
    by = by or []
    aggs: list[Column] = []
    pairs = []
    for i, x in enumerate(cols):
        for j in range(i, len(cols)):
            y = cols[j]
            alias = f"p{i}_{j}"
            aggs += _pair_r(x, y, alias)
            pairs.append((i, j, alias))
    moments = df.groupBy(*by).agg(*aggs)
    entries = []
    for i, j, alias in pairs:
        n, sxx, syy, sxy = (F.col(f"{alias}_{s}") for s in ("n", "sxx", "syy", "sxy"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        if i == j:
            r = F.when(defined, F.lit(1.0))
        else:
            r = F.when(defined, sxy / F.sqrt(sxx * syy))
            r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
        entries.append(F.struct(F.lit(cols[i]).alias("x"), F.lit(cols[j]).alias("y"), r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("x"), F.lit(cols[i]).alias("y"), r.alias("r")))
    return moments.select(*by, F.inline(F.array(*entries)))


def _melt(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """Long form (by..., measure, value) of numeric columns, nulls dropped."""
    stacked = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(*by, F.inline(stacked)).where(F.col("value").isNotNull() & ~F.isnan("value"))


def _quantile(q: float) -> Column:
    """The q-quantile of a group whose distinct values ``_v`` occur ``_c`` times after ``_k`` smaller ones, ``_n`` in all."""
    at = (F.col("_n") - 1) * F.lit(q)

    def value_at(place: Column) -> Column:
        return F.max(F.when((F.col("_k") <= place) & (place < F.col("_k") + F.col("_c")), F.col("_v")))

    low, high = value_at(F.floor(at)), value_at(F.ceil(at))
    return low + (high - low) * F.first(at - F.floor(at))


def _value_summary(df: DataFrame, keys: list[str], value: str, aggs: list[Column], times: str | None = None) -> DataFrame:
    """``aggs`` over each group's distinct values, which come with their count, place and the group's size and mean.

    Equal values are counted before anything is sorted, so the sort and all
    that follows handle each value of a group once. Places come from a global
    running total; no group is ever gathered in one task. A row counts as often
    as its column ``times`` says, once by default.
    """
    values = df.select(*keys, F.col(value).alias("_v"), (F.col(times) if times else F.lit(1)).alias("_c")).where(F.col("_v").isNotNull())
    counted = values.groupBy(*keys, "_v").agg(F.sum("_c").alias("_c"))
    order = [F.col(c).asc_nulls_first() for c in keys] + [F.col("_v").asc()]
    placed = running_total(counted, order, "_c", "_before")
    groups = placed.groupBy(*keys).agg(
        F.min("_before").alias("_start"), F.sum("_c").alias("_n"), (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("_mean")
    )
    placed = null_safe_join(placed, groups, keys).withColumn("_k", F.col("_before") - F.col("_start"))
    return placed.groupBy(*keys).agg(*aggs)


def exact_quantiles(df: DataFrame, by: list[str], value: str, qs: list[float], times: str | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics, per group.

    The q-quantile of n sorted values sits at 0-based position (n - 1) * q,
    interpolated between its floor and ceiling neighbours. A row counts as often
    as its column ``times`` says, once by default.
    """
    keys = by or ["_all"]
    if not by:
        df = df.withColumn("_all", F.lit(0))
    return _value_summary(df, keys, value, [_quantile(q).alias(f"q{q}") for q in qs], times).drop("_all")


def describe_columns(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and max.

    One row per measure (and ``by`` group), over the measure's non-null values.
    Standard deviation is null for fewer than two values.
    """
    by = by or []
    keys, n = by + ["measure"], F.first("_n")
    squares = F.sum(F.col("_c") * F.pow(F.col("_v") - F.col("_mean"), F.lit(2)))
    out = _value_summary(_melt(df, cols, by), keys, "value", [
        n.alias("n"), F.first("_mean").alias("mean"), F.when(n > 1, F.sqrt(squares / (n - 1))).alias("std"), F.min("_v").alias("min_value"),
        _quantile(0.25).alias("q25"), _quantile(0.5).alias("q50"), _quantile(0.75).alias("q75"), F.max("_v").alias("max_value"),
    ])
    if not by:
        # Every requested measure gets a row, with n = 0 when it has no values.
        wanted = df.sparkSession.createDataFrame([(c,) for c in cols], "measure string")
        out = wanted.join(out, "measure", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return out.select(*keys, "n", "mean", "std", "min_value", "q25", "q50", "q75", "max_value")


def equal_bins(value: Column, lo: float, width: float, n_bins: int) -> Column:
    """Zero-based bin of ``value`` for edges lo, lo + width, ...; the last bin is closed."""
    return F.least(F.floor((value - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(n_bins - 1))


def histogram_2d(
    df: DataFrame, x: str, y: str, x_edges: tuple[float, float, int], y_edges: tuple[float, float, int]
) -> DataFrame:
    """Counts on a fixed grid; edges are (low, high, bins). Out-of-range and null rows drop.

    Bins are [lo, hi); the last bin of each axis also holds its upper edge.
    Every cell is returned, empty ones with n = 0.
    """
    (xl, xh, xn), (yl, yh, yn) = x_edges, y_edges
    xw, yw = (xh - xl) / xn, (yh - yl) / yn
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    inside = xs.between(xl, xh) & ys.between(yl, yh)
    counts = (
        df.where(inside)
        .select(equal_bins(xs, xl, xw, xn).alias("x_bin"), equal_bins(ys, yl, yw, yn).alias("y_bin"))
        .groupBy("x_bin", "y_bin")
        .count()
    )
    grid = df.sparkSession.range(xn * yn).select(
        (F.col("id") / yn).cast("int").alias("x_bin"), (F.col("id") % yn).cast("int").alias("y_bin")
    )
    return (
        grid.join(counts, ["x_bin", "y_bin"], "left")
        .select("x_bin", "y_bin", F.coalesce("count", F.lit(0)).cast("long").alias("n"))
    )


def histogram_1d(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between the minimum and maximum of ``col`` (non-null, non-NaN).

    When every value is equal the range widens to value +- 0.5. Equal values
    are counted once and kept; the two bounds, which reach the driver, and the
    bins both come from these counts, so ``df`` is computed once. Every bin is
    returned, empty ones with n = 0; with no values the bins have null edges.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    shared_dir(df.sparkSession)
    vals = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    lo0, hi0 = vals.agg(F.min("v"), F.max("v")).first()
    edges = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo0 is None:
        null = F.lit(None).cast("double")
        return edges.select("bin", null.alias("lo"), null.alias("hi"), F.lit(0).cast("long").alias("n"))
    if lo0 == hi0:
        lo0, hi0 = lo0 - 0.5, hi0 + 0.5
    lo, width = F.lit(lo0), (F.lit(hi0) - F.lit(lo0)) / F.lit(bins)
    binned = vals.select(F.least(F.floor((F.col("v") - lo) / width).cast("int"), F.lit(bins - 1)).alias("bin"), "c")
    counts = binned.groupBy("bin").agg(F.sum("c").alias("count"))
    edge_lo = lo + F.col("bin") * width
    return edges.join(counts, "bin", "left").select(
        "bin",
        edge_lo.alias("lo"),
        (edge_lo + width).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("n"),
    )


def series_by_group(df: DataFrame, x: str, y: str, hue: str, mean_name: str | None = None) -> DataFrame:
    """Mean of ``y`` per (``x``, ``hue``) and the group's row count: the data of a line chart."""
    return df.groupBy(x, hue).agg(
        F.avg(y).alias(mean_name or f"mean_{y}"), F.count(F.lit(1)).alias("n_quotes")
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` with the number of rows carrying each."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))


def approx_quantiles(
    df: DataFrame, by: list[str], value: str, qs: list[float], rank_error: float = 0.01
) -> DataFrame:
    """Approximate quantiles per group with a bounded rank error, plus the exact count.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot group
    costs memory bounded by the accuracy, not by its size.
    """
    accuracy = max(100, int(math.ceil(10.0 / rank_error)))
    q = F.percentile_approx(value, list(qs), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*by, "n", *[F.col("_q")[i].alias(f"q{int(round(p * 100))}") for i, p in enumerate(qs)])
