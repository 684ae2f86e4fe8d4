"""Price indices over matched items: how much the same goods cost now and before.

An item only counts where it is priced in both periods, and each item counts
once whatever it costs, since the mean of the ratios is geometric. So neither
new items nor a changed mix moves an index, and prices that return to an
earlier level bring it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _matched(obs: DataFrame, by: list[str], item: str, price: str, period: str) -> DataFrame:
    """Items compared with their own previous period, summed over those that share it.

    Rows ``(by..., period, _before, _n, _logs)``: ``_before`` is the period in
    which ``_n`` items were priced last, null for items not priced earlier. There are
    no more rows than pairs of periods in a series.
    """
    own = Window.partitionBy(*by, item).orderBy(period)
    cells = obs.groupBy(*by, period, item).agg(F.avg(price).alias("_price"))
    change = F.log(F.col("_price") / F.lag("_price").over(own))
    cells = cells.select(*by, period, F.lag(period).over(own).alias("_before"), change.alias("_log"))
    return cells.groupBy(*by, period, "_before").agg(F.count("_log").alias("_n"), F.sum("_log").alias("_logs"))


def chained_index(obs: DataFrame, by: list[str], item: str, price: str, date: str) -> DataFrame:
    """Monthly index of every series, chained from the mean relatives of its items' prices.

    ``by`` names the columns of a series; nulls in them are a value of their
    own. Rows ``(by..., month, n_items, relative, price_index)``, one for every
    month with observations. ``relative`` compares the items priced both in
    this month and in the series' previous row, and is null without any; the
    index then stays as it was. It is 100 in the first month.
    """
    matched = _matched(obs.withColumn("month", F.trunc(date, "month")), by, item, price, "month")
    number = F.year("month") * 12 + F.month("month")
    # Windows over months: a handful of rows in each series.
    earlier = Window.partitionBy(*by).orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    linked = matched.withColumn("_linked", F.col("_before") == F.max("month").over(earlier))
    months = linked.groupBy(*by, "month").agg(
        F.coalesce(F.sum(F.when(F.col("_linked"), F.col("_n"))), F.lit(0)).alias("n_items"),
        F.sum(F.when(F.col("_linked"), F.col("_logs"))).alias("_logs"),
    )
    change = F.when(F.col("n_items") > 0, F.col("_logs") / F.col("n_items"))
    so_far = Window.partitionBy(*by).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        *by, "month", "n_items", F.exp(change).alias("relative"),
        (100 * F.exp(F.sum(F.coalesce(change, F.lit(0.0))).over(so_far))).alias("price_index"),
    )


def yearly_inflation(obs: DataFrame, item: str, price: str, date: str) -> DataFrame:
    """Rise of prices over the year before in percent: ``(year, inflation)``, for years with comparable items.

    Compares each item's mean price of the year with that of the year before.
    """
    matched = _matched(obs.withColumn("year", F.year(date)), [], item, price, "year").where(F.col("_before") == F.col("year") - 1)
    return matched.select("year", (100 * (F.exp(F.col("_logs") / F.col("_n")) - 1)).alias("inflation"))
