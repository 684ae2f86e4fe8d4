"""Retail prices: landed files, incremental ingest, lookups and price statistics.

Landed price files are held in one landing table, one row per row of a
source file, tagged with the file's name (``src_file``) and the row's place
in it (``src_pos``). Monthly files are named ``prices_YYYY-MM.parquet`` and
annual backfill files ``prices_annual_YYYY.parquet``. Filters on the file
name push down into the Parquet scan, so reading a few months does not read
the whole landing table.

The ingest keeps ``price_records`` current: it reads the stored mark, picks
the pending months whose files exist, keeps the first row per (date,
premise, item) in file order, skips keys already stored, appends the rest
partitioned by month, and only then appends the new mark. A rerun after a
crash therefore adds exactly the rows that are missing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, iso_text, month_start, utc_date, utc_midnight
from ..functions.text import norm_lower, norm_upper
from ..operators.cleaning import clean_lookup, dedup_first_by_file
from ..operators.filters import after_watermark
from ..operators.incremental import current_mark, pending_months as pending_months_of, watermark_status as status_of
from ..operators.indices import chained_index
from ..operators.joins import broadcast_if_small
from ..operators.stats import approx_quantiles, describe_columns, exact_quantiles, histogram_1d
from ..session import shared_dir, work_dir
from ..sinks.tables import (
    read_declared,
    INGEST_MARKS,
    PRICE_ITEMS,
    PRICE_PREMISES,
    PRICE_RECORDS,
    LoadReport,
    Partitioning,
    TableSpec,
    table_exists,
    write_table,
)
from ..sources import tables

TARGET_TABLE = "price_records"
ANNUAL_PREFIX = "prices_annual_"
KEYS = ["date", "premise_code", "item_code"]
LANDING_COLUMNS = ["src_file", "src_pos", "date", "premise_code", "item_code", "price"]


def monthly_file(month: dt.date) -> str:
    """Name of a month's landed price file."""
    return f"prices_{month:%Y-%m}.parquet"


def month_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of every month from ``start``'s month to ``end``'s, both included."""
    m, last, out = start.replace(day=1), end.replace(day=1), []
    while m <= last:
        out.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def file_month(src_file) -> F.Column:
    """The month a monthly file is named for (null for other files)."""
    ym = F.regexp_extract(src_file, r"^prices_([0-9]{4}-[0-9]{2})\.parquet$", 1)
    return F.when(ym != "", F.concat(ym, F.lit("-01")).try_cast("date"))


# ---------------------------------------------------------------- landing reads


def annual_rows(landing: DataFrame) -> DataFrame:
    """Rows of the annual backfill files (name prefix pushes into the scan)."""
    return landing.where(F.col("src_file").startswith(ANNUAL_PREFIX))


def available_files(landing: DataFrame, names: list[str]) -> list[str]:
    """Which of ``names`` have rows in the landing table (an In filter on the scan)."""
    if not names:
        return []
    found = landing.where(F.col("src_file").isin(names)).select("src_file").distinct().collect()
    return sorted(r.src_file for r in found)


@dataclass
class IngestPlan:
    """What one ingest run will read: the mark, pending months, files present and the first gap."""
    table: str
    today: dt.date
    mark: dt.date | None
    months: list[dt.date] = field(default_factory=list)
    available: list[str] = field(default_factory=list)
    gap: dt.date | None = None

    @property
    def up_to_date(self) -> bool:
        return self.mark is None or self.mark >= self.today


def plan_ingest(landing: DataFrame, marks: DataFrame, today: dt.date | str, table: str = TARGET_TABLE) -> IngestPlan:
    """Read the mark and work out the pending months, the files present and the first gap."""
    today = as_date(today)
    mark = current_mark(marks, table)
    plan = IngestPlan(table, today, mark)
    if plan.up_to_date:
        return plan
    plan.months = month_range(mark, today)
    names = [monthly_file(m) for m in plan.months]
    plan.available = available_files(landing, names)
    missing = [m for m, n in zip(plan.months, names) if n not in set(plan.available)]
    plan.gap = missing[0] if missing else None
    return plan


def candidate_rows(landing: DataFrame, plan: IngestPlan) -> DataFrame:
    """Rows of the available pending files dated strictly after the mark."""
    return after_watermark(landing.where(F.col("src_file").isin(plan.available)), plan.mark)


def first_in_file_order(rows: DataFrame) -> DataFrame:
    """One row per (date, premise, item): the first by file name, then position.

    All days of an item at a premise end in one task.
    """
    return dedup_first_by_file(rows, KEYS, "src_file", "src_pos", ["price"], ["premise_code", "item_code"])


@dataclass
class IngestResult:
    """The outcome of one ingest run: its plan, the new mark and the load report."""
    plan: IngestPlan
    new_mark: dt.date | None
    report: LoadReport | None

    @property
    def rows_loaded(self) -> int:
        return self.report.rows_loaded if self.report else 0


def append_new_rows(candidates: DataFrame, plan: IngestPlan, target_path: str) -> LoadReport:
    """Append the candidates whose keys are not stored yet; observe count, dates and mark.

    Only target partitions from the mark's month on are read for the key check.
    The mark candidate is the latest date among all first-in-file-order rows
    from files before the first missing month, stored now or by an earlier
    attempt that stopped before writing its mark, so a rerun after such a stop
    ends with the mark of one uninterrupted run.
    """
    spark = candidates.sparkSession
    # A key's first row comes from the earliest of its files, so dropping repeats can't change this date.
    before_gap = F.lit(True) if plan.gap is None else file_month(F.col("src_file")) < F.lit(plan.gap)
    mark_candidate = candidates.where(before_gap).agg(F.max("date")).first()[0]
    first = first_in_file_order(candidates).withColumn("day", F.col("date")).withColumn("date", utc_midnight("date"))
    if table_exists(spark, target_path):
        stored = spark.read.parquet(target_path).where(F.col("month") >= F.lit(plan.mark.replace(day=1)))
        first = first.join(stored.select(*KEYS), KEYS, "left_anti")
    report = write_table(first, PRICE_RECORDS, target_path, "append", "day")
    report.extra["mark_candidate"] = mark_candidate
    return report


def next_mark(plan: IngestPlan, report: LoadReport | None) -> dt.date | None:
    """The latest loaded date from files before the first missing month; never moves back."""
    candidate = report.extra.get("mark_candidate") if report else None
    if candidate is None:
        return plan.mark
    return max(plan.mark, candidate) if plan.mark else candidate


def append_mark(spark: SparkSession, marks_path: str, table: str, mark: dt.date) -> None:
    """Append one mark row to the state table (only after the rows it covers are stored)."""
    row = spark.createDataFrame([(table, mark.isoformat())], INGEST_MARKS.schema)
    write_table(row, INGEST_MARKS, marks_path, "append")


def run_price_ingest(
    spark: SparkSession,
    landing: DataFrame,
    marks_path: str,
    target_path: str,
    today: dt.date | str,
    table: str = TARGET_TABLE,
) -> IngestResult:
    """Load new price rows into ``target_path`` and append the new mark to ``marks_path``.

    Stops without writing when the mark is on or after today. The mark is
    appended only after the rows are stored, so a crash in between is
    repaired by the next run, which skips the keys already stored.
    """
    plan = plan_ingest(landing, spark.read.parquet(marks_path), today, table)
    if plan.up_to_date:
        return IngestResult(plan, plan.mark, None)
    report = None
    if plan.available:
        report = append_new_rows(candidate_rows(landing, plan), plan, target_path)
    mark = next_mark(plan, report)
    if mark != plan.mark:
        append_mark(spark, marks_path, table, mark)
    return IngestResult(plan, mark, report)


def init_state(spark: SparkSession, tables_dir: str, state_dir: str) -> str:
    """Start a writable ingest state table from the delivered marks; returns its path."""
    marks_path = f"{state_dir}/ingest_marks"
    write_table(tables.ingest_marks(spark, tables_dir), INGEST_MARKS, marks_path, "error")
    return marks_path


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Stored price records with the declared columns (empty when nothing is stored)."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], PRICE_RECORDS.struct)
    return spark.read.parquet(path).select(*PRICE_RECORDS.columns)


def ingest_into_new_state(spark: SparkSession, tables_dir: str, today) -> tuple[IngestResult, str, str]:
    """One ingest run into an empty price_records, with state started from the delivered marks.

    Returns the result and the paths of the target table and the state table.
    """
    state = work_dir(spark, "price_ingest")
    marks_path = init_state(spark, tables_dir, state)
    target = f"{state}/price_records"
    result = run_price_ingest(spark, tables.price_landing(spark, tables_dir), marks_path, target, today)
    return result, target, marks_path


# ---------------------------------------------------------------- ingest reports


def ingest_prices(spark: SparkSession, tables_dir: str, today: dt.date | str) -> DataFrame:
    """Run the ingest into an empty price_records and return what it stored."""
    _, target, _ = ingest_into_new_state(spark, tables_dir, today)
    return read_records(spark, target)


def load_audit(spark: SparkSession, tables_dir: str, today: dt.date | str) -> DataFrame:
    """Rows added by one ingest run, with the first, last and number of dates covered."""
    result, _, _ = ingest_into_new_state(spark, tables_dir, today)
    return audit_frame(spark, result.report)


def audit_frame(spark: SparkSession, report: LoadReport | None) -> DataFrame:
    """A load report as a one-row DataFrame."""
    rows = report.rows_loaded if report else 0
    first = report.first if report and rows else None
    last = report.last if report and rows else None
    n_dates = report.n_dates if report and rows else None
    return spark.createDataFrame(
        [(rows, first, last, n_dates)], "rows_loaded bigint, first_date date, last_date date, n_dates bigint"
    )


def advance_watermark(spark: SparkSession, tables_dir: str, today: dt.date | str) -> DataFrame:
    """The mark appended by one ingest run, read back from the state table."""
    result, _, marks_path = ingest_into_new_state(spark, tables_dir, today)
    table = result.plan.table
    marks = spark.read.parquet(marks_path).where(F.col("tablename") == table)
    return marks.agg(F.max(F.col("latest_date").try_cast("date")).alias("m")).select(
        F.lit(table).alias("tablename"), iso_text("m").alias("latest_date")
    )


def watermark_status(
    spark: SparkSession, tables_dir: str, today: dt.date | str, table: str = TARGET_TABLE
) -> DataFrame:
    """The stored mark of ``table`` and whether it is up to date on ``today``."""
    return status_of(tables.ingest_marks(spark, tables_dir), table, today)


def pending_months(
    spark: SparkSession, tables_dir: str, today: dt.date | str, table: str = TARGET_TABLE
) -> DataFrame:
    """Months from the mark's to today's with their file names and availability."""
    landing = tables.price_landing(spark, tables_dir)
    return pending_months_of(tables.ingest_marks(spark, tables_dir), table, today, landing)


def read_available_months(
    spark: SparkSession, tables_dir: str, today: dt.date | str, table: str = TARGET_TABLE
) -> DataFrame:
    """Rows of every pending month's file that exists, unfiltered by date.

    Pending months run from the mark's month to today's; none when the mark
    is null or after today.
    """
    landing = tables.price_landing(spark, tables_dir)
    today = as_date(today)
    mark = current_mark(tables.ingest_marks(spark, tables_dir), table)
    months = month_range(mark, today) if mark is not None and mark <= today else []
    names = available_files(landing, [monthly_file(m) for m in months])
    return landing.where(F.col("src_file").isin(names))


def prices_after_mark(
    spark: SparkSession, tables_dir: str, today: dt.date | str, table: str = TARGET_TABLE
) -> DataFrame:
    """Rows of the available pending files dated strictly after the mark."""
    landing = tables.price_landing(spark, tables_dir)
    mark = current_mark(tables.ingest_marks(spark, tables_dir), table)
    rows = read_available_months(spark, tables_dir, today, table)
    return after_watermark(rows, mark) if mark is not None else rows.where(F.lit(False))


def read_annual_price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the annual backfill files, found by name prefix in one scan."""
    return annual_rows(tables.price_landing(spark, tables_dir))


def dedup_first_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (date, premise, item) over all landed files: the first in file order."""
    first = first_in_file_order(tables.price_landing(spark, tables_dir))
    return first.select("date", "premise_code", "item_code", "price", "src_file", "src_pos")


# ---------------------------------------------------------------- bulk loads and writes


def as_records(rows: DataFrame) -> DataFrame:
    """Landing rows in the price_records shape: the date as 00:00 UTC."""
    return rows.select("src_file", utc_midnight("date").alias("date"), "premise_code", "item_code", "price",
                       F.col("date").alias("day"))


def load_annual_files(spark: SparkSession, landing: DataFrame, target: str) -> LoadReport:
    """Backfill every row of the annual files into price_records; ``extra["per_file"]`` counts the rows of each file."""
    rows = annual_rows(landing)
    report = write_table(as_records(rows), PRICE_RECORDS, target, "append", "day")
    report.extra = {"per_file": {r["src_file"]: r["count"] for r in rows.groupBy("src_file").count().collect()}}
    return report


def bulk_load_prices(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Backfill every annual-file row into price_records and read the table back."""
    target = target or f"{work_dir(spark, 'price_backfill')}/price_records"
    load_annual_files(spark, tables.price_landing(spark, tables_dir), target)
    return read_records(spark, target)


def write_month_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill into a month-partitioned table, then describe each partition as read back."""
    target = f"{work_dir(spark, 'price_backfill')}/price_records"
    load_annual_files(spark, tables.price_landing(spark, tables_dir), target)
    stored = read_declared(spark, PRICE_RECORDS, target)
    return stored.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(utc_date("date")).alias("min_date"),
        F.max(utc_date("date")).alias("max_date"),
    )


PRICE_RANGES = TableSpec(
    "price_landing_by_premise_range",
    "src_file string, src_pos bigint, date date, premise_code bigint, item_code bigint, price double",
    Partitioning("RANGE", "premise_code", 1000),
)


def write_range_partitioned(spark: SparkSession, tables_dir: str, interval: int = 1000) -> DataFrame:
    """Write landed rows partitioned by fixed-width premise_code ranges; count each range."""
    spec = TableSpec(PRICE_RANGES.name, PRICE_RANGES.schema, Partitioning("RANGE", "premise_code", interval))
    target = f"{work_dir(spark, 'price_ranges')}/prices"
    write_table(tables.price_landing(spark, tables_dir), spec, target, "append")
    stored = spark.read.parquet(target)
    return stored.groupBy(F.col("range_start").cast("long").alias("range_start")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def write_bounded_files(spark: SparkSession, tables_dir: str, max_rows: int = 1_000_000) -> DataFrame:
    """Write the backfill rows as files of at most ``max_rows`` rows; rows per file read back."""
    spec = TableSpec("price_records_files", PRICE_RECORDS.schema, None, max_rows)
    target = f"{work_dir(spark, 'price_files')}/prices"
    write_table(as_records(annual_rows(tables.price_landing(spark, tables_dir))), spec, target, "append")
    stored = spark.read.parquet(target)
    return stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("n_rows"))


def write_declared_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the item table, write again with 'ignore' (no change), then 'append'."""
    items = tables.price_items(spark, tables_dir)
    target = f"{work_dir(spark, 'declared')}/price_items"
    write_table(items, PRICE_ITEMS, target, "error")
    write_table(items, PRICE_ITEMS, target, "ignore")
    write_table(items, PRICE_ITEMS, target, "append")
    return spark.read.parquet(target).select(*PRICE_ITEMS.columns)


def bulk_load_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the item lookup as delivered into its declared table and read it back."""
    target = f"{work_dir(spark, 'lookups')}/price_items"
    write_table(tables.price_items(spark, tables_dir), PRICE_ITEMS, target, "append")
    return spark.read.parquet(target).select(*PRICE_ITEMS.columns)


def clean_premises(premises: DataFrame) -> DataFrame:
    """Premise rows with a code, the code stored as a 64-bit integer."""
    return clean_lookup(premises, "premise_code", "long")


def bulk_load_premises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop premise rows without a code, store the code as an integer, read back."""
    target = f"{work_dir(spark, 'lookups')}/price_premises"
    write_table(clean_premises(tables.price_premises(spark, tables_dir)), PRICE_PREMISES, target, "append")
    return spark.read.parquet(target).select(*PRICE_PREMISES.columns)


# ---------------------------------------------------------------- enrichment and statistics


def enrich(prices: DataFrame, items: DataFrame, premises: DataFrame) -> DataFrame:
    """Attach item and premise attributes; unmatched rows keep nulls.

    Lookups are deduplicated first and broadcast after a size check, which
    also keeps a store holding a large share of rows from skewing a shuffle.
    """
    items = items.distinct()
    prem = clean_premises(premises).distinct()
    out = prices.join(broadcast_if_small(items), "item_code", "left")
    out = out.join(broadcast_if_small(prem), "premise_code", "left")
    return out


def enrich_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed price row with its item and premise attributes."""
    landing = tables.price_landing(spark, tables_dir)
    out = enrich(landing, tables.price_items(spark, tables_dir), tables.price_premises(spark, tables_dir))
    return out.select(
        *LANDING_COLUMNS, "item", "unit", "item_group", "item_category",
        "premise", "address", "premise_type", "state", "district",
    )


def store_states(premises: DataFrame) -> DataFrame:
    """The states of every store, upper-cased and trimmed; a store can have several."""
    states = clean_premises(premises).select("premise_code", norm_upper("state").alias("state"))
    return states.where(F.col("state").isNotNull()).distinct()


def item_groups(items: DataFrame) -> DataFrame:
    """The group of every item, lower-cased and trimmed."""
    return items.select("item_code", norm_lower("item_group").alias("item_group")).distinct()


def positive_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-in-file-order observations with a price above zero."""
    price = F.col("price")
    return dedup_first_prices(spark, tables_dir).where((price > 0) & ~F.isnan(price))


def deduped_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-in-file-order observations that carry a price."""
    return dedup_first_prices(spark, tables_dir).where(F.col("price").isNotNull())


def item_price_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per month, item and state; state names compared trimmed and upper-cased.

    Every premise's month is summed up first, where its observations already are.
    """
    obs = deduped_prices(spark, tables_dir)
    months = obs.groupBy("premise_code", "item_code", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("total")
    )
    states = store_states(tables.price_premises(spark, tables_dir))
    joined = months.join(broadcast_if_small(states), "premise_code", "left")
    return joined.groupBy("month", "item_code", "state").agg(
        F.sum("n").alias("n_obs"),
        F.count("premise_code").alias("n_premises"),
        (F.sum("total") / F.sum("n")).alias("mean_price"),
    )


def price_describe_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics per item group (trimmed, lower-cased); unknown items fall in null."""
    groups = item_groups(tables.price_items(spark, tables_dir))
    obs = deduped_prices(spark, tables_dir).join(broadcast_if_small(groups), "item_code", "left")
    d = describe_columns(obs, ["price"], ["item_group"])
    return d.select(
        "item_group", "n", "mean", "std", F.col("min_value").alias("min_price"), "q25", "q50", "q75",
        F.col("max_value").alias("max_price"),
    )


def price_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of deduplicated prices between their minimum and maximum."""
    return histogram_1d(dedup_first_prices(spark, tables_dir), "price", bins)


def approx_price_quartiles(spark: SparkSession, tables_dir: str, rank_error: float = 0.01) -> DataFrame:
    """Quartiles per item within a 1% rank error, from mergeable sketches."""
    return approx_quantiles(deduped_prices(spark, tables_dir), ["item_code"], "price", [0.25, 0.5, 0.75], rank_error)


def price_index_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly consumer price index of every state and item group, 100 in its first month."""
    states = broadcast_if_small(store_states(tables.price_premises(spark, tables_dir)))
    groups = broadcast_if_small(item_groups(tables.price_items(spark, tables_dir)))
    obs = positive_prices(spark, tables_dir).join(states, "premise_code", "left").join(groups, "item_code", "left")
    return chained_index(obs, ["state", "item_group"], "item_code", "price", "date")


def latest_store_prices(obs: DataFrame) -> DataFrame:
    """Every store's latest price of each item, with its date."""
    return obs.groupBy("item_code", "premise_code").agg(
        F.max_by("price", "date").alias("price"), F.max("date").alias("price_date")
    )


def cheapest_stores(latest: DataFrame, premises: DataFrame, count: int) -> DataFrame:
    """The ``count`` cheapest stores for every item in every state, equal prices by the smaller code.

    A store competes in each of its states; one without a state is left out.
    Each task keeps only its own cheapest stores before rows are shuffled, so
    an item sold everywhere doesn't gather in one place.
    """
    names = clean_premises(premises).groupBy("premise_code").agg(F.min("premise").alias("premise"))
    stores = store_states(premises).join(names, "premise_code")
    place = Window.partitionBy("item_code", "state").orderBy("price", "premise_code")
    ranked = latest.join(broadcast_if_small(stores), "premise_code").withColumn("position", F.row_number().over(place))
    return ranked.where(F.col("position") <= count).select(
        "item_code", "state", "position", "premise_code", "premise", "price", "price_date"
    )


def cheapest_premises(
    spark: SparkSession, tables_dir: str, month: dt.date = dt.date(2026, 12, 1), count: int = 3
) -> DataFrame:
    """Where to buy: the cheapest stores for every item and state by their latest price of ``month``."""
    # Plain bounds, so that the scan reads this month only.
    days = F.col("date").between(F.lit(month), F.last_day(F.lit(month)))
    obs = positive_prices(spark, tables_dir).where(days)
    return cheapest_stores(latest_store_prices(obs), tables.price_premises(spark, tables_dir), count)


# ---------------------------------------------------------------- data quality and bulk load


def price_anomalies(obs: DataFrame, factor: float = 50.0) -> DataFrame:
    """Per item: observations, missing and zero prices, the median price and how many
    prices exceed ``factor`` times that median (such as prices entered 100x too large).

    Equal prices of an item are counted once and kept; the exact medians and
    all counts come from these, so ``obs`` is computed once and a very common
    item is never gathered into one task.
    """
    shared_dir(obs.sparkSession)
    prices = obs.groupBy("item_code", "price").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    medians = exact_quantiles(prices.where(F.col("price") > 0), ["item_code"], "price", [0.5], "n").withColumnRenamed(
        "q0.5", "median_price"
    )
    price = F.col("price")

    def observations(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        prices.join(broadcast_if_small(medians), "item_code", "left")
        .groupBy("item_code")
        .agg(
            F.sum("n").alias("n_obs"),
            observations(price.isNull()).alias("n_missing"),
            observations(price == 0).alias("n_zero"),
            F.max("median_price").alias("median_price"),
            observations(price > F.col("median_price") * factor).alias("n_extreme"),
        )
    )


def price_quality_report(spark: SparkSession, tables_dir: str, factor: float = 50.0) -> DataFrame:
    """Missing, zero and outsized prices per item over first-in-file-order observations."""
    return price_anomalies(dedup_first_prices(spark, tables_dir), factor)


def bulk_load_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-time backfill of every declared table, with rows loaded per table.

    Loads fund returns, both bond tables (maturity date built from month and
    year), the item and premise lookups and the annual price files into
    declared tables under ``out_dir``.
    """
    from . import bonds, funds

    out_dir = out_dir or work_dir(spark, "bulk_load")
    landing = tables.price_landing(spark, tables_dir)
    reports: list[LoadReport] = []
    fund_report = funds.load_fund_returns(
        funds.fund_rows(funds.read_fund_envelopes(spark, tables_dir)), f"{out_dir}/fund_returns"
    )
    reports.append(fund_report)
    typed = bonds.cast_quotes(bonds.distinct_records(bonds.decoded_responses(tables.bond_responses(spark, tables_dir))))
    loaded = bonds.load_bond_tables(typed, f"{out_dir}/bonds_gii", f"{out_dir}/bonds_mgs")
    reports += [loaded.gii, loaded.mgs]
    reports.append(write_table(tables.price_items(spark, tables_dir), PRICE_ITEMS, f"{out_dir}/price_items", "append"))
    reports.append(write_table(
        clean_premises(tables.price_premises(spark, tables_dir)), PRICE_PREMISES, f"{out_dir}/price_premises", "append"
    ))
    price_report = load_annual_files(spark, landing, f"{out_dir}/price_records")
    reports.append(price_report)
    rows = [(r.table, r.rows_loaded, _as_day(r.first), _as_day(r.last)) for r in reports]
    return spark.createDataFrame(rows, "table string, rows_loaded bigint, first_date date, last_date date")


def _as_day(value):
    if isinstance(value, dt.datetime):
        return value.date()
    return value


# ---------------------------------------------------------------- reconciliation


class StoredRowsDiffer(RuntimeError):
    """A load stored another number of rows than its input accounts for."""


def file_outcomes(landing: DataFrame, plan: IngestPlan) -> DataFrame:
    """What becomes of every landed row, counted for each file.

    A row is loaded, not due (its file is neither annual nor that of a pending
    month), too old (dated on or before the mark) or a repeat of a key that an
    annual file or an earlier row holds. The four counts add up to the rows landed.
    """
    name, pending = F.col("src_file"), [] if plan.up_to_date else plan.available
    annual, due = name.startswith(ANNUAL_PREFIX), name.isin(pending)
    old = due & (F.col("date") <= F.lit(plan.mark))
    landed = landing.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count(F.when(~annual & ~due, 1)).alias("rows_not_due"),
        F.count(F.when(old, 1)).alias("rows_too_old"),
    )
    backfilled = annual_rows(landing)
    new = first_in_file_order(landing.where(due & ~old)).join(backfilled.select(*KEYS), KEYS, "left_anti")
    loaded = backfilled.select("src_file", "date").unionByName(new.select("src_file", "date")).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    both = landed.join(loaded, "src_file", "left").withColumn("rows_loaded", F.coalesce("rows_loaded", F.lit(0)))
    rest = F.col("rows_landed") - F.col("rows_loaded") - F.col("rows_not_due") - F.col("rows_too_old")
    return both.select(
        "src_file", "rows_landed", "rows_loaded", "rows_not_due", "rows_too_old", rest.alias("rows_repeated"), "first_date", "last_date"
    )


def reconcile_price_files(spark: SparkSession, tables_dir: str, today: dt.date | str) -> DataFrame:
    """Backfill and ingest into a new price_records, and account for every landed row.

    Fails if the table doesn't hold exactly the rows that count as loaded.
    """
    state = work_dir(spark, "price_reconciliation")
    target, landing = f"{state}/price_records", tables.price_landing(spark, tables_dir)
    marks_path = init_state(spark, tables_dir, state)
    load_annual_files(spark, landing, target)
    result = run_price_ingest(spark, landing, marks_path, target, today)
    outcome_path = f"{state}/outcomes"
    file_outcomes(landing, result.plan).write.parquet(outcome_path)
    outcomes = spark.read.parquet(outcome_path)
    expected, stored = outcomes.agg(F.sum("rows_loaded")).first()[0] or 0, read_records(spark, target).count()
    if expected != stored:
        raise StoredRowsDiffer(f"{stored} rows are stored, but {expected} landed rows count as loaded")
    return outcomes
