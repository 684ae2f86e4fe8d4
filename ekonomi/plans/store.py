"""Sets up the whole store: declared tables first, then their backfill, then the first price ingest."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sinks.tables import (
    BONDS_GII, BONDS_MGS, FUND_RETURNS, INGEST_MARKS, PRICE_ITEMS, PRICE_PREMISES, PRICE_RECORDS,
    LoadReport, TableSpec, create_table, write_table,
)
from ..sources import tables
from . import bonds, funds, prices

STORE = [PRICE_RECORDS, BONDS_GII, BONDS_MGS, PRICE_ITEMS, PRICE_PREMISES, FUND_RETURNS, INGEST_MARKS]


@dataclass
class StoreReport:
    """What a set-up did: which tables it created, what it loaded and how the ingest went.

    ``loads`` has a report for each table loaded; those of funds and prices
    also count the rows of each fund and file.
    """

    created: dict[str, bool]
    loads: list[LoadReport] = field(default_factory=list)
    ingest: prices.IngestResult | None = None


def create_store(spark: SparkSession, root: str) -> dict[str, bool]:
    """Create every declared table under ``root``; tells for each whether it is new. Existing ones stay as they are."""
    return {spec.name: create_table(spark, spec, f"{root}/{spec.name}") for spec in STORE}


def bootstrap(spark: SparkSession, tables_dir: str, root: str, today: dt.date | str) -> StoreReport:
    """Create the tables under ``root``, backfill those without rows and run the price ingest.

    Can be started again after a stop: tables that have rows aren't loaded a
    second time, and the ingest adds only keys that aren't stored.
    """
    report = StoreReport(create_store(spark, root))
    path = {spec.name: f"{root}/{spec.name}" for spec in STORE}

    def is_empty(spec: TableSpec) -> bool:
        return report.created[spec.name] or spark.read.parquet(path[spec.name]).isEmpty()

    def fill(spec: TableSpec, load: Callable[[str], LoadReport]) -> None:
        if is_empty(spec):
            report.loads.append(load(path[spec.name]))

    landing = tables.price_landing(spark, tables_dir)
    fill(PRICE_RECORDS, lambda to: prices.load_annual_files(spark, landing, to))
    if is_empty(BONDS_GII) or is_empty(BONDS_MGS):
        quotes = bonds.bond_table_rows(bonds.cast_bond_quotes(spark, tables_dir))
        for spec, code in ((BONDS_GII, "gii"), (BONDS_MGS, "mgs")):
            rows = quotes.where(F.col("instrument") == code)
            fill(spec, lambda to: write_table(rows, spec, to, audit_column="trading_date"))
    fill(PRICE_ITEMS, lambda to: write_table(tables.price_items(spark, tables_dir), PRICE_ITEMS, to))
    premises = prices.clean_premises(tables.price_premises(spark, tables_dir))
    fill(PRICE_PREMISES, lambda to: write_table(premises, PRICE_PREMISES, to))
    returns = funds.fund_rows(funds.read_fund_envelopes(spark, tables_dir))
    fill(FUND_RETURNS, lambda to: funds.load_fund_returns(returns, to))
    fill(INGEST_MARKS, lambda to: write_table(tables.ingest_marks(spark, tables_dir), INGEST_MARKS, to))
    report.ingest = prices.run_price_ingest(spark, landing, path[INGEST_MARKS.name], path[PRICE_RECORDS.name], today)
    return report


def store_contents(spark: SparkSession, root: str, specs: list[TableSpec]) -> DataFrame:
    """Rows in every table and partition: ``(table_name, partition_start, n_rows)``; a table without rows has one row with 0."""
    counts = []
    for spec in specs:
        part = spec.partitioning.name if spec.partitioning else None
        start = (F.col(part) if part else F.lit(None)).cast("date").alias("partition_start")
        rows = spark.read.parquet(f"{root}/{spec.name}").groupBy(start).agg(F.count(F.lit(1)).alias("n_rows"))
        counts.append(rows.select(F.lit(spec.name).alias("table_name"), "partition_start", "n_rows"))
    names = spark.createDataFrame([(spec.name,) for spec in specs], "table_name string")
    return names.join(reduce(DataFrame.unionByName, counts), "table_name", "left").select(
        "table_name", "partition_start", F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )


def bootstrap_store(spark: SparkSession, tables_dir: str, today: dt.date | str, root: str | None = None) -> DataFrame:
    """Set up a store from nothing and count what every table and partition then holds, ingest marks aside."""
    root = root or work_dir(spark, "store")
    bootstrap(spark, tables_dir, root, today)
    return store_contents(spark, root, [spec for spec in STORE if spec is not INGEST_MARKS])
