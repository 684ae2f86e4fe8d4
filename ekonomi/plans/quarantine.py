"""Strict typing of bond quotes: what can't be read is set aside, never turned into a missing value."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_decimal, parse_int, parse_iso_date
from ..session import work_dir
from ..sinks.tables import TableSpec, read_declared, write_table
from ..sources import tables
from ..sources.feed import QUOTE_FIELDS
from .bonds import NUMERIC_FIELDS, BondLoad, cast_quotes, decoded_responses, distinct_records, load_bond_tables

QUARANTINE = TableSpec(
    "quarantined_quotes", ", ".join(f"{c} string" for c in ["instrument", *QUOTE_FIELDS]) + ", bad_fields array<string>"
)


class UnreadableQuotes(ValueError):
    """A strict load met records whose text can't be read as declared."""


def bad_fields() -> Column:
    """Names of a record's fields that can't be read as their type, in column order.

    A maturity month or year must be there; elsewhere null is a missing value.
    The tenure is text, and only securities carry a coupon.
    """
    faults = {
        "trading_date": F.col("trading_date").isNotNull() & parse_iso_date("trading_date").isNull(),
        "maturity_month": parse_int("maturity_month").isNull(),
        "maturity_year": parse_int("maturity_year").isNull(),
        **{c: F.col(c).isNotNull() & parse_decimal(c).isNull() for c in NUMERIC_FIELDS},
    }
    faults["coupon"] = faults["coupon"] & (F.col("instrument") == "mgs")
    return F.array_compact(F.array(*[F.when(faults[c], F.lit(c)) for c in QUOTE_FIELDS if c in faults]))


@dataclass
class QuarantineReport:
    """What a load stored in the typed tables and what it set aside."""

    loaded: BondLoad
    quarantined: int


def load_quotes_strictly(records: DataFrame, out_dir: str, stop_at_fault: bool = False) -> QuarantineReport:
    """Load readable investment-issue and securities records into their typed tables, the others into quarantine.

    Each record goes to one of the two. With ``stop_at_fault`` a single
    unreadable record ends the load before anything is written to the tables.
    """
    spark = records.sparkSession
    checked_path = work_dir(spark, "checked_quotes")
    kept = records.where(F.col("instrument").isin("gii", "mgs")).withColumn("bad_fields", bad_fields())
    kept.write.parquet(checked_path)
    checked = spark.read.schema(kept.schema).parquet(checked_path)
    faulty = F.size("bad_fields") > 0
    if stop_at_fault:
        example = checked.where(faulty).first()
        if example is not None:
            raise UnreadableQuotes(f"can't read {', '.join(example['bad_fields'])} of {example.asDict()}")
    rejected = write_table(checked.where(faulty), QUARANTINE, f"{out_dir}/{QUARANTINE.name}")
    loaded = load_bond_tables(cast_quotes(checked.where(~faulty)), f"{out_dir}/bonds_gii", f"{out_dir}/bonds_mgs")
    return QuarantineReport(loaded, rejected.rows_loaded)


def quarantine_bond_quotes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the distinct stored quotes strictly and return the quarantined ones with their fields at fault."""
    out_dir = out_dir or work_dir(spark, "strict_bonds")
    load_quotes_strictly(distinct_records(decoded_responses(tables.bond_responses(spark, tables_dir))), out_dir)
    return read_declared(spark, QUARANTINE, f"{out_dir}/{QUARANTINE.name}")
