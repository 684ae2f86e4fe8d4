"""Declared tables and how rows are written to them.

A ``TableSpec`` names a table's columns and types and how it is partitioned:
by the hour, day, month or year of a time column (a derived partition
column holding the period's first instant), or by fixed-width ranges of an
integer column. Writes conform rows to the spec by column name, derive the
partition column, cap rows per file and observe what was written in the
same pass, so an audit needs no second scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.dates import utc_date

DEFAULT_MAX_ROWS_PER_FILE = 1_000_000

_TIME_UNITS = {"HOUR": "hour", "DAY": "day", "MONTH": "month", "YEAR": "year"}


@dataclass(frozen=True)
class Partitioning:
    """How a table is split on disk.

    ``kind`` is HOUR, DAY, MONTH or YEAR for time partitioning of ``column``,
    or RANGE for fixed-width ranges of an integer column. Any other kind
    means the table is not partitioned.
    """

    kind: str
    column: str
    interval: int = 0

    @property
    def name(self) -> str | None:
        if self.kind in _TIME_UNITS:
            return _TIME_UNITS[self.kind]
        if self.kind == "RANGE":
            return "range_start"
        return None

    def expr(self, column_type: str = "date") -> Column | None:
        """The partition value of a row; timestamps count in UTC whatever the session's zone."""
        c = F.col(self.column)
        if column_type == "timestamp" and self.kind in ("YEAR", "MONTH", "DAY"):
            c = utc_date(c)
        if self.kind == "YEAR":
            return F.trunc(c, "year")
        if self.kind == "MONTH":
            return F.trunc(c, "month")
        if self.kind == "DAY":
            return c.cast("date")
        if self.kind == "HOUR":
            # Whole hours of UTC, also where the session's zone is half an hour off.
            return F.timestamp_seconds(F.floor(F.unix_seconds(c.cast("timestamp")) / 3600) * 3600)
        if self.kind == "RANGE":
            return range_start(c, self.interval)
        return None


    @property
    def first(self) -> str:
        """A partition value as it stands in a folder's name, for tables that have no rows yet."""
        return {"RANGE": "0", "HOUR": "1970-01-01 00%3A00%3A00"}.get(self.kind, "1970-01-01")


def range_start(c: Column, interval: int) -> Column:
    """Start of the fixed-width range holding ``c``: c - pmod(c, interval)."""
    return c - F.pmod(c, F.lit(interval))


@dataclass(frozen=True)
class TableSpec:
    """A declared table: name, column DDL, partitioning and the cap on rows per file."""
    name: str
    schema: str
    partitioning: Partitioning | None = None
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.struct.fields]


# The declared tables of the price tracker, bond feed, funds and ingest state.
PRICE_RECORDS = TableSpec(
    "price_records",
    "date timestamp, premise_code bigint, item_code bigint, price double",
    Partitioning("MONTH", "date"),
)
PRICE_ITEMS = TableSpec(
    "price_items", "item_code bigint, item string, unit string, item_group string, item_category string"
)
PRICE_PREMISES = TableSpec(
    "price_premises",
    "premise_code bigint, premise string, address string, premise_type string, state string, district string",
)
BONDS_GII = TableSpec(
    "bonds_gii",
    "trading_date date, tenure string, maturity_date date, tra_yie_low double, tra_yie_high double, "
    "tra_yie_close double, tot_vol double, daily_change double",
    Partitioning("YEAR", "trading_date"),
)
BONDS_MGS = TableSpec(
    "bonds_mgs",
    "trading_date date, tenure string, maturity_date date, coupon double, tra_yie_low double, "
    "tra_yie_high double, tra_yie_close double, tot_vol double, daily_change double",
    Partitioning("YEAR", "trading_date"),
)
CURRENT_QUOTES = TableSpec(
    "current_bond_quotes",
    "request_date date, fetch_id bigint, instrument string, record_index int, trading_date string, tenure string, "
    "maturity_month string, maturity_year string, coupon string, tra_yie_low string, tra_yie_high string, "
    "tra_yie_close string, tot_vol string, daily_change string",
    Partitioning("MONTH", "request_date"),
)
FUND_RETURNS = TableSpec("fund_returns", "fund string, year date, dividend double, bonus double")
INGEST_MARKS = TableSpec("ingest_marks", "tablename string, latest_date string")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns by name, cast to the declared types; absent ones are null."""
    present = set(df.columns)
    cols = []
    for f in spec.struct.fields:
        src = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass
class LoadReport:
    """What one write stored: row count and the range of a date column."""

    table: str
    path: str
    rows_loaded: int
    first: object = None
    last: object = None
    n_dates: int | None = None
    extra: dict = field(default_factory=dict)


def create_table(spark: SparkSession, spec: TableSpec, path: str) -> bool:
    """Create a declared table without rows; false if it existed, which leaves it as it is.

    The new table reads back with its columns, the partition column included:
    its only file is an empty one, in the first partition if there are any.
    """
    if table_exists(spark, path):
        return False
    part = spec.partitioning
    folder = f"{path}/{part.name}={part.first}" if part is not None and part.name else path
    conform(spark.range(0).select(), spec).write.mode("append").parquet(folder)
    return True


def write_table(
    df: DataFrame,
    spec: TableSpec,
    path: str,
    if_exists: str = "append",
    audit_column: str | None = None,
    extra_metrics: list[Column] | None = None,
) -> LoadReport:
    """Conform ``df`` to ``spec`` and write it to ``path``.

    ``if_exists`` is 'append' (create or add), 'ignore' (leave an existing
    table alone) or 'error'. Rows are partitioned as the spec says and files
    hold at most ``spec.max_rows_per_file`` rows. Counts, the date range of
    ``audit_column`` and any ``extra_metrics`` (aggregates over the input
    columns) are observed during the write itself.
    """
    if if_exists not in ("append", "ignore", "error"):
        raise ValueError(f"if_exists must be append, ignore or error, not {if_exists!r}")
    if if_exists == "ignore" and table_exists(df.sparkSession, path):
        return LoadReport(spec.name, path, 0)
    mode = "append" if if_exists == "append" else "errorifexists"
    metrics = [F.count(F.lit(1)).alias("rows")]
    if audit_column:
        a = F.col(audit_column)
        metrics += [F.min(a).alias("first"), F.max(a).alias("last"), F.size(F.collect_set(a)).alias("n_dates")]
    metrics += extra_metrics or []
    obs = Observation(f"write_{spec.name}")
    out = conform(df.observe(obs, *metrics), spec)
    part = spec.partitioning
    partition_cols: list[str] = []
    if part is not None and part.name is not None:
        # Spark gathers each partition's rows into files of a useful size, and
        # splits a large month over several tasks.
        out = out.withColumn(part.name, part.expr(out.schema[part.column].dataType.typeName())).hint("rebalance", part.name)
        partition_cols = [part.name]
    writer = out.write.mode(mode).option("maxRecordsPerFile", spec.max_rows_per_file)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    got = observed(obs)
    rows = int(got.get("rows", 0) or 0)
    extra = {k: v for k, v in got.items() if k not in {"rows", "first", "last", "n_dates"}}
    n_dates = got.get("n_dates") if rows else None
    return LoadReport(spec.name, path, rows, got.get("first"), got.get("last"), n_dates, extra)


def observed(obs: Observation) -> dict:
    """What a finished write has counted; nothing if its input turned out to be empty while it ran.

    Spark then drops the observation with the rest of the plan, and reading it fails.
    """
    try:
        return obs.get
    except Py4JJavaError as error:
        if "assertion failed" not in str(error.java_exception):
            raise
        return {}


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``, with rows or without."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(location):
        return False
    root = store.makeQualified(location).toString()
    files = store.listFiles(location, True)
    while files.hasNext():
        name = files.next().getPath().toString().removeprefix(root)
        # Files of a write that hasn't finished lie in a folder of its own.
        if name.endswith(".parquet") and "/_" not in name and "/." not in name:
            return True
    return False


def read_declared(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read a written table back with its declared columns (and partition column)."""
    if table_exists(spark, path):
        return spark.read.parquet(path)
    empty = spark.createDataFrame([], spec.struct)
    part = spec.partitioning
    if part is None or part.name is None:
        return empty
    return empty.withColumn(part.name, part.expr(empty.schema[part.column].dataType.typeName()))


def _own_schema(df: DataFrame) -> str:
    """DDL of ``df``'s own columns, for writes to a table with no separate declaration."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def write_time_partitioned(
    df: DataFrame, path: str, column: str, unit: str = "MONTH", if_exists: str = "append",
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
) -> LoadReport:
    """Write ``df`` partitioned by the HOUR, DAY, MONTH or YEAR of ``column``.

    Any other unit writes the table unpartitioned.
    """
    spec = TableSpec("table", _own_schema(df),
                     Partitioning(unit.upper(), column), max_rows_per_file)
    return write_table(df, spec, path, if_exists)


def write_range_partitioned(
    df: DataFrame, path: str, column: str, interval: int, if_exists: str = "append",
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
) -> LoadReport:
    """Write ``df`` partitioned into fixed-width ranges of an integer column (``range_start``)."""
    spec = TableSpec("table", _own_schema(df),
                     Partitioning("RANGE", column, interval), max_rows_per_file)
    return write_table(df, spec, path, if_exists)


def write_bounded(df: DataFrame, path: str, max_rows: int = DEFAULT_MAX_ROWS_PER_FILE, if_exists: str = "append") -> LoadReport:
    """Write ``df`` as Parquet files of at most ``max_rows`` rows each."""
    spec = TableSpec("table", _own_schema(df),
                     None, max_rows)
    return write_table(df, spec, path, if_exists)
