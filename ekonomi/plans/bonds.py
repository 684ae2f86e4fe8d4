"""Government bond quotes: from the feed's fetch log to the analyses of yields.

Pipeline:
    fetch log -> decode (parse) -> gate days without securities -> flatten
    records and strip white space -> union with stored history and keep
    distinct records -> type the text -> drop zero closing yields -> rank by
    date and numeric tenure -> maturity features -> statistics.

The fetch log stands in for the feed's HTTP endpoint: the days a refresh
would request are matched against the logged requests, so every logged
response for a pending day is used, including repeated and multi-year fetches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.bonds import (
    issued_date,
    maturity_date,
    remaining_annual_payments,
    remaining_months,
    tenure_years,
)
from ..functions.dates import as_date, quarter_start, utc_instant
from ..functions.text import parse_decimal, parse_int, parse_iso_date
from ..operators.cleaning import append_distinct, drop_zero_yield
from ..operators.filters import event_window, slice_rows
from ..operators.incremental import BOND_FEED_DEFAULT_MARK, high_water_mark, pending_days, stamp_provenance
from ..operators.ordering import positions_by_major
from ..operators.stats import (
    correlation_matrix,
    describe_columns,
    histogram_2d,
    quarterly_volume,
    series_by_group,
)
from ..session import work_dir
from ..sinks.envelopes import default_meta, envelope_records, read_envelopes, write_envelopes
from ..sinks.tables import BONDS_GII, BONDS_MGS, LoadReport, observed, read_declared, write_table
from ..sources import tables
from ..sources.feed import (
    DATASET_OF,
    INSTRUMENTS,
    QUOTE_FIELDS,
    flatten_records,
    gate_on_securities,
    list_size,
    parse_responses,
    passes_gate,
    record_field,
)

# First trading day the feed serves; the start of the coverage note.
FEED_START = dt.date(2006, 9, 29)
# Fetches before this instant form the stored history in the split check.
HISTORY_SPLIT = dt.datetime(2016, 1, 1)

RECORD_SCHEMA = StructType([StructField(f, StringType()) for f in QUOTE_FIELDS])
INSTRUMENT_CODES = [code for code, _ in INSTRUMENTS]
NUMERIC_FIELDS = ["coupon", "tra_yie_low", "tra_yie_high", "tra_yie_close", "tot_vol", "daily_change"]
CORRELATION_COLUMNS = [
    "tra_yie_low",
    "tra_yie_high",
    "tra_yie_close",
    "tot_vol",
    "daily_change",
    "remaining_annual_payments",
    "remaining_months",
]
DESCRIBE_COLUMNS = ["tot_vol", "daily_change", "remaining_annual_payments", "remaining_months"]


# ---------------------------------------------------------------- building blocks


def decoded_responses(responses: DataFrame) -> DataFrame:
    """Fetch log rows with ``parsed`` and the decoded ``feed``."""
    return parse_responses(responses)


def response_summary(decoded: DataFrame) -> DataFrame:
    """Status, parse outcome, update stamp and list sizes of every fetch."""
    feed = F.col("feed")
    names = dict(INSTRUMENTS)
    return decoded.select(
        "fetch_id",
        "request_date",
        "status",
        "parsed",
        feed.getField("meta").getField("last_updated").alias("last_updated"),
        list_size(feed, names["gii"]).alias("n_gii"),
        list_size(feed, names["mgs"]).alias("n_mgs"),
        list_size(feed, names["bills"]).alias("n_bills"),
    )


def gated_records(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stripped records of the fetches that pass the securities gate."""
    return flatten_records(decoded, keep, passes_gate())


def distinct_records(decoded: DataFrame) -> DataFrame:
    """The distinct records (instrument and fields) of all fetches that pass the gate."""
    return gated_records(decoded).select("instrument", *QUOTE_FIELDS).distinct()


def cast_quotes(records: DataFrame) -> DataFrame:
    """Typed investment-issue and securities quotes; bills are left out.

    Unparseable text gives null rather than an error. Coupon is null for
    investment issues, which carry none.
    """
    typed = records.where(F.col("instrument").isin("gii", "mgs")).select(
        "instrument",
        parse_iso_date("trading_date").alias("trading_date"),
        "tenure",
        parse_int("maturity_month").alias("maturity_month"),
        parse_int("maturity_year").alias("maturity_year"),
        *[parse_decimal(c).alias(c) for c in NUMERIC_FIELDS],
    )
    return typed.withColumn("coupon", F.when(F.col("instrument") == "mgs", F.col("coupon")))


def clean_quotes(typed: DataFrame) -> DataFrame:
    """Zero closing yields removed and the numeric tenure added."""
    return drop_zero_yield(typed).withColumn("tenure_years", tenure_years("tenure"))


def prepare_quotes(typed: DataFrame) -> DataFrame:
    """Clean quotes with a dense rank by (trading date, numeric tenure) within each
    instrument, nulls last: the order in which the quote tables are kept."""
    q = clean_quotes(typed)
    # Trading days are bounded by the calendar, so ranks are days before plus rank within the day.
    ranked = positions_by_major(
        q, [("trading_date", True)], [("tenure_years", True)], "sort_rank", dense=True, partition=["instrument"]
    )
    return ranked.select(
        "instrument", "trading_date", "tenure", "tenure_years", "maturity_month", "maturity_year",
        "coupon", "tra_yie_low", "tra_yie_high", "tra_yie_close", "tot_vol", "daily_change", "sort_rank",
    )


def with_maturity_features(quotes: DataFrame) -> DataFrame:
    """Quarter, maturity and issue dates, remaining annual payments and months."""
    return quotes.select(
        "trading_date", "tenure", "tenure_years", "maturity_month", "maturity_year",
        "tra_yie_low", "tra_yie_high", "tra_yie_close", "tot_vol", "daily_change",
        quarter_start("trading_date").alias("quarter"),
        maturity_date().alias("maturity_date"),
        issued_date().alias("issued_date"),
        remaining_annual_payments().alias("remaining_annual_payments"),
        remaining_months().alias("remaining_months"),
    )


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_responses(tables.bond_responses(spark, tables_dir))


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_quotes(cast_quotes(distinct_records(_decoded(spark, tables_dir))))


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned quotes without the rank, for analyses that do not report it."""
    return clean_quotes(cast_quotes(distinct_records(_decoded(spark, tables_dir))))


def investment_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned quotes of the investment issues."""
    return _clean(spark, tables_dir).where(F.col("instrument") == "gii")


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_maturity_features(investment_issues(spark, tables_dir))


# ---------------------------------------------------------------- feed reports


def parse_bond_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetch's status, whether its body decoded, its update stamp and list sizes."""
    return response_summary(_decoded(spark, tables_dir))


def feed_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches per HTTP status with how many bodies parsed and how many did not."""
    s = response_summary(_decoded(spark, tables_dir))
    return s.groupBy("status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("parsed"), 1)).alias("parsed"),
        F.count(F.when(~F.col("parsed"), 1)).alias("unparsed"),
    )


def drop_empty_mgs_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches that pass the gate: parsed, with at least one securities record."""
    return gate_on_securities(_decoded(spark, tables_dir)).select("fetch_id", "request_date")


def flatten_bond_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record per instrument of every parsed fetch, keys and values stripped."""
    return flatten_records(_decoded(spark, tables_dir), ["fetch_id"])


def order_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept fetches ordered by first securities trading date, then update stamp, then id."""

    kept = gate_on_securities(_decoded(spark, tables_dir))
    first_rec = F.col("feed.data").getField(DATASET_OF["mgs"])[0]
    keyed = kept.select(
        "fetch_id",
        record_field(first_rec, "trading_date").alias("first_mgs_date"),
        F.col("feed.meta.last_updated").alias("last_updated"),
    )
    ordered = positions_by_major(
        keyed, [("first_mgs_date", False)], [("last_updated", False), ("fetch_id", False)], "position"
    )
    return ordered.select("fetch_id", "first_mgs_date", "last_updated", "position")


def append_distinct_bonds(spark: SparkSession, tables_dir: str, split_at: dt.datetime = HISTORY_SPLIT) -> DataFrame:
    """Stored (fetched before the split) and fresh records, distinct over all fields; the split doesn't show."""
    records = gated_records(_decoded(spark, tables_dir), ["fetch_id", "fetched_at"])
    early = F.col("fetched_at") < utc_instant(split_at)
    return append_distinct(records.where(early), records.where(~early), ["instrument", *QUOTE_FIELDS])


def bond_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored trading date per instrument; the feed's default mark when none."""
    return high_water_mark(distinct_records(_decoded(spark, tables_dir)), INSTRUMENT_CODES)


def pending_bond_days(spark: SparkSession, tables_dir: str, today: dt.date | str) -> DataFrame:
    """Days to fetch, newest first, from the latest mark over all instruments to today."""
    marks = high_water_mark(distinct_records(_decoded(spark, tables_dir)), INSTRUMENT_CODES)
    return pending_days(marks.agg(F.max("mark_date").alias("mark")), today)


def days_never_delivered(decoded: DataFrame, today: dt.date | str, start: dt.date = FEED_START) -> DataFrame:
    """Days before the latest stored date for which no response could be read, with how often they were tried.

    A refresh starts at the mark, so these days stay missing unless they are
    fetched on purpose. One readable response, even an empty one, delivers a day.
    """
    marks = high_water_mark(gated_records(decoded), INSTRUMENT_CODES)
    end = F.least(F.date_sub(F.max("mark_date"), 1), F.lit(as_date(today)))
    span = marks.agg(end.alias("end")).where(F.col("end") >= F.lit(start))
    days = span.select(F.explode(F.sequence(F.lit(start), F.col("end"))).alias("day"))
    tried = decoded.groupBy(F.col("request_date").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
        F.max("parsed").alias("delivered"),
    )
    missing = days.join(tried, "day", "left").where(~F.coalesce("delivered", F.lit(False)))
    return missing.select("day", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status")


def bond_refetch_days(spark: SparkSession, tables_dir: str, today: dt.date | str) -> DataFrame:
    """Days that the feed still owes and that no later refresh would ask for again."""
    return days_never_delivered(_decoded(spark, tables_dir), today)


def cast_bond_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed investment-issue and securities quotes from the distinct stored records."""
    return cast_quotes(distinct_records(_decoded(spark, tables_dir)))


def drop_zero_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed quotes without exactly-zero closing yields; missing yields are kept."""
    return drop_zero_yield(cast_quotes(distinct_records(_decoded(spark, tables_dir))))


def prepare_bond_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, typed quote tables with their sort rank, the start of every bond analysis."""
    return _prepared(spark, tables_dir)


# ---------------------------------------------------------------- refresh job


@dataclass
class RefreshReport:
    """Where a refresh saved its datasets, how many responses it used and how many failed to decode."""
    path: str
    responses_used: int
    unparsed: int


def refresh_bond_history(
    spark: SparkSession,
    responses: DataFrame,
    out_path: str,
    today: dt.date | str,
    history_path: str | None = None,
) -> RefreshReport:
    """Merge fetched responses into the stored bond history and save it to ``out_path``.

    An instrument's mark is its latest stored trading date (the feed's default
    when nothing is stored). Responses for the days from the earliest mark to
    today are used, and each instrument takes the records of the days from its
    own mark on, the overlap day included. Days failing the
    securities gate add nothing. Records are stripped, unioned with the
    history and kept distinct; the first provenance source is stamped with
    today. Rerunning over the saved history with the same responses leaves the
    same records.
    """
    today = as_date(today)
    if history_path and table_exists_json(spark, history_path):
        docs = read_envelopes(spark, history_path, RECORD_SCHEMA)
        history = envelope_records(docs, ["dataset"])
        old_meta = docs.groupBy("dataset").agg(F.first("meta", ignorenulls=True).alias("meta"))
    else:
        history = spark.createDataFrame([], StructType([StructField("dataset", StringType()), *RECORD_SCHEMA.fields]))
        old_meta = None
    code_of = F.create_map(*[x for code, name in INSTRUMENTS for x in (F.lit(name), F.lit(code))])
    name_of = F.create_map(*[x for code, name in INSTRUMENTS for x in (F.lit(code), F.lit(name))])
    history = history.withColumn("instrument", code_of[F.col("dataset")])
    marks = high_water_mark(history, INSTRUMENT_CODES, BOND_FEED_DEFAULT_MARK)
    days = pending_days(marks.agg(F.min("mark_date").alias("mark")), today)
    # One row per calendar day, so the day list is small and bounded by the calendar.
    wanted = responses.join(F.broadcast(days.select(F.col("day").alias("request_date"))), "request_date", "left_semi")
    decoded = decoded_responses(wanted)
    # Bodies are decoded once: their records are kept, and the fetches counted on the way.
    counts = Observation("bond_refresh")
    decoded = decoded.observe(
        counts, F.count(F.lit(1)).alias("used"), F.count(F.when(~F.col("parsed"), 1)).alias("unparsed")
    )
    kept = work_dir(spark, "fetched_records")
    gated_records(decoded, ["fetch_id", "request_date"]).write.parquet(kept)
    seen = observed(counts)
    fresh = spark.read.parquet(kept).join(F.broadcast(marks), "instrument")
    fresh = fresh.where(F.col("request_date") >= F.col("mark_date"))
    cols = ["instrument", *QUOTE_FIELDS]
    merged = append_distinct(history.select(*cols), fresh.select(*cols), cols).withColumn(
        "dataset", name_of[F.col("instrument")]
    )
    datasets = spark.createDataFrame([(name,) for _, name in INSTRUMENTS], "dataset string")
    base_meta = datasets.withColumn("meta", default_meta("bond yield feed"))
    if old_meta is not None:
        base_meta = (
            base_meta.join(old_meta.withColumnRenamed("meta", "_old"), "dataset", "left")
            .select("dataset", F.coalesce("_old", "meta").alias("meta"))
        )
    meta = base_meta.select("dataset", stamp_provenance(F.col("meta"), today, FEED_START).alias("meta"))
    write_envelopes(merged, QUOTE_FIELDS, meta, out_path, F.substring("trading_date", 1, 4))
    return RefreshReport(out_path, seen.get("used", 0), seen.get("unparsed", 0))


def table_exists_json(spark: SparkSession, path: str) -> bool:
    """Whether JSON envelopes have been written at ``path``."""
    try:
        spark.read.schema("data string").json(path).limit(1).count()
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def saved_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of every saved dataset, read back from its envelopes."""
    docs = read_envelopes(spark, path, RECORD_SCHEMA)
    return envelope_records(docs, ["dataset"]).select("dataset", *QUOTE_FIELDS)


def refresh_bonds(
    spark: SparkSession, tables_dir: str, today: dt.date | str, out_path: str | None = None,
    history_path: str | None = None,
) -> DataFrame:
    """Run the refresh over the fetch log and return the saved records per dataset."""
    out_path = out_path or work_dir(spark, "bond_history")
    refresh_bond_history(spark, tables.bond_responses(spark, tables_dir), out_path, today, history_path)
    return saved_records(spark, out_path)


def write_bond_envelopes(spark: SparkSession, tables_dir: str, today: dt.date | str) -> DataFrame:
    """Refresh into a new folder, then describe each saved dataset as read back."""
    out_path = work_dir(spark, "bond_history")
    refresh_bond_history(spark, tables.bond_responses(spark, tables_dir), out_path, today)
    docs = read_envelopes(spark, out_path, RECORD_SCHEMA)
    first_source = F.col("meta.data_sources")[0]
    per_doc = docs.select(
        "dataset",
        F.size("data").alias("n"),
        F.array_min(F.transform("data", lambda r: r.getField("trading_date"))).alias("lo"),
        F.array_max(F.transform("data", lambda r: r.getField("trading_date"))).alias("hi"),
        first_source.getField("date_collected").alias("date_collected"),
        first_source.getField("notes").alias("notes"),
    )
    return per_doc.groupBy("dataset").agg(
        F.sum("n").cast("long").alias("n_records"),
        F.min("lo").alias("first_trading_date"),
        F.max("hi").alias("last_trading_date"),
        F.first("date_collected", ignorenulls=True).alias("date_collected"),
        F.first("notes", ignorenulls=True).alias("notes"),
    )


# ---------------------------------------------------------------- bulk load


@dataclass
class BondLoad:
    """Load reports of the two declared bond tables."""
    gii: LoadReport
    mgs: LoadReport


def bond_table_rows(typed: DataFrame) -> DataFrame:
    """Typed quotes with the maturity date built from month and year, kept for the writes to both tables."""
    kept = work_dir(typed.sparkSession, "typed_quotes")
    typed.withColumn("maturity_date", maturity_date()).write.parquet(kept)
    return typed.sparkSession.read.parquet(kept)


def load_bond_tables(typed: DataFrame, gii_path: str, mgs_path: str) -> BondLoad:
    """Write typed quotes to the declared tables, partitioned by trading year.

    Columns are conformed by name; maturity_date is built from month and year.
    """
    rows = bond_table_rows(typed)
    gii = write_table(rows.where(F.col("instrument") == "gii"), BONDS_GII, gii_path, "append", "trading_date")
    mgs = write_table(rows.where(F.col("instrument") == "mgs"), BONDS_MGS, mgs_path, "append", "trading_date")
    return BondLoad(gii, mgs)


def bulk_load_bonds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load typed quotes into the investment-issue and securities tables and read them back."""
    base = work_dir(spark, "bond_tables")
    gii_path, mgs_path = f"{base}/bonds_gii", f"{base}/bonds_mgs"
    load_bond_tables(cast_quotes(distinct_records(_decoded(spark, tables_dir))), gii_path, mgs_path)
    cols = ["trading_date", "tenure", "maturity_date", "coupon", "tra_yie_low", "tra_yie_high",
            "tra_yie_close", "tot_vol", "daily_change"]
    gii = read_declared(spark, BONDS_GII, gii_path).withColumn("coupon", F.lit(None).cast("double"))
    mgs = read_declared(spark, BONDS_MGS, mgs_path)
    return gii.select(F.lit("gii").alias("instrument"), *cols).unionByName(mgs.select(F.lit("mgs").alias("instrument"), *cols))


# ---------------------------------------------------------------- analyses


def maturity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investment-issue quotes with quarter, maturity and issue dates and remaining payments and months."""
    return _features(spark, tables_dir)


def quarterly_tenure_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded volume per investment-issue tenure and calendar quarter."""
    return quarterly_volume(investment_issues(spark, tables_dir), ["tenure"])


def sort_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarterly volume table with its place when ordered by numeric tenure, then quarter."""
    vol = quarterly_volume(investment_issues(spark, tables_dir), ["tenure"]).withColumn("tenure_years", tenure_years("tenure"))
    ordered = positions_by_major(vol, [("tenure_years", True)], [("quarter", True), ("tenure", True)], "position")
    return ordered.select(
        "tenure", "quarter", "first_trading_date", "total_volume", "tenure_years", "position"
    )


def tenure_event_window(
    spark: SparkSession, tables_dir: str, tenure: str = "3Y", center: dt.date | str = dt.date(2013, 5, 8),
    days: int = 7,
) -> DataFrame:
    """Quotes of one tenure within ``days`` either side of an event date, ends included."""
    ranked = _prepared(spark, tables_dir).where(F.col("instrument") == "gii")
    return event_window(ranked, center, days, "trading_date", {"tenure": tenure})


def two_payments_left(spark: SparkSession, tables_dir: str, payments: int = 2) -> DataFrame:
    """Quotes of bonds with exactly ``payments`` annual payments remaining."""
    return slice_rows(_features(spark, tables_dir), {"remaining_annual_payments": payments})


def distinct_tenures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tenure texts with their numeric years and number of quotes."""
    q = investment_issues(spark, tables_dir).where(F.col("tenure").isNotNull())
    return q.groupBy("tenure").agg(F.count(F.lit(1)).alias("n_quotes")).select(
        "tenure", tenure_years("tenure").alias("tenure_years"), "n_quotes"
    )


def bond_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the seven quote measures."""
    return correlation_matrix(_features(spark, tables_dir), CORRELATION_COLUMNS)


def bond_correlations_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation matrix computed per tenure in one aggregation."""
    f = _features(spark, tables_dir).where(F.col("tenure").isNotNull())
    return correlation_matrix(f, CORRELATION_COLUMNS, ["tenure"])


def bond_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, range and interpolated quartiles of four quote measures."""
    d = describe_columns(_features(spark, tables_dir), DESCRIBE_COLUMNS)
    return d.select("measure", "n", "mean", "std", "min_value", "q25", "q50", "q75", "max_value")


def maturity_yield_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes on an 8 x 10 grid of months to maturity (0-200) by low yield (0-5)."""
    return histogram_2d(_features(spark, tables_dir), "remaining_months", "tra_yie_low", (0, 200, 8), (0.0, 5.0, 10))


def closing_yield_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean closing yield per trading day and tenure: the historical yield chart's data."""
    return series_by_group(investment_issues(spark, tables_dir), "trading_date", "tra_yie_close", "tenure", "mean_close")


def coupon_by_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean coupon per trading day and tenure of the securities: the securities chart's data."""
    mgs = _clean(spark, tables_dir).where(F.col("instrument") == "mgs")
    return series_by_group(mgs, "trading_date", "coupon", "tenure", "mean_coupon")


def curve_slope(quotes: DataFrame, period: str, short: str = "3Y", long: str = "10Y") -> DataFrame:
    """Per ``period`` value: mean closing yields of two tenures, their spread and inversion."""
    close = F.col("tra_yie_close")
    out = quotes.groupBy(period).agg(
        F.avg(F.when(F.col("tenure") == short, close)).alias("short_mean"),
        F.avg(F.when(F.col("tenure") == long, close)).alias("long_mean"),
    )
    spread = F.col("long_mean") - F.col("short_mean")
    return out.select(period, "short_mean", "long_mean", spread.alias("spread"), (spread < 0).alias("inverted"))


def yield_curve(
    spark: SparkSession, tables_dir: str, short: str = "3Y", long: str = "10Y"
) -> DataFrame:
    """Quarterly long-minus-short mean closing yield and whether the curve is inverted."""
    q = investment_issues(spark, tables_dir).withColumn("quarter", quarter_start("trading_date"))
    return curve_slope(q, "quarter", short, long)


def yield_spread_daily(
    spark: SparkSession, tables_dir: str, short: str = "3Y", long: str = "10Y"
) -> DataFrame:
    """The same slope per trading day: the data behind a daily inversion chart."""
    return curve_slope(investment_issues(spark, tables_dir), "trading_date", short, long)


# ---------------------------------------------------------------- data quality


def quote_revisions(records: DataFrame) -> DataFrame:
    """Bonds whose quote for a day exists in more than one version.

    A bond on a day is (instrument, trading date, tenure, maturity month and
    year); a day fetched again can bring a revised record, and keeping
    distinct records keeps both versions. One row per such bond and day with
    the number of versions and the range of closing yields among them.
    """
    key = ["instrument", "trading_date", "tenure", "maturity_month", "maturity_year"]
    close = parse_decimal("tra_yie_close")
    return (
        records.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min(close).alias("min_close"),
            F.max(close).alias("max_close"),
        )
        .where(F.col("n_versions") > 1)
    )


def bond_quote_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revised quotes in the stored history: bonds and days with more than one record."""
    return quote_revisions(distinct_records(_decoded(spark, tables_dir)))
