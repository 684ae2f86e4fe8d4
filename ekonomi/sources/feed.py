"""The daily bond-yield feed: decoding fetched responses and flattening quote records.

A fetch log row holds the HTTP status and the raw body of one request. A good
body is JSON of the form ``{"data": {<instrument list>: [record, ...]},
"meta": {"last_updated": ...}}`` where records are objects of strings whose
keys and values may be padded with white space.

Bodies are decoded with ``from_json`` against a fixed schema: records become
``map<string,string>`` so that padded keys survive decoding and can be
stripped afterwards. Bodies that are not complete JSON (truncated text, HTML,
null) decode to a null ``data`` member and count as unparsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from ..functions.text import strip_ws

# Instrument codes and the feed's list names for them, in feed order.
INSTRUMENTS = [
    ("gii", "government_investment_issues"),
    ("mgs", "malaysian_government_securities"),
    ("bills", "short_terms_bills"),
]
DATASET_OF = dict(INSTRUMENTS)

# Text fields of a quote record, in the column order of the flattened table.
QUOTE_FIELDS = [
    "trading_date",
    "tenure",
    "maturity_month",
    "maturity_year",
    "coupon",
    "tra_yie_low",
    "tra_yie_high",
    "tra_yie_close",
    "tot_vol",
    "daily_change",
]

RECORD = MapType(StringType(), StringType())

FEED_SCHEMA = StructType(
    [
        StructField(
            "data",
            StructType([StructField(name, ArrayType(RECORD)) for _, name in INSTRUMENTS]),
        ),
        StructField("meta", StructType([StructField("last_updated", StringType())])),
    ]
)


def parse_responses(df: DataFrame, body: str = "body", status: str = "status") -> DataFrame:
    """Add ``feed`` (the decoded body, null unless parsed) and ``parsed``.

    A response is parsed when its status is 200 and its body is a complete JSON
    object whose ``data`` member is an object. The status is kept, never used
    to drop rows, so failed fetches stay visible downstream.

    The body is decoded as the only element of a list, which text after its end
    would break. It passes through an ``explode`` of one element, so Spark
    decodes it once however often later steps refer to it or filter by it.
    """
    alone = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), ArrayType(FEED_SCHEMA), {"allowSingleQuotes": "false"})
    decoded = df.select("*", F.explode(F.array(alone)).alias("_list"))
    only = F.when(F.size("_list") == 1, F.get("_list", F.lit(0)))
    ok = F.coalesce((F.col(status) == 200) & only.getField("data").isNotNull(), F.lit(False))
    return decoded.withColumn("parsed", ok).withColumn("feed", F.when(F.col("parsed"), F.get("_list", F.lit(0)))).drop("_list")


def list_size(feed: Column, name: str) -> Column:
    """Length of one instrument list; null when the list is absent or null."""
    arr = feed.getField("data").getField(name)
    return F.when(arr.isNotNull(), F.size(arr))


def passes_gate(feed: Column | None = None) -> Column:
    """True for parsed fetches whose securities list holds at least one record."""
    feed = F.col("feed") if feed is None else feed
    n_mgs = list_size(feed, DATASET_OF["mgs"])
    return F.col("parsed") & (F.coalesce(n_mgs, F.lit(0)) >= 1)


def gate_on_securities(df: DataFrame) -> DataFrame:
    """Keep parsed fetches whose securities list holds at least one record.

    A day with an empty securities list is dropped together with its other
    instruments, as the feed's history has always been kept.
    """
    return df.where(passes_gate())


def record_fields(rec: Column, fields: list[str] = QUOTE_FIELDS) -> Column:
    """A struct of the stripped values of ``fields`` in a record whose keys may be padded.

    One pass over the record's entries: keys are compared after stripping and,
    if two keys strip to the same name, the later one wins, as when a dict is
    rebuilt from the stripped pairs. Absent keys and JSON nulls give null.
    """
    empty = F.struct(*[F.lit(None).cast("string").alias(f) for f in fields])
    no_entries = F.array().cast("array<struct<key:string,value:string>>")

    def step(acc: Column, e: Column) -> Column:
        key = strip_ws(e.getField("key"))
        value = strip_ws(e.getField("value"))
        return F.struct(*[F.when(key == F.lit(f), value).otherwise(acc.getField(f)).alias(f) for f in fields])

    return F.aggregate(F.coalesce(F.map_entries(rec), no_entries), empty, step)


def record_field(rec: Column, field: str) -> Column:
    """The stripped value of one field of a record whose keys may be padded."""
    return record_fields(rec, [field]).getField(field)


def flatten_records(df: DataFrame, keep: list[str] | None = None, gate: Column | None = None) -> DataFrame:
    """One row per record per instrument, with ``instrument`` and 0-based ``record_index``.

    Absent, null or empty lists give no rows, and so do fetches failing
    ``gate`` (by default: not parsed); the gate is applied inside the explode
    so the decoded body is not recomputed by a pushed-down filter. ``keep``
    names input columns to carry along (``fetch_id`` by default).
    """
    keep = keep or ["fetch_id"]
    gate = F.col("parsed") if gate is None else gate
    lists = F.array(
        *[
            F.struct(F.lit(code).alias("instrument"), F.col("feed.data").getField(name).alias("records"))
            for code, name in INSTRUMENTS
        ]
    )
    per_list = df.select(*keep, F.explode(F.when(gate, lists)).alias("lst"))
    per_record = per_list.select(
        *keep,
        F.col("lst.instrument").alias("instrument"),
        F.posexplode(F.col("lst.records")).alias("record_index", "rec"),
    )
    fields = per_record.select(
        *keep,
        "instrument",
        F.col("record_index").cast("int").alias("record_index"),
        record_fields(F.col("rec")).alias("f"),
    )
    return fields.select(*keep, "instrument", "record_index", *[F.col(f"f.{f}").alias(f) for f in QUOTE_FIELDS])
