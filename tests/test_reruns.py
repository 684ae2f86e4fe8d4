"""Reruns, replays, lagging instruments and time zones, on rows built for the purpose."""

import datetime as dt
import json

import pytest

from ekonomi.operators.cleaning import dedup_first_by_file
from ekonomi.plans import bonds, funds, prices
from ekonomi.sinks.tables import write_time_partitioned
from ekonomi.sources.feed import parse_responses
from ekonomi.streaming.prices import PriceBatchWriter

D = dt.date
LANDING = "src_file string, src_pos long, date date, premise_code long, item_code long, price double"


@pytest.fixture()
def conf(spark):
    """Sets session options for one test."""
    before = {}

    def change(key, value):
        before[key] = spark.conf.get(key)
        spark.conf.set(key, value)

    yield change
    for key, value in before.items():
        spark.conf.set(key, value)


def test_any_position_is_ordered(spark):
    rows = [("b", -5, 1, 1.0), ("a", 2**62, 1, 2.0), ("a", -(2**63), 1, 3.0), ("a", 7, 2, 4.0), ("a", None, 2, 5.0)]
    df = spark.createDataFrame(rows, "f string, pos long, k int, price double")
    got = {r.k: (r.f, r.pos, r.price) for r in dedup_first_by_file(df, ["k"], "f", "pos", ["price"]).collect()}
    assert got == {1: ("a", -(2**63), 3.0), 2: ("a", None, 5.0)}


def test_ingest_with_nothing_new_changes_nothing(spark, scratch, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [("prices_2026-12.parquet", i, D(2026, 12, 1 + i), 1, i, 1.0) for i in range(9)]
    landing, marks = spark.createDataFrame(rows, LANDING), f"{scratch}/marks"
    spark.createDataFrame([("price_records", "2026-12-01")], "tablename string, latest_date string").write.parquet(marks)
    counts = []
    for _ in range(3):
        result = prices.run_price_ingest(spark, landing, marks, f"{scratch}/t", D(2026, 12, 31))
        counts.append((result.rows_loaded, result.new_mark, spark.read.parquet(marks).count(), prices.read_records(spark, f"{scratch}/t").count()))
    assert counts == [(8, D(2026, 12, 9), 2, 8), (0, D(2026, 12, 9), 2, 8), (0, D(2026, 12, 9), 2, 8)]


def response(day, **lists):
    names = {"gii": "government_investment_issues", "mgs": "malaysian_government_securities", "bills": "short_terms_bills"}
    data = {names[k]: [{"trading_date": f"{d:%Y-%m-%d}", "tenure": "3M"} for d in v] for k, v in lists.items()}
    return (day.toordinal(), day, dt.datetime(2026, 2, 1), 200, json.dumps({"data": data, "meta": {"last_updated": "2026-02-01 00:00:00"}}))


RESPONSES = "fetch_id long, request_date date, fetched_at timestamp, status int, body string"


def test_a_lagging_instrument_catches_up(spark, scratch):
    early, late, missed = D(2026, 1, 2), D(2026, 1, 10), D(2026, 1, 5)
    stored = [response(early, gii=[early], mgs=[early], bills=[early]), response(late, gii=[late], mgs=[late])]
    bonds.refresh_bond_history(spark, spark.createDataFrame(stored, RESPONSES), f"{scratch}/a", late)
    again = spark.createDataFrame([response(missed, gii=[missed], mgs=[missed], bills=[missed])], RESPONSES)
    bonds.refresh_bond_history(spark, again, f"{scratch}/b", late, f"{scratch}/a")
    got = {(r.dataset, r.trading_date) for r in bonds.saved_records(spark, f"{scratch}/b").collect()}
    assert ("short_terms_bills", "2026-01-05") in got and len(got) == 6


def test_an_empty_feed_saves_every_dataset(spark, scratch):
    none = spark.createDataFrame([(1, D(2026, 1, 2), dt.datetime(2026, 1, 2), 500, None)], RESPONSES)
    report = bonds.refresh_bond_history(spark, none, f"{scratch}/a", D(2026, 1, 3))
    assert (report.responses_used, report.unparsed) == (1, 1)
    assert spark.read.json(f"{scratch}/a").select("dataset").distinct().count() == 3
    assert bonds.saved_records(spark, f"{scratch}/a").count() == 0


def test_only_complete_json_objects_are_parsed(spark):
    good = '{"data": {"short_terms_bills": []}}'
    bodies = [good, f" {good}\n", good + " x", good + good, f"{good},{good}", good[:-1], good.replace('"', "'"), f"[{good}]", '{"data": []}', None, ""]
    df = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "fetch_id long, status int, body string")
    assert [r.parsed for r in parse_responses(df).orderBy("fetch_id").collect()] == [True] * 2 + [False] * 9


def test_a_replayed_first_batch_stores_no_key_twice(spark, scratch):
    spark.createDataFrame([(0, D(2025, 1, 5), 1, 1, 1.0), (1, D(2025, 3, 5), 1, 1, 1.0)], LANDING.partition(", ")[2]).coalesce(1).write.parquet(f"{scratch}/in/a")
    spark.createDataFrame([(0, D(2025, 3, 20), 1, 1, 1.0)], LANDING.partition(", ")[2]).coalesce(1).write.parquet(f"{scratch}/in/b")
    for _ in range(2):
        batch = spark.read.parquet(f"{scratch}/in/a", f"{scratch}/in/b")
        PriceBatchWriter(f"{scratch}/t", f"{scratch}/seen", None, 31)(batch, 0)
    stored = prices.read_records(spark, f"{scratch}/t")
    assert stored.count() == stored.select(*prices.KEYS).distinct().count() == 3


def test_months_are_counted_in_utc(spark, scratch, conf):
    conf("spark.sql.session.timeZone", "America/New_York")
    df = spark.sql("SELECT timestamp '2026-03-01 00:00:00 UTC' AS at, id FROM range(0, 1000, 1, 50)")
    write_time_partitioned(df, f"{scratch}/t", "at", "MONTH")
    back = spark.read.parquet(f"{scratch}/t")
    assert [str(r.month) for r in back.select("month").distinct().collect()] == ["2026-03-01"]
    assert len(back.inputFiles()) <= 8


def test_loads_report_rows_per_fund_and_file(spark, scratch):
    rows = spark.createDataFrame([("a b", D(2020, 1, 1), 1.0, 0.0), ("a b", D(2021, 1, 1), 1.0, 0.0), ("c", None, 1.0, None)], "fund string, year date, dividend double, bonus double")
    assert funds.load_fund_returns(rows, f"{scratch}/f").extra == {"per_fund": {"a b": 2, "c": 1}}
    landing = spark.createDataFrame([(f"prices_annual_{y}.parquet", i, D(y, 1, 1), 1, i, 1.0) for y, n in ((2022, 3), (2023, 1)) for i in range(n)], LANDING)
    report = prices.load_annual_files(spark, landing, f"{scratch}/p")
    assert report.extra == {"per_file": {"prices_annual_2022.parquet": 3, "prices_annual_2023.parquet": 1}}


def test_an_empty_partitioned_table_reads_back(spark, scratch):
    spark.createDataFrame([("prices_2025-01.parquet", 0, D(2025, 1, 1), 1, 1, 1.0)], LANDING).write.parquet(f"{scratch}/price_landing.parquet")
    assert prices.write_month_partitioned(spark, scratch).collect() == []
