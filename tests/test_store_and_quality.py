"""Declared tables without rows, set-up reruns, strict typing, price indices and refetch days on small hand-worked cases."""

import datetime as dt
import math

import pytest

from ekonomi.operators.indices import chained_index, yearly_inflation
from ekonomi.plans import bonds, prices
from ekonomi.plans.quarantine import UnreadableQuotes, load_quotes_strictly
from ekonomi.plans.store import STORE, bootstrap, create_store, store_contents
from ekonomi.sinks.tables import Partitioning, TableSpec, create_table, table_exists, write_table
from ekonomi.sources.feed import QUOTE_FIELDS

from .conftest import data_dir

D = dt.date
TODAY = D(2027, 1, 10)


def files_under(folder):
    return sorted((str(p), p.stat().st_mtime_ns) for p in folder.rglob("*"))


def test_tables_exist_before_their_first_row(spark, tmp_path):
    assert all(create_store(spark, str(tmp_path)).values())
    for spec in STORE:
        table = spark.read.parquet(f"{tmp_path}/{spec.name}")
        part = [spec.partitioning.name] if spec.partitioning else []
        assert table.columns == spec.columns + part and table.isEmpty()
        assert [f.dataType for f in table.schema][: len(spec.columns)] == [f.dataType for f in spec.struct]
    before = files_under(tmp_path)
    assert not any(create_store(spark, str(tmp_path)).values()) and files_under(tmp_path) == before
    assert {tuple(r)[1:] for r in store_contents(spark, str(tmp_path), STORE).collect()} == {(None, 0)}
    assert not table_exists(spark, f"{tmp_path}/none")


def test_rows_join_a_created_table(spark, scratch):
    hours = TableSpec("hours", "at timestamp, v int", Partitioning("HOUR", "at"))
    ranges = TableSpec("ranges", "code bigint", Partitioning("RANGE", "code", 10))
    create_table(spark, hours, f"{scratch}/h")
    create_table(spark, ranges, f"{scratch}/r")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        # Two instants of one hour of UTC, on both sides of a full hour in Kolkata.
        times = spark.sql("select timestamp_seconds(36000 + 1500 * id) at, int(id) v from range(2)")
        write_table(times, hours, f"{scratch}/h")
        assert spark.read.parquet(f"{scratch}/h").select("hour").distinct().count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    write_table(spark.createDataFrame([(-1,), (25,)], "code long"), ranges, f"{scratch}/r")
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/r").collect()} == {(-1, -10), (25, 20)}


def test_set_up_can_be_started_again(spark, scratch, monkeypatch):
    """Stopped before the ingest, then run twice: the rows and the mark are those of one run."""
    folder = data_dir("sf0.001")
    with monkeypatch.context() as patched:
        patched.setattr(prices, "run_price_ingest", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            bootstrap(spark, folder, scratch, TODAY)
    report = bootstrap(spark, folder, scratch, TODAY)
    assert not any(report.created.values()) and report.loads == [] and report.ingest.rows_loaded > 0
    contents = {tuple(r) for r in store_contents(spark, scratch, STORE).collect()}
    again = bootstrap(spark, folder, scratch, TODAY)
    assert again.loads == [] and again.ingest.rows_loaded == 0
    assert {tuple(r) for r in store_contents(spark, scratch, STORE).collect()} == contents
    clean = bootstrap(spark, folder, f"{scratch}/clean", TODAY)
    assert {tuple(r) for r in store_contents(spark, f"{scratch}/clean", STORE).collect()} == contents
    assert all(clean.created.values()) and len(clean.loads) == len(STORE)
    assert sum(clean.loads[0].extra["per_file"].values()) == clean.loads[0].rows_loaded


def quote(instrument="mgs", **changes):
    """A made-up quote record as the feed's text."""
    good = dict(trading_date="2026-01-30", tenure="3Y", maturity_month="5", maturity_year="2029", coupon="3.5", tra_yie_low="3.0",
                tra_yie_high="3.2", tra_yie_close="3.1", tot_vol="10", daily_change="-.5")
    return tuple({"instrument": instrument, **good, **changes}[c] for c in ["instrument", *QUOTE_FIELDS])


QUOTES = ", ".join(f"{c} string" for c in ["instrument", *QUOTE_FIELDS])


def test_unreadable_quotes_are_set_aside(spark, scratch):
    good = [quote(), quote("gii", coupon="?"), quote(trading_date=None, tot_vol=None, tenure=""), quote(tot_vol="5."), quote("bills", tot_vol="x")]
    bad = {
        quote(trading_date="2026-02-30"): ["trading_date"],
        quote(maturity_month=None, maturity_year="2029.0"): ["maturity_month", "maturity_year"],
        quote(coupon="1e3", tra_yie_low="NaN", tot_vol="1,000", daily_change=""): ["coupon", "tra_yie_low", "tot_vol", "daily_change"],
        quote("gii", tra_yie_close="1.2.3", maturity_month="99999999999"): ["maturity_month", "tra_yie_close"],
    }
    report = load_quotes_strictly(spark.createDataFrame(good + list(bad), QUOTES), scratch)
    stored = spark.read.parquet(f"{scratch}/quarantined_quotes").collect()
    assert {tuple(r)[:-1]: r.bad_fields for r in stored} == bad
    assert (report.quarantined, report.loaded.gii.rows_loaded, report.loaded.mgs.rows_loaded) == (4, 1, 3)


def test_a_strict_run_writes_nothing_on_a_fault(spark, tmp_path):
    good, bad = quote(), quote(tot_vol="n/a")
    with pytest.raises(UnreadableQuotes, match="tot_vol"):
        load_quotes_strictly(spark.createDataFrame([good, bad], QUOTES), f"{tmp_path}/out", stop_at_fault=True)
    assert not (tmp_path / "out").exists()
    assert load_quotes_strictly(spark.createDataFrame([good], QUOTES), f"{tmp_path}/out", stop_at_fault=True).loaded.mgs.rows_loaded == 1


def test_index_comes_back_with_the_prices(spark):
    months = [(1, 1.0, 10.0), (2, 2.0, 20.0), (4, 8.0, None), (5, 4.0, None), (6, 1.0, 10.0)]
    rows = [("a", D(2026, m, day), item, p) for m, x, y in months for item, p in ((1, x), (2, y)) if p for day in (1, 9)]
    rows += [("a", D(2026, 1, 3), 3, 5.0), (None, D(2026, 3, 1), 1, 5.0), (None, D(2026, 4, 1), 2, 9.0)]
    obs = spark.createDataFrame(rows, "s string, date date, item long, price double")
    got = {(r.s, r.month.month): (r.n_items, r.relative, r.price_index) for r in chained_index(obs, ["s"], "item", "price", "date").collect()}
    want = {
        ("a", 1): (0, None, 100), ("a", 2): (2, 2, 200), ("a", 4): (1, 4, 800), ("a", 5): (1, 0.5, 400),
        # Item 2 was priced last in February, so June compares item 1 alone.
        ("a", 6): (1, 0.25, 100), (None, 3): (0, None, 100), (None, 4): (0, None, 100),
    }
    assert got.keys() == want.keys()
    for key, (n, relative, index) in want.items():
        assert got[key][0] == n and got[key][2] == pytest.approx(index)
        assert got[key][1] is None if relative is None else got[key][1] == pytest.approx(relative)


def test_inflation_compares_an_item_with_its_own_year_before(spark):
    rows = [(1, 2023, 10.0), (1, 2024, 11.0), (2, 2024, 5.0), (2, 2025, 10.0), (1, 2025, 11.0), (3, 2022, 1.0), (3, 2025, 9.0)]
    obs = spark.createDataFrame([(i, D(y, m, 1), p) for i, y, p in rows for m in (1, 7)], "item long, date date, price double")
    got = {r.year: r.inflation for r in yearly_inflation(obs, "item", "price", "date").collect()}
    assert got == {2024: pytest.approx(10), 2025: pytest.approx(100 * (math.sqrt(2) - 1))}


def test_cheapest_stores_are_cut_down_before_the_shuffle(spark):
    latest = prices.latest_store_prices(spark.createDataFrame(
        [(1, s, D(2026, 12, 1 + s), float(p)) for s, p in enumerate([5, 3, 3, 4, 1, 2])] + [(1, 0, D(2026, 12, 20), 9.0)],
        "item_code long, premise_code long, date date, price double"))
    premises = spark.createDataFrame(
        [(float(s), f"shop {s}", " kedah " if s < 4 else None) for s in range(6)] + [(3.0, "old name", "Johor")],
        "premise_code double, premise string, state string")
    found = prices.cheapest_stores(latest, premises, 2)
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()
    got = sorted(tuple(r)[:4] + (r.price,) for r in found.collect())
    assert got == [(1, "JOHOR", 1, 3, 4.0), (1, "KEDAH", 1, 1, 3.0), (1, "KEDAH", 2, 2, 3.0)]


def test_one_readable_response_delivers_a_day(spark):
    body = '{"data": {"malaysian_government_securities": [{"trading_date": "2006-10-05"}]}}'
    rows = [(1, D(2006, 10, 5), 1, 200, body), (2, D(2006, 9, 30), 1, 200, '{"data": {}}'), (3, D(2006, 9, 30), 2, 500, None),
            (4, D(2006, 10, 1), 2, 429, None), (5, D(2006, 10, 1), 2, 200, body[:-5]), (6, D(2006, 10, 1), 1, 404, None)]
    log = spark.createDataFrame([(i, d, dt.datetime(2026, 1, h), s, b) for i, d, h, s, b in rows],
                                "fetch_id long, request_date date, fetched_at timestamp, status int, body string")
    found = bonds.days_never_delivered(bonds.decoded_responses(log), TODAY)
    assert sorted(tuple(r) for r in found.collect()) == [
        (D(2006, 9, 29), 0, None), (D(2006, 10, 1), 3, 200), *[(D(2006, 10, d), 0, None) for d in (2, 3, 4)]]


def test_a_feed_without_quotes_loads_no_rows(spark, scratch):
    log = [(1, D(2026, 1, 2), dt.datetime(2026, 1, 2), 500, None)]
    spark.createDataFrame(log, "fetch_id long, request_date date, fetched_at timestamp, status int, body string").write.parquet(
        f"{scratch}/bond_responses.parquet")
    assert bonds.bulk_load_bonds(spark, scratch).count() == 0
