"""Jobs that write: price ingest, reruns, marks, declared tables, envelopes, streams."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ekonomi.plans import bonds, funds, prices
from ekonomi.sinks.tables import PRICE_ITEMS, PRICE_RECORDS, TableSpec, write_table
from ekonomi.sources.files import load_csv, read_monthly, read_prefixed
from ekonomi.streaming.prices import stream_prices

from .conftest import data_dir

D = dt.date
LANDING = "src_file string, src_pos long, date date, premise_code long, item_code long, price double"


def landing_rows(spark, rows):
    return spark.createDataFrame(rows, LANDING)


def marks_table(spark, path, rows):
    df = spark.createDataFrame(rows, "tablename string, latest_date string")
    df.write.parquet(path)
    return path


def test_ingest_skips_missing_month_and_reruns_add_nothing(spark, scratch):
    rows = [
        ("prices_2024-01.parquet", 0, D(2024, 1, 31), 1, 1, 1.0),   # on the mark: dropped
        ("prices_2024-01.parquet", 1, D(2024, 1, 31), 1, 2, 2.0),
        ("prices_2024-02.parquet", 0, D(2024, 2, 10), 1, 1, 3.0),
        ("prices_2024-02.parquet", 1, D(2024, 2, 10), 1, 1, 9.0),   # same key later: dropped
        ("prices_2024-04.parquet", 0, D(2024, 3, 30), 2, 1, 4.0),   # late row, after the gap
        ("prices_2024-04.parquet", 1, D(2024, 4, 2), 2, 1, None),   # null price kept
        ("prices_annual_2023.parquet", 0, D(2024, 2, 11), 5, 5, 5.0),
    ]
    landing = landing_rows(spark, rows)
    marks = marks_table(spark, f"{scratch}/marks", [("price_records", "2024-01-31"), ("PRICE_RECORDS", "2024-12-01")])
    target = f"{scratch}/records"
    first = prices.run_price_ingest(spark, landing, marks, target, D(2024, 4, 15))
    assert first.plan.gap == D(2024, 3, 1)
    assert first.rows_loaded == 3 and first.new_mark == D(2024, 2, 10)
    stored = {(r.date.date(), r.premise_code, r.item_code): r.price for r in prices.read_records(spark, target).collect()}
    assert stored == {(D(2024, 2, 10), 1, 1): 3.0, (D(2024, 3, 30), 2, 1): 4.0, (D(2024, 4, 2), 2, 1): None}
    second = prices.run_price_ingest(spark, landing, marks, target, D(2024, 4, 15))
    assert second.rows_loaded == 0 and second.new_mark == D(2024, 2, 10)
    assert prices.read_records(spark, target).count() == 3
    partitions = {r.month for r in spark.read.parquet(target).select("month").distinct().collect()}
    assert partitions == {D(2024, 2, 1), D(2024, 3, 1), D(2024, 4, 1)}


def test_ingest_stops_when_up_to_date(spark, scratch):
    landing = landing_rows(spark, [("prices_2024-05.parquet", 0, D(2024, 5, 2), 1, 1, 1.0)])
    marks = marks_table(spark, f"{scratch}/marks", [("price_records", "2024-05-01")])
    res = prices.run_price_ingest(spark, landing, marks, f"{scratch}/t", D(2024, 5, 1))
    assert res.report is None and not os.path.exists(f"{scratch}/t")
    assert spark.read.parquet(marks).count() == 1


def test_ingest_after_stopped_run_equals_clean_run(spark, scratch):
    folder = data_dir("sf0.01")
    landing = prices.tables.price_landing(spark, folder)
    today = D(2027, 1, 10)

    clean_state = f"{scratch}/clean"
    clean_marks = prices.init_state(spark, folder, clean_state)
    clean = prices.run_price_ingest(spark, landing, clean_marks, f"{clean_state}/t", today)

    state = f"{scratch}/crash"
    marks = prices.init_state(spark, folder, state)
    plan = prices.plan_ingest(landing, spark.read.parquet(marks), today)
    import dataclasses

    partial = dataclasses.replace(plan, available=plan.available[:3])
    stored = prices.append_new_rows(prices.candidate_rows(landing, partial), plan, f"{state}/t")
    again = prices.run_price_ingest(spark, landing, marks, f"{state}/t", today)
    assert again.rows_loaded == clean.rows_loaded - stored.rows_loaded
    a = prices.read_records(spark, f"{state}/t")
    b = prices.read_records(spark, f"{clean_state}/t")
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert again.new_mark == clean.new_mark


def test_pending_months_include_mark_month(spark, scratch):
    landing = landing_rows(spark, [("prices_2024-02.parquet", 0, D(2024, 2, 2), 1, 1, 1.0)])
    marks = spark.createDataFrame([("price_records", "2024-01-31")], "tablename string, latest_date string")
    from ekonomi.operators.incremental import pending_months

    out = pending_months(marks, "price_records", D(2024, 3, 1), landing).orderBy("month").collect()
    assert [(r.month, r.available) for r in out] == [(D(2024, 1, 1), False), (D(2024, 2, 1), True), (D(2024, 3, 1), False)]


def test_write_table_modes_and_partition_pruning(spark, scratch):
    items = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "item_code long, item string")
    path = f"{scratch}/items"
    assert write_table(items, PRICE_ITEMS, path, "error").rows_loaded == 3
    assert write_table(items, PRICE_ITEMS, path, "ignore").rows_loaded == 0
    assert write_table(items, PRICE_ITEMS, path, "append").rows_loaded == 3
    back = spark.read.parquet(path)
    assert back.columns == PRICE_ITEMS.columns and back.count() == 6
    rows = spark.createDataFrame([(D(2024, 1, 5), 1, 1, 1.0), (D(2024, 2, 5), 1, 1, 2.0)],
                                 "d date, premise_code long, item_code long, price double")
    rows = rows.withColumn("date", prices.utc_midnight("d"))
    rp = f"{scratch}/records"
    rep = write_table(rows, PRICE_RECORDS, rp, "append", "d")
    assert (rep.rows_loaded, rep.first, rep.last, rep.n_dates) == (2, D(2024, 1, 5), D(2024, 2, 5), 2)
    q = spark.read.parquet(rp).where(F.col("month") == F.lit(D(2024, 2, 1)))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and q.count() == 1


def test_bounded_files(spark, scratch):
    spec = TableSpec("t", "v long", None, 300)
    write_table(spark.range(1000).withColumnRenamed("id", "v").repartition(2), spec, f"{scratch}/b")
    per_file = spark.read.parquet(f"{scratch}/b").groupBy("_metadata.file_name").count().collect()
    assert sum(r["count"] for r in per_file) == 1000 and max(r["count"] for r in per_file) <= 300


def test_refresh_rerun_keeps_the_same_records(spark, scratch):
    folder = data_dir("sf0.01")
    responses = bonds.tables.bond_responses(spark, folder)
    first = f"{scratch}/h1"
    rep = bonds.refresh_bond_history(spark, responses, first, D(2027, 1, 10))
    assert rep.unparsed > 0
    second = f"{scratch}/h2"
    bonds.refresh_bond_history(spark, responses, second, D(2027, 1, 10), history_path=first)
    a, b = bonds.saved_records(spark, first), bonds.saved_records(spark, second)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    meta = spark.read.json(second).select("meta.data_sources").first()[0][0]
    assert meta.date_collected == "2027-01-10" and meta.notes == "Data from 2006-09-29 to 2027-01-10"


def test_read_prefixed_and_monthly_files(spark, scratch):
    base = f"{scratch}/files"
    for name, d in (("prices_annual_2022.parquet", D(2022, 3, 1)), ("prices_annual_2023.parquet", D(2023, 3, 1)),
                    ("prices_2024-01.parquet", D(2024, 1, 3)), ("prices_2024-03.parquet", D(2024, 3, 3))):
        spark.createDataFrame([(d, 1, 1, 1.0)], "date date, premise_code long, item_code long, price double") \
            .toPandas().to_parquet(os.path.join(base, name) if os.path.isdir(base) else (os.makedirs(base) or os.path.join(base, name)))
    annual = read_prefixed(spark, base, "prices_annual_")
    assert sorted(r.src_file for r in annual.collect()) == ["prices_annual_2022.parquet", "prices_annual_2023.parquet"]
    months = [D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1)]
    got = read_monthly(spark, base, months)
    assert sorted(r.src_file for r in got.collect()) == ["prices_2024-01.parquet", "prices_2024-03.parquet"]
    assert read_monthly(spark, base, [D(2025, 1, 1)]) is None


def test_csv_binds_by_position_and_fails_on_bad_lines(spark, scratch):
    good, bad = f"{scratch}/kwsp.csv", f"{scratch}/bad.csv"
    with open(good, "w") as fh:
        fh.write("a,b,c\n2020-01-01,5.5,\n2021-01-01,6,0.5\n")
    with open(bad, "w") as fh:
        fh.write("year,dividend,bonus\n2020-01-01,five,0\n")
    rows = funds.load_fund_csv_files(spark, [good]).orderBy("year").collect()
    assert [(r.fund, r.year, r.dividend, r.bonus) for r in rows] == [
        ("kwsp", D(2020, 1, 1), 5.5, None), ("kwsp", D(2021, 1, 1), 6.0, 0.5)]
    with pytest.raises(Exception):
        load_csv(spark, [bad], "year date, dividend double, bonus double").collect()


def test_csv_folders_round_trip(spark, scratch):
    """Names that look like numbers or need escaping in a path, a missing name, and an empty return."""
    rows = [("007", D(2020, 1, 1), 5.25, None), ("a/b: c=d", D(2021, 1, 1), 1e-7, 0.5), (None, D(2020, 1, 1), None, 0.0)]
    frame = spark.createDataFrame(rows, "fund string, year date, dividend double, bonus double")
    frame.select("year", "dividend", "bonus", "fund").write.partitionBy("fund").option("header", True).csv(f"{scratch}/funds")
    got = funds.load_fund_csv_folders(spark, f"{scratch}/funds")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_stream_drops_late_rows_and_emits_keys_once(spark, scratch):
    landing, target, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(landing)
    files = [
        [(0, D(2024, 1, 10), 1, 1, 1.0), (1, D(2024, 1, 10), 1, 1, 2.0), (2, D(2023, 12, 31), 9, 9, 1.0)],
        [(0, D(2024, 3, 1), 1, 2, 1.0), (1, D(2024, 1, 10), 1, 1, 3.0)],
        [(0, D(2024, 1, 30), 2, 2, 1.0), (1, D(2024, 1, 29), 3, 3, 1.0), (2, D(2024, 4, 1), 4, 4, None)],
    ]
    import time

    for i, rows in enumerate(files):
        path = os.path.join(landing, f"prices_2024-0{i + 1}.parquet")
        spark.createDataFrame(rows, "src_pos long, date date, premise_code long, item_code long, price double") \
            .toPandas().to_parquet(path)
        os.utime(path, (time.time() - 100 + i, time.time() - 100 + i))
    stream_prices(spark, landing, target, ckpt, D(2023, 12, 31))
    stream_prices(spark, landing, target, ckpt, D(2023, 12, 31))
    keys = sorted((r.date.date(), r.premise_code, r.item_code) for r in prices.read_records(spark, target).collect())
    # 2024-01-29 is more than 31 days before 2024-03-01, the latest date of earlier files; 2024-01-30 is not.
    assert keys == [(D(2024, 1, 10), 1, 1), (D(2024, 1, 30), 2, 2), (D(2024, 3, 1), 1, 2), (D(2024, 4, 1), 4, 4)]
    stream_prices(spark, landing, f"{scratch}/out1", f"{scratch}/ck1", D(2023, 12, 31), files_per_batch=1)
    one_by_one = sorted((r.date.date(), r.premise_code, r.item_code, r.price)
                        for r in prices.read_records(spark, f"{scratch}/out1").collect())
    together = sorted((r.date.date(), r.premise_code, r.item_code, r.price) for r in prices.read_records(spark, target).collect())
    assert one_by_one == together


def test_plans_stay_in_the_jvm_and_push_filters(spark):
    folder = data_dir("sf0.01")
    for df in (bonds.quarterly_tenure_volume(spark, folder), prices.item_price_by_state_month(spark, folder),
               prices.read_annual_price_files(spark, folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = prices.read_annual_price_files(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(src_file,prices_annual_)" in plan


def test_sink_helpers(spark, scratch):
    from ekonomi.sinks.tables import write_bounded, write_range_partitioned, write_time_partitioned

    df = spark.createDataFrame([(D(2024, 1, 5), -1), (D(2024, 3, 9), 0), (D(2025, 3, 9), 19)], "d date, code long")
    rep = write_time_partitioned(df, f"{scratch}/y", "d", "YEAR")
    assert rep.rows_loaded == 3
    years = sorted(r.year for r in spark.read.parquet(f"{scratch}/y").select("year").distinct().collect())
    assert years == [D(2024, 1, 1), D(2025, 1, 1)]
    write_range_partitioned(df, f"{scratch}/r", "code", 10)
    starts = sorted(r.range_start for r in spark.read.parquet(f"{scratch}/r").select("range_start").distinct().collect())
    assert starts == [-10, 0, 10]
    write_time_partitioned(df, f"{scratch}/u", "d", "WEEK")
    assert spark.read.parquet(f"{scratch}/u").columns == ["d", "code"]
    write_bounded(df, f"{scratch}/b", 1)
    assert spark.read.parquet(f"{scratch}/b").select("_metadata.file_name").distinct().count() == 3


def test_envelope_files_read_like_the_envelope_table(spark, scratch):
    from ekonomi.sinks.envelopes import SOURCE
    from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

    import json

    docs = {
        "alpha.json": {"data": [{"year": 2001, "dividend": 1.25, "bonus": 0.5}, {"year": 2002, "dividend": None, "bonus": 0.75}],
                      "meta": {"data_sources": [{"name": "n", "url": "u", "date_collected": "2020-01-01", "notes": None}]}},
        "beta é.json": {"data": [{"year": 2012, "dividend": 2.5, "bonus": 0.0}, {"year": 2011, "dividend": 3.75, "bonus": 0.0}],
                      "meta": {"data_sources": []}},
    }
    for name, doc in docs.items():
        with open(os.path.join(scratch, name), "w") as fh:
            json.dump(doc, fh, indent=4)
    record = StructType([StructField("year", IntegerType()), StructField("dividend", DoubleType()), StructField("bonus", DoubleType())])
    schema = StructType([StructField("data", ArrayType(record)),
                         StructField("meta", StructType([StructField("data_sources", ArrayType(SOURCE))]))])
    from ekonomi.sources.files import read_envelope_files

    got = sorted(tuple(r) for r in read_envelope_files(spark, [os.path.join(scratch, n) for n in docs], schema)
                 .select("fund", "pos", "year", "dividend", "bonus").collect())
    assert got == [("alpha.json", 0, 2001, 1.25, 0.5), ("alpha.json", 1, 2002, None, 0.75),
                   ("beta é.json", 0, 2012, 2.5, 0.0), ("beta é.json", 1, 2011, 3.75, 0.0)]


def test_rerun_after_all_rows_stored_but_no_mark(spark, scratch):
    rows = [("prices_2024-02.parquet", i, D(2024, 2, 1 + i % 28), i % 5, i % 3, float(i)) for i in range(60)]
    rows += [("prices_2024-03.parquet", i, D(2024, 2, 20 + i % 9), i % 5, i % 3, float(-i)) for i in range(30)]
    rows += [("prices_2024-01.parquet", 0, D(2024, 1, 31), 9, 9, 1.0)]
    landing = landing_rows(spark, rows)
    marks = marks_table(spark, f"{scratch}/marks", [("price_records", "2024-01-31")])
    target = f"{scratch}/t"
    plan = prices.plan_ingest(landing, spark.read.parquet(marks), D(2024, 3, 31))
    stored = prices.append_new_rows(prices.candidate_rows(landing, plan), plan, target)
    assert spark.read.parquet(marks).count() == 1
    again = prices.run_price_ingest(spark, landing, marks, target, D(2024, 3, 31))
    assert stored.extra["mark_candidate"] == D(2024, 2, 28)
    assert again.rows_loaded == 0 and again.new_mark == D(2024, 2, 28)
    back = prices.read_records(spark, target)
    assert back.count() == back.select(*prices.KEYS).distinct().count() == stored.rows_loaded
