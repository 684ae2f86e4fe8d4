"""Column expressions: bond maturity maths, text stripping and strict parsing."""

import datetime as dt

from pyspark.sql import functions as F

from ekonomi.functions.bonds import (
    issued_date,
    maturity_date,
    remaining_annual_payments,
    remaining_months,
    tenure_years,
)
from ekonomi.functions.dates import utc_date, utc_midnight
from ekonomi.functions.text import parse_decimal, parse_int, parse_iso_date, strip_ws

D = dt.date


def test_maturity_maths(spark):
    rows = [(D(2020, 3, 15),), (D(2020, 6, 30),), (D(2020, 9, 1),), (D(2022, 8, 1),)]
    df = spark.createDataFrame(rows, "trading_date date").select(
        "trading_date", F.lit("5Y").alias("tenure"), F.lit(6).alias("maturity_month"),
        F.lit(2022).alias("maturity_year"),
    ).withColumn("tenure_years", tenure_years("tenure"))
    out = df.select(
        "trading_date", issued_date().alias("issued"), maturity_date().alias("matures"),
        remaining_annual_payments().alias("pay"), remaining_months().alias("months"),
    ).orderBy("trading_date").collect()
    assert out[0].issued == D(2017, 6, 1) and out[0].matures == D(2022, 6, 1)
    assert [(r.pay, r.months) for r in out] == [(3, 27), (3, 24), (2, 21), (0, -2)]


def test_invalid_month_and_nulls_give_null(spark):
    df = spark.createDataFrame(
        [(D(2020, 1, 1), 13, 2022, 5), (D(2020, 1, 1), None, 2022, 5), (None, 6, 2022, 5)],
        "trading_date date, maturity_month int, maturity_year int, tenure_years int",
    )
    out = df.select(
        maturity_date().alias("m"), issued_date().alias("i"), remaining_annual_payments().alias("p"),
        remaining_months().alias("r"),
    ).collect()
    assert all(v is None for v in out[0]) and all(v is None for v in out[1])
    assert out[2].m == D(2022, 6, 1) and out[2].p is None and out[2].r is None


def test_tenure_years_drops_unit_without_checking(spark):
    df = spark.createDataFrame([("10Y",), ("3Y",), ("6M",), ("Y",), ("",), (None,), ("x5Y",)], "tenure string")
    assert [r[0] for r in df.select(tenure_years("tenure")).collect()] == [10, 3, 6, None, None, None, None]


def test_strip_and_strict_parse(spark):
    df = spark.createDataFrame([("\t3.50\n",), ("-0.25",), ("1e5",), ("",), (None,), (" 4 ",), ("4.0",)], "s string")
    out = df.select(
        strip_ws("s").alias("t"), parse_decimal(strip_ws("s")).alias("d"), parse_int(strip_ws("s")).alias("i")
    ).collect()
    assert [r.t for r in out] == ["3.50", "-0.25", "1e5", "", None, "4", "4.0"]
    assert [r.d for r in out] == [3.5, -0.25, None, None, None, 4.0, 4.0]
    assert [r.i for r in out] == [None, None, None, None, None, 4, None]


def test_iso_dates(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("2024-2-1",), ("junk",)], "s string")
    assert [r[0] for r in df.select(parse_iso_date("s")).collect()] == [D(2024, 2, 29), None, None, None]


def test_utc_midnight_ignores_session_zone(spark):
    prior = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kuala_Lumpur")
    try:
        df = spark.createDataFrame([(D(2024, 1, 31),)], "d date")
        row = df.select(F.unix_seconds(utc_midnight("d")).alias("s"), utc_date(utc_midnight("d")).alias("back")).first()
        assert row.s == 1706659200 and row.back == D(2024, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)
