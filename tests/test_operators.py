"""Cleaning, filters, ordering, statistics and windows on small hand-built rows."""

import datetime as dt
import random
import re

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ekonomi.operators.cleaning import append_distinct, clean_lookup, dedup_first, dedup_first_by_file, drop_zero_yield
from ekonomi.operators.filters import after_watermark, event_window
from ekonomi.operators.incremental import high_water_mark, pending_days, stamp_provenance
from ekonomi.operators.ordering import dense_rank_by, number_rows
from ekonomi.operators.stats import (
    approx_quantiles,
    correlation_matrix,
    describe_columns,
    exact_quantiles,
    histogram_1d,
    histogram_2d,
    quarterly_volume,
)
from ekonomi.operators.windows import first_crossing, rolling_mean, sahm_indicator, sahm_rule
from ekonomi.sinks.tables import range_start

from .conftest import data_dir

D = dt.date


def test_drop_zero_yield_keeps_nulls(spark):
    df = spark.createDataFrame([(0.0,), (3.1,), (None,), (-0.0,)], "tra_yie_close double")
    assert sorted(drop_zero_yield(df).collect(), key=str) == sorted([(3.1,), (None,)], key=str)


def test_clean_lookup_drops_null_and_nan_codes(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "b"), (float("nan"), "c"), (2.0, "d"), (2.0, "e")],
                               "premise_code double, premise string")
    out = clean_lookup(df, "premise_code").collect()
    assert sorted((r.premise_code, r.premise) for r in out) == [(1, "a"), (2, "d"), (2, "e")]


def test_dedup_first_keeps_first_in_file_order(spark):
    rows = [("f2", 1, D(2024, 1, 1), 5.0), ("f1", 9, D(2024, 1, 1), 9.0), ("f1", 10, D(2024, 1, 1), None),
            ("f1", 3, D(2024, 1, 2), None)]
    df = spark.createDataFrame(rows, "src_file string, src_pos long, date date, price double").repartition(3)
    out = {r.date: (r.price, r.src_file, r.src_pos) for r in dedup_first(df, ["date"], ["src_file", "src_pos"], ["price"]).collect()}
    assert out == {D(2024, 1, 1): (9.0, "f1", 9), D(2024, 1, 2): (None, "f1", 3)}


def test_append_distinct_collapses_repeats_but_keeps_revisions(spark):
    cols = ["instrument", "tra_yie_close", "tot_vol"]
    history = spark.createDataFrame([("gii", "3.1", "10"), ("gii", "3.2", None)], "instrument string, tra_yie_close string, tot_vol string")
    fresh = spark.createDataFrame([("gii", "3.1", "10"), ("gii", "3.25", None), ("gii", "3.2", "")], "instrument string, tra_yie_close string, tot_vol string")
    out = sorted((tuple(r) for r in append_distinct(history, fresh, cols).collect()), key=repr)
    assert out == sorted([("gii", "3.1", "10"), ("gii", "3.2", None), ("gii", "3.25", None), ("gii", "3.2", "")], key=repr)


def test_event_window_and_after_watermark(spark):
    days = [D(2013, 4, 30), D(2013, 5, 1), D(2013, 5, 8), D(2013, 5, 15), D(2013, 5, 16)]
    df = spark.createDataFrame([(d, "3Y") for d in days] + [(D(2013, 5, 8), "5Y")], "trading_date date, tenure string")
    got = sorted(r.trading_date for r in event_window(df, D(2013, 5, 8), 7, equals={"tenure": "3Y"}).collect())
    assert got == [D(2013, 5, 1), D(2013, 5, 8), D(2013, 5, 15)]
    marks = spark.createDataFrame([(D(2024, 1, 15),), (D(2024, 1, 16),)], "date date")
    assert [r.date for r in after_watermark(marks, D(2024, 1, 15)).collect()] == [D(2024, 1, 16)]


def test_number_rows_is_dense_and_follows_order(spark):
    values = list(range(500))
    random.Random(3).shuffle(values)
    df = spark.createDataFrame([(v, v % 7) for v in values], "v long, g long").repartition(5)
    out = number_rows(df, [F.col("g"), F.col("v")], "pos").collect()
    expected = {v: i + 1 for i, v in enumerate(sorted(values, key=lambda v: (v % 7, v)))}
    assert {r.v: r.pos for r in out} == expected


def test_dense_rank_orders_tenures_numerically_with_nulls_last(spark):
    rows = [("gii", D(2020, 1, 1), "10Y", 10), ("gii", D(2020, 1, 1), "3Y", 3), ("gii", D(2020, 1, 1), "5Y", 5),
            ("gii", D(2020, 1, 1), "5Y", 5), ("gii", None, "3Y", 3), ("gii", D(2020, 1, 1), "xY", None),
            ("mgs", D(2019, 1, 1), "3Y", 3)]
    df = spark.createDataFrame(rows, "instrument string, trading_date date, tenure string, tenure_years int")
    out = dense_rank_by(df, ["instrument"], [("trading_date", True), ("tenure_years", True)], "rank").collect()
    got = sorted((r.instrument, str(r.trading_date), r.tenure, r.rank) for r in out)
    assert got == sorted([("gii", "2020-01-01", "10Y", 3), ("gii", "2020-01-01", "3Y", 1), ("gii", "2020-01-01", "5Y", 2),
                          ("gii", "2020-01-01", "5Y", 2), ("gii", "None", "3Y", 5), ("gii", "2020-01-01", "xY", 4),
                          ("mgs", "2019-01-01", "3Y", 1)])


def test_quarterly_volume_all_null_group_sums_to_zero(spark):
    df = spark.createDataFrame([("3Y", D(2020, 2, 3), None), ("3Y", D(2020, 1, 5), None), ("5Y", D(2020, 4, 1), 2.5)],
                               "tenure string, trading_date date, tot_vol double")
    out = {(r.tenure, r.quarter): (r.first_trading_date, r.total_volume) for r in quarterly_volume(df).collect()}
    assert out == {("3Y", D(2020, 1, 1)): (D(2020, 1, 5), 0.0), ("5Y", D(2020, 4, 1)): (D(2020, 4, 1), 2.5)}


def test_correlation_constant_column_is_null_and_symmetric(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0), (None, 1.0, 5.0), (4.0, None, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x.x, x.y): x.r for x in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(r) == 9 and r[("a", "a")] == 1.0 and r[("c", "c")] is None and r[("a", "c")] is None
    assert r[("a", "b")] == r[("b", "a")]
    assert r[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1])


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    row = describe_columns(df, ["v"]).first()
    assert (row.n, row.q25, row.q50, row.q75, row.min_value, row.max_value) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    assert row.std == pytest.approx(np.std([1, 2, 3, 4], ddof=1))
    one = describe_columns(spark.createDataFrame([(7.0,)], "v double"), ["v"]).first()
    assert one.std is None and one.q25 == 7.0
    none = describe_columns(spark.createDataFrame([(None, 1.0)], "v double, w double"), ["v", "w"])
    rows = {r.measure: r for r in none.collect()}
    assert rows["v"].n == 0 and rows["v"].mean is None and rows["v"].q50 is None and rows["w"].n == 1


def test_exact_quantiles_match_numpy_on_a_skewed_group(spark):
    rng = np.random.default_rng(5)
    hot = rng.integers(0, 50, 3000).astype(float)
    cold = rng.normal(size=40)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold] + [("one", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = {r.g: (r["q0.25"], r["q0.5"], r["q0.75"]) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for name, vals in (("hot", hot), ("cold", cold), ("one", np.array([2.0]))):
        assert got[name] == pytest.approx(tuple(np.quantile(vals, [0.25, 0.5, 0.75])))


def test_approx_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(11)
    vals = rng.lognormal(size=5000).round(2)
    df = spark.createDataFrame([(1, float(v)) for v in vals], "k long, v double")
    row = approx_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75]).first()
    s = np.sort(vals)
    for q, got in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        ranks = np.nonzero(s == got)[0] + 1
        assert ranks.size and min(abs(ranks - q * len(s))) <= 0.01 * len(s) + 1


def test_histogram_2d_edges(spark):
    df = spark.createDataFrame([(200, 5.0), (25, 0.5), (201, 1.0), (None, 1.0), (0, 0.0)], "x int, y double")
    cells = {(r.x_bin, r.y_bin): r.n for r in histogram_2d(df, "x", "y", (0, 200, 8), (0.0, 5.0, 10)).collect()}
    assert len(cells) == 80 and cells[(7, 9)] == 1 and cells[(1, 1)] == 1 and cells[(0, 0)] == 1
    assert sum(cells.values()) == 3


def test_histogram_1d_constant_and_top_edge(spark):
    same = histogram_1d(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 10).orderBy("bin").collect()
    assert same[0].lo == 2.5 and sum(r.n for r in same) == 2 and same[5].n == 2
    df = spark.createDataFrame([(0.0,), (10.0,), (5.0,), (float("nan"),), (None,)], "v double")
    out = histogram_1d(df, "v", 10).orderBy("bin").collect()
    assert out[9].n == 1 and out[0].n == 1 and out[5].n == 1 and sum(r.n for r in out) == 3


def test_rolling_mean_needs_every_row(spark):
    vals = [1, 2, 3, None, 5, 6, 7]
    df = spark.createDataFrame([(1, D(2020, m + 1, 1), None if v is None else float(v)) for m, v in enumerate(vals)],
                               "s long, date date, u double")
    out = [r.u_ma3 for r in rolling_mean(df, ["u"], 3, ["s"]).orderBy("date").collect()]
    assert out == [None, None, 2.0, None, None, None, 6.0]


def test_sahm_indicator_and_first_crossing(spark):
    months = [D(2020 + m // 12, m % 12 + 1, 1) for m in range(12)]
    rows = [(1, d, 3.0 if i < 11 else 6.0) for i, d in enumerate(months)] + [(2, d, 4.0) for d in months]
    df = spark.createDataFrame(rows, "s long, date date, u double")
    ind = sahm_indicator(df, ["u"], ["s"])
    vals = [r.u for r in ind.where("s = 1").orderBy("date").collect()]
    assert vals[:11] == [None] * 11 and vals[11] == pytest.approx(0.75)
    cross = {r.s: r.crossing_date for r in first_crossing(ind, "u", ["s"]).collect()}
    assert cross == {1: months[11], 2: None}


def test_sahm_rule_uses_prior_low(spark):
    rows = [(1, D(2020 + m // 12, m % 12 + 1, 1), 3.0 if m < 14 else 5.0) for m in range(16)]
    out = sahm_rule(spark.createDataFrame(rows, "s long, date date, u double"), "u", ["s"]).orderBy("date").collect()
    assert out[13].prior_low is None and out[14].prior_low == 3.0
    assert out[14].sahm_value == pytest.approx(2 / 3) and out[14].triggered is True
    assert out[15].triggered is True and out[2].triggered is None


def test_range_start_never_negative_modulo(spark):
    df = spark.createDataFrame([(-1,), (0,), (19,), (1999,)], "c long")
    assert [r[0] for r in df.select(range_start(F.col("c"), 10)).collect()] == [-10, 0, 10, 1990]


def test_high_water_mark_defaults_and_pending_days(spark):
    recs = spark.createDataFrame([("gii", "2024-01-05"), ("gii", "2023-12-31"), ("gii", "bad"), ("mgs", None)],
                                 "instrument string, trading_date string")
    marks = {r.instrument: r.mark_date for r in high_water_mark(recs, ["gii", "mgs", "bills"]).collect()}
    assert marks == {"gii": D(2024, 1, 5), "mgs": D(2006, 9, 28), "bills": D(2006, 9, 28)}
    start = spark.createDataFrame([(D(2024, 1, 5),)], "mark date")
    days = pending_days(start, D(2024, 1, 7)).orderBy("position").collect()
    assert [(r.day, r.position) for r in days] == [(D(2024, 1, 7), 1), (D(2024, 1, 6), 2), (D(2024, 1, 5), 3)]
    assert pending_days(start, D(2024, 1, 4)).count() == 0


def test_stamp_provenance_only_first_source(spark):
    df = spark.createDataFrame(
        [([("a", "u1", "2020-01-01", "n1"), ("b", "u2", "2021-01-01", None)],), ([],)],
        "src array<struct<name:string,url:string,date_collected:string,notes:string>>",
    ).select(F.struct(F.col("src").alias("data_sources")).alias("meta"))
    out = df.select(stamp_provenance(F.col("meta"), D(2027, 1, 10), D(2006, 9, 29)).alias("m")).collect()
    first, second = out[0].m.data_sources
    assert (first.name, first.url, first.date_collected, first.notes) == ("a", "u1", "2027-01-10", "Data from 2006-09-29 to 2027-01-10")
    assert (second.name, second.date_collected, second.notes) == ("b", "2021-01-01", None)
    assert out[1].m.data_sources == []


def test_positions_by_major_match_a_full_sort(spark):
    from ekonomi.operators.ordering import positions_by_major

    rng = random.Random(7)
    rows = [(rng.choice(["a", "b"]), rng.choice([None, 1, 2, 3]), rng.choice([None, 5, 6]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "p string, d long, t long, id long").repartition(4)
    out = positions_by_major(df, [("d", False)], [("t", True), ("id", False)], "pos", partition=["p"]).collect()

    def key(r):
        return ((r[1] is not None, r[1] or 0), (r[2] is None, r[2] or 0), r[3])

    for part in ("a", "b"):
        expected = {r[3]: i + 1 for i, r in enumerate(sorted((r for r in rows if r[0] == part), key=key))}
        assert {r.id: r.pos for r in out if r.p == part} == expected

    dense = positions_by_major(df, [("d", True)], [("t", True)], "rank", dense=True).collect()
    distinct = sorted({(r[1], r[2]) for r in rows}, key=lambda k: ((k[0] is None, k[0] or 0), (k[1] is None, k[1] or 0)))
    want = {k: i + 1 for i, k in enumerate(distinct)}
    assert all(r["rank"] == want[(r.d, r.t)] for r in dense) and len(dense) == 300


def test_distinct_values_count_rows(spark):
    from ekonomi.operators.stats import distinct_values

    df = spark.createDataFrame([("3Y",), ("3Y",), ("10Y",), (None,)], "tenure string")
    assert {r.tenure: r.n_rows for r in distinct_values(df, "tenure").collect()} == {"3Y": 2, "10Y": 1}

ROWS = st.lists(
    st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.integers(0, 20), st.integers(0, 3),
              st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
    min_size=1, max_size=40,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_dedup_and_positions_do_not_depend_on_partitioning(spark, rows, parts):
    from ekonomi.operators.ordering import positions_by_major

    df = spark.createDataFrame(rows, "src_file string, src_pos long, k long, price double")
    one = dedup_first(df.coalesce(1), ["k"], ["src_file", "src_pos"], ["price"]).collect()
    many = dedup_first(df.repartition(parts), ["k"], ["src_file", "src_pos"], ["price"]).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)
    best = {}
    for f, p, k, price in rows:
        if k not in best or (f, p) < best[k][:2]:
            best[k] = (f, p, price)
    assert {r.k: (r.src_file, r.src_pos) for r in one} == {k: v[:2] for k, v in best.items()}
    packed = dedup_first_by_file(df.repartition(parts), ["k"], "src_file", "src_pos", ["price"])
    assert packed.schema == dedup_first(df, ["k"], ["src_file", "src_pos"], ["price"]).schema
    assert sorted(map(tuple, packed.collect()), key=repr) == sorted(map(tuple, one), key=repr)
    ranked = positions_by_major(df.repartition(parts), [("k", True)], [("src_file", True), ("src_pos", True)], "r",
                                dense=True).collect()
    keys = sorted({(k, f, p) for f, p, k, _ in rows})
    assert all(r.r == keys.index((r.k, r.src_file, r.src_pos)) + 1 for r in ranked)


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_broadcast_only_within_row_and_byte_bounds(spark):
    from ekonomi.operators.joins import broadcast_if_small, lookup_join

    facts = spark.range(50).select((F.col("id") % 7).alias("k"))
    lookup = spark.createDataFrame([(i, "x" * 40) for i in range(5)], "k long, name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(facts.join(broadcast_if_small(lookup), "k"))
        # Five rows of about 60 bytes: over a 200-byte bound, or a 4-row bound, it is not broadcast.
        assert "BroadcastHashJoin" not in _plan(facts.join(broadcast_if_small(lookup, max_bytes=200), "k"))
        assert "BroadcastHashJoin" not in _plan(facts.join(broadcast_if_small(lookup, max_rows=4), "k"))
        joined = lookup_join(facts, lookup, "k")
        assert joined.count() == 50 and joined.where(F.col("name").isNull()).count() == 14
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dedup_by_file_orders_very_large_positions(spark):
    df = spark.createDataFrame([("f1", 1 << 40, 1, 2.0), ("f1", 3, 1, 1.0), ("f0", 1 << 62, 2, 4.0), ("f1", 0, 2, 3.0)],
                               "src_file string, src_pos long, k long, price double")
    got = dedup_first_by_file(df, ["k"], "src_file", "src_pos", ["price"]).collect()
    assert sorted(map(tuple, got)) == [(1, 1.0, "f1", 3), (2, 4.0, "f0", 1 << 62)]


def test_dedup_by_file_sorts_missing_file_names_first(spark):
    rows = [(None, 5, 1, 1.0), ("f1", 0, 1, 2.0), ("f2", 1, 2, 3.0), (None, 2, 3, None)]
    df = spark.createDataFrame(rows, "src_file string, src_pos long, k long, price double")
    packed = dedup_first_by_file(df, ["k"], "src_file", "src_pos", ["price"]).collect()
    generic = dedup_first(df, ["k"], ["src_file", "src_pos"], ["price"]).collect()
    assert sorted(map(tuple, packed), key=repr) == sorted(map(tuple, generic), key=repr)
    assert {r.k: r.src_file for r in packed} == {1: None, 2: "f2", 3: None}
    unplaced = spark.createDataFrame([("f1", None, 1, 1.0), ("f1", -9, 1, 2.0)], "src_file string, src_pos long, k long, price double")
    assert [tuple(r) for r in dedup_first_by_file(unplaced, ["k"], "src_file", "src_pos", ["price"]).collect()] == [(1, 1.0, "f1", None)]


def test_dedup_by_file_shuffles_rows_once_with_a_single_number_for_their_place(spark):
    df = spark.createDataFrame([("f1", i, i % 3, i % 2, float(i)) for i in range(20)], "f string, pos long, a long, b long, price double")
    first = dedup_first_by_file(df, ["a", "b"], "f", "pos", ["price"], ["a"])
    assert "decimal" not in _plan(first)
    before = _plan(first).count("Exchange hashpartitioning(a")
    # Counting by a column that keeps rows together needs no further shuffle.
    assert before == 1 and _plan(first.groupBy("a").count()).count("Exchange hashpartitioning(a") == 1
    assert sorted((r.a, r.b, r.pos) for r in first.collect()) == sorted((i % 3, i % 2, i) for i in range(6))


def test_item_prices_are_summed_up_where_they_were_deduplicated(spark):
    from ekonomi.plans.prices import item_price_by_state_month

    plan = _plan(item_price_by_state_month(spark, data_dir("sf0.001")))
    assert not re.search(r"Exchange hashpartitioning\([^)]*state#[^)]*premise_code", plan)


def test_price_quality_computes_its_observations_once(spark):
    from ekonomi.plans.prices import price_anomalies

    price = F.when(F.col("id") == 0, None).when(F.col("id") < 3, 0.0).when(F.col("id") == 9, 500.0).otherwise(2.0)
    found = price_anomalies(spark.range(10).select(F.lit(1).alias("item_code"), price.alias("price")))
    assert [tuple(r) for r in found.collect()] == [(1, 10, 1, 2, 2.0, 1)]
    assert "Range" not in _plan(found)
