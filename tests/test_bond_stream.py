"""The stream of current bond quotes: any order of arrival, any batches, restarts."""

import datetime as dt
import itertools
import json

import pytest

from ekonomi.plans import bonds_sql
from ekonomi.streaming.bonds import read_current_quotes, stream_bond_quotes, stream_current_quotes

from .conftest import data_dir
from .frames import assert_same, duck

RESPONSES = "fetch_id long, request_date date, fetched_at timestamp, status int, body string"
DAY = dt.date(2026, 1, 30)


def response(fetch_id, stamp, closes, day=DAY, hour=0, status=200):
    """A made-up feed response that lists one security for each closing yield."""
    records = [{" trading_date": day.isoformat(), "tenure": "3Y", "tra_yie_close ": close} for close in closes]
    body = json.dumps({"data": {"malaysian_government_securities": records}, "meta": {"last_updated": stamp}})
    return (fetch_id, day, dt.datetime(2026, 2, 1, hour), status, body)


REVISIONS = [
    response(1, "2026-01-30 18:00:00", ["3.1", "3.2", "3.3"]),
    response(2, "2026-01-31 09:00:00", ["3.1", "3.1"]),
    response(3, "2026-01-31 09:00:00", ["3.4"], hour=5),
    response(4, None, ["9.9"], hour=9),
    response(5, "2026-02-09 00:00:00", [], hour=9),
    response(6, "2026-02-09 00:00:00", ["9.9"], status=500),
    response(7, "2026-01-30 18:00:00", ["2.5"], day=DAY + dt.timedelta(days=2)),
]
CURRENT = {(DAY, 3, "3.4"), (DAY + dt.timedelta(days=2), 7, "2.5")}


@pytest.mark.parametrize("order", list(itertools.permutations(range(7)))[::997])
def test_arrival_and_restarts_do_not_matter(spark, scratch, order):
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/quotes", f"{scratch}/checkpoint"
    for part in (order[:3], order[3:5], order[5:]):
        for i in part:
            spark.createDataFrame([REVISIONS[i]], RESPONSES).coalesce(1).write.mode("append").parquet(landing)
        stream_current_quotes(spark, landing, table, checkpoint, files_per_batch=2)
    got = read_current_quotes(spark, table).collect()
    assert len(got) == 2 and {(r.request_date, r.fetch_id, r.tra_yie_close) for r in got} == CURRENT


def test_lost_batch_output_is_written_again(spark, scratch, monkeypatch):
    """A stop after the state was updated but before the table was: the restart replays the batch."""
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/quotes", f"{scratch}/checkpoint"
    spark.createDataFrame(REVISIONS, RESPONSES).coalesce(1).write.parquet(landing)
    with monkeypatch.context() as patched:
        def stop(revisions, path):
            revisions.count()
            raise RuntimeError("stopped")

        patched.setattr("ekonomi.streaming.bonds.replace_days", stop)
        with pytest.raises(Exception, match="stopped"):
            stream_current_quotes(spark, landing, table, checkpoint)
    assert read_current_quotes(spark, table).count() == 0
    stream_current_quotes(spark, landing, table, checkpoint)
    assert {(r.request_date, r.fetch_id, r.tra_yie_close) for r in read_current_quotes(spark, table).collect()} == CURRENT


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_matches_sql(spark, scale):
    assert_same(stream_bond_quotes(spark, data_dir(scale)), duck(data_dir(scale)), bonds_sql.CURRENT_BOND_QUOTES, scale)
