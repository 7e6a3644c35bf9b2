"""Streams over deliveries that arrive days out of order, one file at a time. All input is made up for these tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mergeyard.plans import merges, queue
from mergeyard.streaming import jobs
from tests.store_builder import StoreBuilder

DAY = 24 * 60


@pytest.fixture()
def store():
    """A store whose queue is a folder with one file per delivery, newest first."""
    b = StoreBuilder().feed(1, "People", "user/people*.csv", "mstr/people.csv", "Person")
    for n, bucket in enumerate(["007", "007", "7", "007"]):
        b.obj(bucket, f"user/people{n}.csv", ["Person,Town", f"p{n},t{n}", f"same,t{n}"])
        b.notice(n, bucket, f"user/people{n}.csv", minute=n * 3 * DAY + 5)
    b.notice(9, "007", "user/people0.csv", minute=6, msg_id="msg-0")  # a redelivery
    path = b.write()
    table = pq.read_table(f"{path}/notices.parquet")
    os.mkdir(f"{path}/notices")
    for n, row in enumerate(sorted(table.to_pylist(), key=lambda r: r["received_at"], reverse=True)):
        file = f"{path}/notices/{n}.parquet"
        pq.write_table(pa.Table.from_pylist([row], schema=table.schema), file)
        os.utime(file, (1_700_000_000 + n, 1_700_000_000 + n))
    return path


def rows(df):
    return sorted(map(str, df.collect()))


def test_no_delivery_is_lost(spark, store):
    routed = jobs.stream_route_notices(spark, store, max_files=1)
    assert sorted(r["delivery_seq"] for r in routed.collect()) == [0, 1, 2, 3, 9]


def test_each_message_passes_once(spark, store):
    passed = jobs.stream_dedupe_deliveries(spark, store, max_files=2)
    assert sorted(r["msg_id"] for r in passed.collect()) == ["msg-0", "msg-1", "msg-2", "msg-3"]


def test_masters_do_not_depend_on_arrival(spark, store):
    merged = jobs.stream_merge_notices(spark, store, max_files=1)
    assert rows(merged) == rows(merges.merge_uploads_in_order(spark, store))
    assert {r["bucket"] for r in merged.collect()} == {"007", "7"}


def test_a_closed_hour_stays_as_it_is(spark, store):
    counts = jobs.stream_outcome_counts_hourly(spark, store, max_files=1).collect()
    assert [(r["status"], r["deliveries"]) for r in counts] == [("Success", 1)]  # every older hour was closed already


def test_sessions_hold_every_delivery(spark, store):
    found = jobs.stream_idle_sessions(spark, store, max_files=9)
    assert sum(r["deliveries"] for r in found.collect()) == sum(r["deliveries"] for r in queue.idle_sessions(spark, store).collect()) == 5


@pytest.mark.parametrize("minutes", [[10, 20, 30, 12], [0, 30, 15, 60, 44, 45, 20], [90, 0, 14, 28, 76, 62, 48]])
def test_sessions_do_not_depend_on_the_order_of_batches(spark, minutes):
    b = StoreBuilder().feed(1, "People", "user/people*.csv", "mstr/people.csv", "Person")
    for n, minute in enumerate(minutes):
        b.notice(n, "b", "user/people.csv", minute=minute)
    b.obj("b", "user/people.csv", ["Person", "p"])
    path = b.write()
    table = pq.read_table(f"{path}/notices.parquet")
    os.mkdir(f"{path}/notices")
    for n in range(len(minutes)):
        pq.write_table(table.slice(n, 1), f"{path}/notices/{n}.parquet")
        os.utime(f"{path}/notices/{n}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))
    expected, last = [], None
    for minute in sorted(minutes):
        if last is None or minute - last >= 15:
            expected.append(0)
        expected[-1] += 1
        last = minute
    found = jobs.stream_idle_sessions(spark, path, max_files=1).orderBy("session_start").collect()
    assert [r["deliveries"] for r in found] == expected
