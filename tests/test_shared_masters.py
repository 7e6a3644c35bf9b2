"""Two feeds with different key columns on one master, against the sequential model."""

from __future__ import annotations

import random

import pytest

from mergeyard.plans import merges
from mergeyard.plans.context import Context
from mergeyard.sources.store import load_store
from mergeyard.streaming import jobs as streams

from .model import Model
from .store_builder import StoreBuilder


@pytest.fixture(scope="module")
def shared():
    b = StoreBuilder().feed(0, "People", "user/p*.csv", "mstr/p.csv", "Id").feed(1, "Mail", "user/m*.csv", "mstr/p.csv", "Email", ";", "'")
    people = ["Id,Email", "1,x@", "2,y@", "3,y@", ",z@"]
    b.obj("listed", "mstr/p.csv", people)
    b.obj("listed", "user/m1.csv", ["Email;Name", "y@;Yo", "'a;b@';Quoted", "x@;"])
    b.obj("listed", "user/p1.csv", ["Id,Name", "1,One", "9,Nine"])
    b.obj("absent", "user/m1.csv", ["Email;Name", "y@;Yo", "y@;Yu", "x@;Xi"])
    b.obj("absent", "user/m2.csv", ["Email;Id", "y@;7", "w@;7"])
    b.obj("absent", "user/p1.csv", ["Id,Email", "7,new@", "8,x@"])
    for seq, (bucket, key) in enumerate([
            ("listed", "user/m1.csv"), ("absent", "user/m1.csv"), ("listed", "user/p1.csv"), ("listed", "user/m1.csv"),
            ("absent", "user/p1.csv"), ("absent", "user/m2.csv"), ("absent", "user/p1.csv"), ("absent", "user/m1.csv")], start=1):
        b.notice(seq, bucket, key, seq)
    return b.write()


def test_every_upload_merges_by_its_own_key(spark, shared):
    model = Model(shared)
    outcomes, stats, masters = model.run()
    # An upload by Id cannot merge into a master that has no such column yet.
    assert outcomes[5][0] == "Key error" and outcomes[7][0] == "Success"
    assert {r["delivery_seq"]: r["status"] for r in merges.merge_outcomes(spark, shared).collect()} == {k: v[0] for k, v in outcomes.items()}
    got = merges.merge_uploads_in_order(spark, shared).collect()
    expected = model.final_masters(masters)
    assert len(got) == len(expected) and {(r["bucket"], r["master_key"], r["key_value"]): dict(r["fields"]) for r in got} == expected
    assert {r["delivery_seq"]: r.asDict() for r in merges.merge_statistics_per_file(spark, shared).collect()} == {s["delivery_seq"]: s for s in stats}
    got = {(r["bucket"], r["master_key"], r["record_no"]): r["record_text"] for r in merges.write_master_text(spark, shared).collect()}
    assert got == {(*key, n): line for key, m in masters.items() if m["merged"] for n, line in enumerate(model.text(m))}


def test_rows_come_in_master_order(spark, shared):
    model = Model(shared)
    _, _, masters = model.run()
    got = {(r["bucket"], r["master_key"], r["row_no"]): dict(r["fields"]) for r in merges.merged_master_rows(load_store(spark, shared)).collect()}
    assert got == {(*key, n): {c: row.get(c) for c in m["cols"]} for key, m in masters.items() if m["merged"] for n, (_, row) in enumerate(m["rows"], start=1)}


@pytest.mark.parametrize("max_files", [1])
def test_streams_merge_by_every_key(spark, shared, tmp_path, max_files):
    queue = load_store(spark, shared).notices.orderBy("delivery_seq")
    path = tmp_path / "store"
    path.mkdir()
    for name in ("feeds", "objects", "object_records"):
        (path / f"{name}.parquet").symlink_to(f"{shared}/{name}.parquet")
    # One file for each delivery or two, so that batches cut the sequence.
    for n in range(0, 9, 3):
        queue.where(f"delivery_seq > {n} AND delivery_seq <= {n + 3}").coalesce(1).write.mode("append").parquet(str(path / "notices.parquet"))
    model = Model(shared)
    outcomes, stats, masters = model.run()
    out = str(tmp_path / "out")
    got = streams.stream_merge_notices(spark, str(path), checkpoint=str(tmp_path / "checkpoint"), out=out, max_files=max_files).collect()
    assert {(r["bucket"], r["master_key"], r["key_value"]): dict(r["fields"]) for r in got} == model.final_masters(masters)
    assert {r["delivery_seq"]: r["status"] for r in streams.merge_stream_outcomes(spark, out).collect()} == {k: v[0] for k, v in outcomes.items()}
    assert {r["delivery_seq"]: r.asDict() for r in streams.merge_stream_statistics(spark, out).collect()} == {s["delivery_seq"]: s for s in stats}


def test_two_keys_that_take_turns_need_no_run_for_each_turn(spark):
    draw = random.Random(5)
    b = StoreBuilder().feed(0, "People", "user/p*.csv", "mstr/p.csv", "Id").feed(1, "Mail", "user/m*.csv", "mstr/p.csv", "Email")
    value = lambda most: draw.choice(["", *range(most)])
    for bucket in ("a", "b"):
        b.obj(bucket, "mstr/p.csv", ["Id,Email", *[f"{value(9)},{value(9)}" for _ in range(12)]])
        for n in range(14):
            header = draw.choice(["Id,Email", "Id,Email,Name"])
            b.obj(bucket, f"user/{'pm'[n % 2]}{n}.csv", [header, *[",".join(str(value(12)) for _ in header.split(",")) for _ in range(3)]])
            b.notice(100 * (bucket == "b") + n + 1, bucket, f"user/{'pm'[n % 2]}{n}.csv", n)
    path = b.write()
    model = Model(path)
    _, _, masters = model.run()
    run = Context.open(spark, path).announced_run()
    got = {(r["bucket"], r["master_key"], r["record_no"]): r["record_text"] for r in run.master_text().collect()}
    assert got == {(*key, n): line for key, m in masters.items() for n, line in enumerate(model.text(m))}
    got = run.final_masters().collect()
    assert {(r["bucket"], r["master_key"], r["key_value"]): dict(r["fields"]) for r in got} == model.final_masters(masters)
    assert "later" not in vars(run)
