"""Streaming jobs equal their batch counterparts, whatever the batch cuts, and resume after a stop."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mergeyard.functions.delimited import encode_record, encoded_bytes
from mergeyard.operators.notices import parse_notices
from mergeyard.operators.routing import Registry
from mergeyard.operators.sessions import sessions
from mergeyard.plans import merges, queue
from mergeyard.plans.context import Context
from mergeyard.streaming import jobs

PIECES = 4


@pytest.fixture(scope="module")
def split_store(data_dir):
    """A copy of the smallest store whose queue is also cut into time-ordered files."""
    src = f"{data_dir}/sf0.001"
    dst = tempfile.mkdtemp(prefix="split-store-")
    for t in ("feeds", "objects", "object_records", "notices"):
        shutil.copy(f"{src}/{t}.parquet", f"{dst}/{t}.parquet")
    table = pq.read_table(f"{src}/notices.parquet").sort_by([("received_at", "ascending")])
    os.makedirs(f"{dst}/notices_parts")
    step = -(-table.num_rows // PIECES)
    for i in range(PIECES):
        pq.write_table(table.slice(i * step, step), f"{dst}/notices_parts/part-{i:03d}.parquet")
    return dst


def _as_stream_input(split_store, upto):
    """A store folder whose ``notices/`` holds the first ``upto`` queue files."""
    d = f"{split_store}/view-{upto}"
    if not os.path.exists(d):
        os.makedirs(f"{d}/notices")
        for t in ("feeds", "objects", "object_records"):
            os.symlink(f"{split_store}/{t}.parquet", f"{d}/{t}.parquet")
        os.symlink(f"{split_store}/notices.parquet", f"{d}/notices.parquet")
    for i in range(upto):
        _add_part(split_store, d, i)
    return d


def _add_part(split_store, d, i):
    """Copy queue file ``i`` in; files arrive in queue order, as the stream reads them by age."""
    target = f"{d}/notices/part-{i:03d}.parquet"
    if not os.path.exists(target):
        shutil.copy(f"{split_store}/notices_parts/part-{i:03d}.parquet", target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _masters(df):
    return {(r["bucket"], r["master_key"], r["key_value"]): dict(r["fields"]) for r in df.collect()}


def test_stream_merge_equals_batch_across_batches_and_restart(spark, split_store):
    expected = _masters(merges.merge_uploads_in_order(spark, split_store))
    run_dir = tempfile.mkdtemp(prefix="stream-merge-")
    ckpt, out = f"{run_dir}/checkpoint", f"{run_dir}/out"
    d = _as_stream_input(split_store, 2)
    jobs.stream_merge_notices(spark, d, checkpoint=ckpt, out=out, max_files=1)
    for i in range(2, PIECES):
        _add_part(split_store, d, i)
    got = _masters(jobs.stream_merge_notices(spark, d, checkpoint=ckpt, out=out, max_files=1))
    assert got == expected
    stats = {r["delivery_seq"]: r.asDict() for r in jobs.merge_stream_statistics(spark, out).collect()}
    batch_stats = {r["delivery_seq"]: r.asDict() for r in merges.merge_statistics_per_file(spark, split_store).collect()}
    assert stats == batch_stats
    registry = Registry.from_table(spark.read.parquet(f"{split_store}/feeds.parquet"))
    text = {(r["bucket"], r["master_key"], r["record_no"]): r["record_text"]
            for r in jobs.merge_stream_text(spark, out, registry).collect()}
    batch_text = {(r["bucket"], r["master_key"], r["record_no"]): r["record_text"]
                  for r in merges.write_master_text(spark, split_store).collect()}
    assert text == batch_text
    outcomes = {r["delivery_seq"]: r["status"] for r in jobs.merge_stream_outcomes(spark, out).collect()}
    assert outcomes == {r["delivery_seq"]: r["status"] for r in merges.merge_outcomes(spark, split_store).collect()}


def test_stream_route_notices_once_per_delivery(spark, split_store):
    d = _as_stream_input(split_store, PIECES)
    got = jobs.stream_route_notices(spark, d, max_files=1)
    rows = got.collect()
    assert len(rows) == len({r["delivery_seq"] for r in rows})
    batch = {r["delivery_seq"]: (r["is_valid"], r["bucket"], r["object_key"])
             for r in parse_notices(spark.read.parquet(f"{split_store}/notices.parquet")).collect()}
    assert {r["delivery_seq"]: (r["is_valid"], r["bucket"], r["object_key"]) for r in rows} == batch


def test_stream_dedupe_deliveries_matches_batch(spark, split_store):
    d = _as_stream_input(split_store, PIECES)
    got = {r["msg_id"]: r["delivery_seq"] for r in jobs.stream_dedupe_deliveries(spark, d, max_files=1).collect()}
    expected = {r["msg_id"]: r["first_delivery_seq"] for r in queue.dedupe_deliveries(spark, split_store).collect()}
    assert got == expected


def test_stream_sessions_match_batch(spark, split_store):
    d = _as_stream_input(split_store, PIECES)
    got = sorted(tuple(r) for r in jobs.stream_idle_sessions(spark, d, max_files=1).select(
        "bucket", "session_start", "last_received_at", "deliveries").collect())
    usable = parse_notices(spark.read.parquet(f"{split_store}/notices.parquet")).where("is_valid")
    expected = sorted(tuple(r) for r in sessions(usable, "received_at", jobs.IDLE_GAP, ["bucket"]).select(
        "bucket", "session_start", "last_received_at", "deliveries").collect())
    assert got == expected


def test_stream_hourly_outcomes_match_batch(spark, split_store):
    d = _as_stream_input(split_store, PIECES)
    got = sorted(tuple(r) for r in jobs.stream_outcome_counts_hourly(spark, d, max_files=1).select(
        "window_start", "status", "deliveries").collect())
    out = merges.merge_outcomes(spark, split_store)
    expected = sorted(tuple(r) for r in out.groupBy(F.window("received_at", "1 hour").start.alias("w"), "status")
                      .agg(F.count(F.lit(1))).collect())
    assert got == expected


def test_written_masters_are_not_numbered(spark, data_dir):
    rows, columns = spark.createDataFrame([], jobs._ROWS), spark.createDataFrame([], jobs._COLS)
    text = jobs._master_records(Context.open(spark, f"{data_dir}/sf0.001"), rows, columns)
    assert "Window" not in text._jdf.queryExecution().optimizedPlan().toString()


def test_a_merge_encodes_masters_once_and_spreads_its_result(spark, data_dir, monkeypatch):
    """Ordering the text reads its records several times, so they are stored by then. Files of large masters share a task when
    they are read, so the rows are spread before they get their fields."""
    written, publish = [], jobs.publish_masters

    def recording(records, *args, **kwargs):
        written.append(records._jdf.queryExecution().optimizedPlan().toString())
        return publish(records, *args, **kwargs)

    monkeypatch.setattr(jobs, "publish_masters", recording)
    merged = jobs.stream_merge_notices(spark, f"{data_dir}/sf0.001")
    assert len(written) == 1 and "Join" not in written[0] and "array_join" not in written[0]
    assert "RepartitionByExpression" in merged._jdf.queryExecution().optimizedPlan().toString()


def test_statistics_are_planned_adaptively(spark, data_dir, monkeypatch):
    """In a stream's own session every small table of the statistics would take as many tasks as a large one."""
    adaptive, measure = [], jobs._batch_statistics

    def recording(*args):
        stats = measure(*args)
        adaptive.append(stats.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return stats

    monkeypatch.setattr(jobs, "_batch_statistics", recording)
    assert jobs.stream_merge_statistics(spark, f"{data_dir}/sf0.001").count() > 0
    assert adaptive == ["true"]


def test_a_merge_stores_its_records_as_text(spark, data_dir, monkeypatch):
    """Lists of values take several times as long to store and to move as the text they come from."""
    stored, store = {}, jobs.materialize

    def recording(df, name="table", *args):
        stored[name] = df.dtypes
        return store(df, name, *args)

    monkeypatch.setattr(jobs, "materialize", recording)
    jobs.stream_merge_notices(spark, f"{data_dir}/sf0.001")
    assert "array<string>" not in dict(stored["batch-records"]).values()
    assert ("record_text", "string") in stored["merged-rows"]


def test_texts_know_the_size_and_key_of_their_values(spark, data_dir):
    cat = Context.open(spark, f"{data_dir}/sf0.001").catalog
    files = cat.files.where("parseable")
    for delimiter, qualifier in ((",", '"'), ("|", "'")):
        d, q = F.lit(delimiter), F.lit(qualifier)
        texts = cat.keyed_texts(files.select("object_id", "key_position", d.alias("delimiter"), q.alias("qualifier")))
        got = texts.select("object_id", "record_no", "key_value", "value_bytes")
        want = cat.parsed().select("object_id", "record_no", "key_value", encoded_bytes(F.col("values"), d, q).alias("value_bytes"))
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).isEmpty()
        plain = texts.where("plain_fields IS NOT NULL").join(cat.parsed(), ["object_id", "record_no"])
        written = encode_record(F.slice("values", F.lit(1), F.col("plain_fields")), d, q)
        assert plain.count() > 0 and plain.where(written != F.col("record_text")).isEmpty()
