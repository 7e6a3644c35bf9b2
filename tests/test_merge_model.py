"""The set-based Spark merge equals a sequential, one-delivery-at-a-time model of it."""

from __future__ import annotations

import datetime as dt

import pytest

from mergeyard.plans import merges

from .model import Model


@pytest.fixture(scope="module")
def model_run(store_path):
    m = Model(store_path)
    outcomes, stats, masters = m.run()
    return m, outcomes, stats, masters


def _key(r):
    return (r["bucket"], r["master_key"], r["key_value"])


def test_outcomes_match_model(spark, store_path, model_run):
    _, outcomes, _, _ = model_run
    got = {r["delivery_seq"]: (r["status"], r["bucket"], r["object_key"], r["feed_name"], r["master_key"])
           for r in merges.merge_outcomes(spark, store_path).collect()}
    assert got == outcomes


def test_final_masters_match_model(spark, store_path, model_run):
    m, _, _, masters = model_run
    expected = m.final_masters(masters)
    rows = merges.merge_uploads_in_order(spark, store_path).collect()
    got = {_key(r): dict(r["fields"]) for r in rows}
    assert len(rows) == len(got), "one row per master and key value"
    assert got == expected


def test_statistics_per_file_match_model(spark, store_path, model_run):
    _, _, stats, _ = model_run
    got = {r["delivery_seq"]: r.asDict() for r in merges.merge_statistics_per_file(spark, store_path).collect()}
    assert got == {s["delivery_seq"]: s for s in stats}


def test_statistics_chain(spark, store_path):
    rows = sorted(merges.merge_statistics_per_file(spark, store_path).collect(),
                  key=lambda r: (r["bucket"], r["master_key"], r["delivery_seq"]))
    prev = {}
    for r in rows:
        k = (r["bucket"], r["master_key"])
        if k in prev:
            assert r["mstr_prev_row_count"] == prev[k]["mstr_new_row_count"]
            assert r["mstr_prev_file_size"] == prev[k]["mstr_new_file_size"]
        assert r["stg_duplicates"] + r["stg_distinct_row_count"] == r["stg_row_count"]
        prev[k] = r


def test_master_text_matches_model(spark, store_path, model_run):
    m, _, _, masters = model_run
    expected = {}
    for (b, mk), st in masters.items():
        if st["merged"]:
            for i, line in enumerate(m.text(st)):
                expected[(b, mk, i)] = line
    got = {(r["bucket"], r["master_key"], r["record_no"]): r["record_text"]
           for r in merges.write_master_text(spark, store_path).collect()}
    assert got == expected


def test_rebuild_matches_model(spark, store_path):
    m = Model(store_path)
    _, _, masters = m.run(ignore_masters=True)
    got = {_key(r): dict(r["fields"]) for r in merges.rebuild_master_from_uploads(spark, store_path).collect()}
    assert got == m.final_masters(masters)


def test_master_as_of_matches_model(spark, store_path):
    m = Model(store_path)
    times = sorted(n["received_at"] for n in m.notices)
    instant = times[len(times) // 2]
    _, _, masters = m.run(until=instant)
    got = {_key(r): dict(r["fields"])
           for r in merges.master_as_of(spark, store_path, instant.astimezone(dt.timezone.utc)).collect()}
    assert got == m.final_masters(masters)


def test_single_upload_statistics_match_model(spark, store_path):
    expected = Model(store_path).single()
    rows = merges.merge_stats_single(spark, store_path).collect()
    got = {r["object_id"]: {k: r[k] for k in next(iter(expected.values()))} for r in rows}
    assert got == expected
    ups = {r["object_id"]: r["update_count"] for r in merges.count_updates(spark, store_path).collect()}
    ins = {r["object_id"]: r["new_record_count"] for r in merges.count_inserts(spark, store_path).collect()}
    assert ups == {k: v["update_count"] for k, v in expected.items()}
    assert ins == {k: v["new_record_count"] for k, v in expected.items()}


def _successes(m, outcomes):
    """Success deliveries in receipt order: (delivery_seq, bucket, key, master_key, key set)."""
    out = []
    for n in m.notices:
        st, b, k, _, mk = outcomes[n["delivery_seq"]]
        if st == "Success":
            r = m.route(k)
            up = m.parse(m.by_key[(b, k)])
            out.append((n["delivery_seq"], b, k, mk, {row.get(r["primary_key"]) for _, row in up.rows}, up.header))
    return out


def test_format_merge_report_matches_model(spark, store_path, model_run):
    _, _, stats, _ = model_run
    names = ["stg_file_name", "mstr_file_name", "stg_row_count", "stg_column_count", "stg_file_size",
             "stg_duplicates", "stg_distinct_row_count", "mstr_prev_row_count", "mstr_prev_column_count",
             "mstr_prev_file_size", "mstr_new_row_count", "mstr_new_column_count", "mstr_new_file_size",
             "update_count", "new_record_count"]
    expected = {}
    for s in stats:
        lines = [f"{n}: {s[n]}" + (" " if i == 0 else "") for i, n in enumerate(names)]
        expected[s["delivery_seq"]] = "".join(line + "\n" for line in lines)
    got = {r["delivery_seq"]: r["report"] for r in merges.format_merge_report(spark, store_path).collect()}
    assert got == expected
