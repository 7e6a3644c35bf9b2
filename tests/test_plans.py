"""Plan shape: batch jobs stay in the JVM, the upsert limits each key before its shuffle, and the
result does not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from mergeyard.plans import merges, queue, store_jobs
from mergeyard.plans.context import Context

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    merges.merge_uploads_in_order, merges.merge_statistics_per_file, merges.write_master_text,
    merges.merge_stats_single, store_jobs.read_feed_files, store_jobs.hot_keys_per_feed,
    queue.idle_sessions, queue.parse_notices,
])
def test_batch_plans_have_no_python(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_upsert_limits_each_key_before_the_shuffle(spark, data_dir):
    plan = _plan(merges.rebuild_master_from_uploads(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_result_does_not_depend_on_shuffle_partitions(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = merges.merge_uploads_in_order(spark, path).collect()
            results.append({(r["bucket"], r["master_key"], r["key_value"]): dict(r["fields"]) for r in rows})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_stored_masters_are_written_without_moving_rows_to_join_or_number_them(spark, data_dir):
    run = Context.open(spark, f"{data_dir}/sf0.001").announced_run()
    run.settle()
    plan = _plan(run.text_in_order())
    assert "SortMergeJoin" not in plan and "Window" not in plan
