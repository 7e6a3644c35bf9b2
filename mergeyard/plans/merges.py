"""Merge jobs: apply uploads to masters and report what every merge did.

Each job takes the SparkSession and the folder holding the store's tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import MASTER, STATUS_SUCCESS, MergeRun, build_run, single_statistics, upload_status
from ..operators.routing import route_frame, strip_prefix
from ..operators.shared_masters import merge_in_order, statuses_in_order
from ..session import fresh_dir, materialize
from ..sources.files import publish_masters
from ..sources.store import Store
from .context import Context

STAT_COLUMNS = [
    "stg_file_name", "mstr_file_name", "stg_row_count", "stg_column_count", "stg_file_size", "stg_duplicates",
    "stg_distinct_row_count", "mstr_prev_row_count", "mstr_prev_column_count", "mstr_prev_file_size",
    "mstr_new_row_count", "mstr_new_column_count", "mstr_new_file_size", "update_count", "new_record_count",
]


def _names(df: DataFrame) -> DataFrame:
    return df.withColumn("stg_file_name", strip_prefix(F.col("object_key"), "user/")).withColumn(
        "mstr_file_name", strip_prefix(F.col("master_key"), "mstr/")
    )


def _published(spark: SparkSession, run: MergeRun, out: str | None) -> MergeRun:
    """Write the run's masters as delimited text in their feed's dialect, as a new version under ``out``
    (a fresh work folder if none is given). The surviving rows are stored once for this and for the result."""
    run.settle()
    publish_masters(run.text_in_order(), out or fresh_dir(spark, "masters"), time.time_ns())
    return run


def merge_uploads_in_order(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Apply every announced upload in receipt order to its feed's master, write every changed master,
    and return the final masters: one row per key value, ``fields`` mapping every master column to its text."""
    return _published(spark, Context.open(spark, path).announced_run(), out).final_masters()


def merge_with_inferred_types(spark: SparkSession, path: str) -> DataFrame:
    """As ``merge_uploads_in_order``, but keys compare as integers in every file whose key column
    infers as BIGINT, so zero-padded ids such as ``007`` and ``7`` update one row. ``key_value``
    is the key as compared (``7``); field values are kept as written."""
    return Context.open(spark, path).announced_run(infer_key_types=True).final_masters()


def merge_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """The outcome of every distinct delivery: invalid, unrouted, missing file, parse error,
    key error or success."""
    out = Context.open(spark, path).outcomes()
    return out.select("delivery_seq", "msg_id", "received_at", "bucket", "object_key", "feed_name", "master_key",
                      "status")


def merge_statistics_per_file(spark: SparkSession, path: str) -> DataFrame:
    """The fifteen statistics of every successful merge, each against the master as the earlier
    merges left it."""
    stats = Context.open(spark, path).announced_run().file_statistics()
    return _names(stats).select("delivery_seq", "bucket", "object_key", "master_key", *STAT_COLUMNS)


def format_merge_report(spark: SparkSession, path: str) -> DataFrame:
    """Each successful merge's statistics as the fifteen-line text report that is logged."""
    stats = merge_statistics_per_file(spark, path)
    lines = []
    for i, name in enumerate(STAT_COLUMNS):
        sep = " \n" if i == 0 else "\n"
        lines.append(F.concat(F.lit(f"{name}: "), F.col(name).cast("string"), F.lit(sep)))
    return stats.select("delivery_seq", F.concat(*lines).alias("report"))


def rebuild_master_from_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild every master from scratch by replaying all announced uploads, ignoring the
    listed masters."""
    return Context.open(spark, path).announced_run(ignore_masters=True).final_masters()


def master_as_of(spark: SparkSession, path: str, instant=None) -> DataFrame:
    """Every master as it stood at ``instant``, after all deliveries received up to then.
    Without an instant, the latest receipt time in the queue is used."""
    ctx = Context.open(spark, path)
    if instant is None:
        instant = ctx.store.notices.agg(F.max("received_at")).first()[0]
    return ctx.announced_run(until=instant).final_masters()


def backfill_masters_from_listing(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Merge every listed upload once, in order of its last write (then object_id), into its
    master, ignoring notifications."""
    ctx = Context.open(spark, path)
    uploads = ctx.catalog.objects.where("is_upload").select(
        "bucket", "object_key", "feed_name", "master_key", "primary_key", "modified_at",
        F.col("object_id").alias("listed_id"),
    )
    decided = statuses_in_order(ctx.catalog, materialize(upload_status(ctx.catalog, uploads), "statuses"), ["modified_at", "listed_id"])
    applied = decided.where(F.col("status") == STATUS_SUCCESS).select(
        "bucket", "master_key", "primary_key", "upload_id", F.lit(None).cast("bigint").alias("delivery_seq"),
        F.col("modified_at").alias("order_a"), F.col("upload_id").alias("order_b"),
    )
    return _published(spark, merge_in_order(ctx.catalog, applied), out).final_masters()


def merged_master_rows(store: Store, out: str | None = None) -> DataFrame:
    """Apply every announced upload of ``store`` in receipt order, each by its own feed's key column, write every
    changed master, and return its rows in master order: row_no from 1, and ``fields``."""
    spark = store.objects.sparkSession
    run = _published(spark, Context(spark=spark, store=store).announced_run(), out)
    return run.numbered_rows().select(*MASTER, "row_no", "fields")


def write_master_text(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write every changed master in its feed's dialect and return the text: header first, then rows in
    merge order."""
    return _published(spark, Context.open(spark, path).announced_run(), out).master_text()


def _listed_success(ctx: Context) -> DataFrame:
    uploads = ctx.catalog.objects.where("is_upload").select(
        "bucket", "object_key", "feed_name", "master_key", "primary_key"
    )
    return upload_status(ctx.catalog, uploads).where(F.col("status") == STATUS_SUCCESS)


def merge_stats_single(spark: SparkSession, path: str) -> DataFrame:
    """Dry run: the fifteen statistics of every listed upload merged alone into its listed master."""
    ctx = Context.open(spark, path)
    stats = single_statistics(ctx.catalog, _listed_success(ctx))
    return _names(stats).select("object_id", "bucket", "object_key", "master_key", *STAT_COLUMNS)


def count_updates(spark: SparkSession, path: str) -> DataFrame:
    """Per listed upload, the listed master rows (duplicates included) whose key it also holds."""
    ctx = Context.open(spark, path)
    stats = single_statistics(ctx.catalog, _listed_success(ctx))
    return stats.select("object_id", "bucket", "object_key", "master_key", "update_count")


def count_inserts(spark: SparkSession, path: str) -> DataFrame:
    """Per listed upload, the distinct key values it adds to its listed master."""
    ctx = Context.open(spark, path)
    stats = single_statistics(ctx.catalog, _listed_success(ctx))
    return stats.select("object_id", "bucket", "object_key", "master_key", "new_record_count")


def _one_upload(spark: SparkSession, ctx: Context, bucket: str | None, object_key: str | None) -> DataFrame:
    """Outcome of merging one upload alone into its listed master (no row if its key has no feed). Without a
    bucket and key, the first announced upload in receipt order whose merge succeeds is taken."""
    if bucket is None or object_key is None:
        first = (ctx.outcomes().where(F.col("status") == STATUS_SUCCESS).orderBy("received_at", "delivery_seq")
                 .select("bucket", "object_key").first())
        bucket, object_key = first or (None, None)
    asked = spark.createDataFrame([(bucket, object_key)], "bucket string, object_key string").where("bucket IS NOT NULL")
    routed = route_frame(asked, ctx.registry)
    # A key outside the uploads' folder has no feed unless a pattern covers it.
    return upload_status(ctx.catalog, routed.where("feed_name IS NOT NULL"))


def _one_run(ctx: Context, decided: DataFrame) -> MergeRun:
    applied = decided.where(F.col("status") == STATUS_SUCCESS).select(
        "bucket", "master_key", "primary_key", "upload_id", F.lit(None).cast("bigint").alias("delivery_seq"),
        F.timestamp_seconds(F.lit(0)).alias("order_a"), F.lit(0).alias("order_b"))
    return build_run(ctx.catalog, applied)


def merge_single_upload(spark: SparkSession, path: str, bucket: str | None = None, object_key: str | None = None,
                        out: str | None = None) -> DataFrame:
    """Merge one upload, announced or not, into its listed master; return outcome and statistics.

    On ``Success`` the new master is written as a new version under ``out``; on every other outcome nothing
    is written and the statistics are null. Without a bucket and key, the first announced upload whose merge succeeds is taken.
    """
    ctx = Context.open(spark, path)
    decided = materialize(_one_upload(spark, ctx, bucket, object_key), "one-upload")
    ok = decided.where(F.col("status") == STATUS_SUCCESS)
    if not ok.isEmpty():
        _published(spark, _one_run(ctx, decided), out)
    stats = single_statistics(ctx.catalog, ok).drop("object_id", "master_key")
    named = _names(decided.join(stats, ["bucket", "object_key"], "left"))
    names = [F.when(F.col("status") == STATUS_SUCCESS, F.col(c)).alias(c) for c in ("stg_file_name",
                                                                                     "mstr_file_name")]
    return named.select("bucket", "object_key", "feed_name", "master_key", "status", *names, *STAT_COLUMNS[2:])


def upsert_master(spark: SparkSession, path: str, bucket: str | None = None, object_key: str | None = None
                  ) -> DataFrame:
    """Upsert one listed upload, announced or not, into its listed master and return the new master.

    Without a bucket and key, the first announced upload whose merge succeeds is taken. An upload whose
    merge would not succeed gives no rows.
    """
    ctx = Context.open(spark, path)
    return _one_run(ctx, _one_upload(spark, ctx, bucket, object_key)).final_masters()


def union_by_name(spark: SparkSession, path: str) -> DataFrame:
    """Each master's stack: the listed master's records, then every Success upload's, aligned by
    column name (null where a file lacks a column)."""
    run = Context.open(spark, path).announced_run()
    seq = run.files.select(*MASTER, "file_seq", F.coalesce("delivery_seq", F.lit(0)).alias("out_seq"))
    rows = run.stack.join(seq, [*MASTER, "file_seq"])
    all_cols = run.column_firsts().groupBy(*MASTER).agg(
        F.sort_array(F.collect_list(F.struct("first_file_seq", "header_position", "column_name"))).alias("c")
    ).select(*MASTER, F.transform("c", lambda s: s["column_name"]).alias("columns"))
    with_fields = run.with_fields(rows, all_cols)
    return with_fields.select(*MASTER, F.col("out_seq").cast("bigint").alias("file_seq"), "record_no", "fields")
