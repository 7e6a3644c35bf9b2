"""Activity sessions over a time column: a gap of ``gap`` or more starts a new session.

A single queue has no key to spread a window over, so sessions are built in two levels: rows
are sessionized inside fixed time buckets (one task per bucket), then a small table with one row
per bucket (first and last instant, local session count) is stitched in order, linking a bucket's
first session to the previous bucket's last one when the gap between them is short. No task
holds more than one bucket of rows, whatever the length of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, ts: str, gap: dt.timedelta, by: list[str] | None = None,
               bucket: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Add ``session_id`` (1-based, per ``by`` group, in time order) to every row of ``df``.

    A row starts a session when it is the first of its group or comes ``gap`` or more after the
    row before it (ties in ``ts`` never split).
    """
    by = list(by or [])
    gap_us = int(gap.total_seconds() * 1_000_000)
    bucket_us = int(bucket.total_seconds() * 1_000_000)
    us = F.unix_micros(F.col(ts))
    rows = df.withColumn("_us", us).withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_us)))
    w_local = Window.partitionBy(*by, "_b").orderBy("_us")
    rows = rows.withColumn("_prev", F.lag("_us").over(w_local))
    rows = rows.withColumn("_start", (F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") >= gap_us)).cast("int"))
    rows = rows.withColumn(
        "_local", F.sum("_start").over(w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_bucket = rows.groupBy(*by, "_b").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.max("_local").alias("_n")
    )
    w_b = Window.partitionBy(*by).orderBy("_b")
    per_bucket = per_bucket.withColumn("_prev_last", F.lag("_last").over(w_b))
    per_bucket = per_bucket.withColumn(
        "_cont", (F.col("_prev_last").isNotNull() & (F.col("_first") - F.col("_prev_last") < gap_us)).cast("int")
    )
    per_bucket = per_bucket.withColumn("_starts", F.col("_n") - F.col("_cont"))
    per_bucket = per_bucket.withColumn(
        "_base", F.coalesce(F.sum("_starts").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(*by, "_b", "_base", "_cont")
    out = rows.join(per_bucket, [*by, "_b"])
    return out.withColumn("session_id", (F.col("_base") + F.col("_local") - F.col("_cont")).cast("bigint")).drop(
        "_us", "_b", "_prev", "_start", "_local", "_base", "_cont"
    )


def sessions(df: DataFrame, ts: str, gap: dt.timedelta, by: list[str] | None = None) -> DataFrame:
    """One row per session: ``by`` columns, session_start, last_received_at, deliveries."""
    by = list(by or [])
    s = sessionize(df, ts, gap, by)
    return s.groupBy(*by, "session_id").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("last_received_at"), F.count(F.lit(1)).alias("deliveries")
    )


def joined_sessions(parts: DataFrame, gap: dt.timedelta, by: list[str]) -> DataFrame:
    """Join sessions of the same ``by`` group that overlap or lie less than ``gap`` apart. ``parts`` and the result have
    the ``by`` columns, session_start, last_received_at and deliveries."""
    in_order = Window.partitionBy(*by).orderBy("session_start", "last_received_at")
    reached = F.max("last_received_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(reached) >= gap // dt.timedelta(microseconds=1)
    marked = parts.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = marked.withColumn("_session", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*by, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("last_received_at").alias("last_received_at"),
        F.sum("deliveries").alias("deliveries")).drop("_session")
