"""Jobs over the notification queue: parsing, deduplication, delivery checks and timing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import notices as nt
from ..operators.merge import STATUS_NOT_FOUND, STATUS_OUTSIDE
from ..operators.routing import UPLOAD_PREFIX, route_frame
from ..operators.sessions import sessions
from .context import Context

IDLE_LIMIT = dt.timedelta(minutes=15)


def _usable(ctx: Context) -> DataFrame:
    return ctx.notices().where("is_valid")


def _listed(ctx: Context) -> DataFrame:
    return ctx.store.objects.select("bucket", "object_key", "object_id", "size_bytes", "etag")


# Parsed deliveries (one per delivery_seq) with the first record's fields; a CTE for other SQL.
PARSED_NOTICES_CTE = """
d AS (SELECT DISTINCT ON (delivery_seq) * FROM notices ORDER BY delivery_seq),
j AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j FROM d),
r AS (
  SELECT *, CASE WHEN json_type(j, '$.Records') = 'ARRAY' AND json_array_length(j, '$.Records') > 0
                 THEN json_extract(j, '$.Records[0]') END AS r0
  FROM j
),
v AS (
  SELECT *, coalesce(json_type(r0, '$.s3.bucket.name') = 'VARCHAR'
                     AND json_type(r0, '$.s3.object.key') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), false) AS ok
  FROM r
),
p AS (
  SELECT delivery_seq, msg_id, received_at, j, ok AS is_valid,
         CASE WHEN ok THEN json_extract_string(r0, '$.s3.bucket.name') END AS bucket,
         CASE WHEN ok THEN json_extract_string(r0, '$.s3.object.key') END AS object_key,
         CASE WHEN ok THEN url_decode(replace(json_extract_string(r0, '$.s3.object.key'), '+', ' ')) END
           AS decoded_key,
         CASE WHEN ok THEN json_array_length(j, '$.Records')::INTEGER END AS record_count,
         CASE WHEN ok THEN try_cast(json_extract_string(r0, '$.eventTime') AS TIMESTAMPTZ) END AS event_time,
         CASE WHEN ok THEN try_cast(json_extract(r0, '$.s3.object.size') AS BIGINT) END AS notice_size,
         CASE WHEN ok THEN json_extract_string(r0, '$.s3.object.eTag') END AS notice_etag
  FROM v
)
"""

# Bucket, key, decoded key, record count and event time of every delivery's first record.
PARSE_NOTICES_SQL = """
WITH d AS (SELECT DISTINCT ON (delivery_seq) * FROM notices ORDER BY delivery_seq),
j AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j FROM d),
r AS (
  SELECT *, CASE WHEN json_type(j, '$.Records') = 'ARRAY' AND json_array_length(j, '$.Records') > 0
                 THEN json_extract(j, '$.Records[0]') END AS r0
  FROM j
),
v AS (
  SELECT *, coalesce(json_type(r0, '$.s3.bucket.name') = 'VARCHAR'
                     AND json_type(r0, '$.s3.object.key') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), false) AS ok
  FROM r
)
SELECT delivery_seq, msg_id, received_at, ok AS is_valid,
       CASE WHEN ok THEN json_extract_string(r0, '$.s3.bucket.name') END AS bucket,
       CASE WHEN ok THEN json_extract_string(r0, '$.s3.object.key') END AS object_key,
       CASE WHEN ok THEN url_decode(replace(json_extract_string(r0, '$.s3.object.key'), '+', ' ')) END
         AS decoded_key,
       CASE WHEN ok THEN json_array_length(j, '$.Records')::INTEGER END AS record_count,
       CASE WHEN ok THEN try_cast(json_extract_string(r0, '$.eventTime') AS TIMESTAMPTZ) END AS event_time
FROM v
"""


def parse_notices(spark: SparkSession, path: str) -> DataFrame:
    """Bucket, key (as given and URL-decoded), record count and event time of every delivery,
    with invalid bodies kept as rows marked invalid."""
    return Context.open(spark, path).notices().select(*nt.PARSE_NOTICES_COLUMNS)


# One row per message: first delivery by (received_at, delivery_seq), deliveries, stored rows.
DEDUPE_DELIVERIES_SQL = """
WITH d AS (
  SELECT msg_id, delivery_seq, min(received_at) AS received_at, count(*) AS n
  FROM notices GROUP BY msg_id, delivery_seq
)
SELECT msg_id,
       first(delivery_seq ORDER BY received_at, delivery_seq) AS first_delivery_seq,
       min(received_at) AS first_received_at,
       count(*) AS deliveries,
       sum(n)::BIGINT AS stored_rows,
       count(*) > 1 AS redelivered
FROM d GROUP BY msg_id
"""


def dedupe_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """One row per queue message with its first delivery, delivery and stored-row counts."""
    return nt.dedupe_deliveries(Context.open(spark, path).store.notices)


# Sessions of the whole queue split by 15 idle minutes (a gap of exactly 15 minutes splits).
IDLE_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT delivery_seq, received_at FROM notices),
g AS (
  SELECT *, CASE WHEN lag(received_at) OVER (ORDER BY received_at, delivery_seq) IS NULL
                   OR received_at - lag(received_at) OVER (ORDER BY received_at, delivery_seq)
                      >= INTERVAL 15 MINUTE THEN 1 ELSE 0 END AS starts
  FROM d
),
s AS (SELECT *, sum(starts) OVER (ORDER BY received_at, delivery_seq) AS sid FROM g)
SELECT min(received_at) AS session_start, max(received_at) AS last_received_at,
       count(*) AS deliveries, max(received_at) + INTERVAL 15 MINUTE AS idle_at
FROM s GROUP BY sid
"""


def idle_sessions(spark: SparkSession, path: str, gap: dt.timedelta = IDLE_LIMIT) -> DataFrame:
    """Queue activity split into sessions by ``gap`` idle time (15 minutes by default), with the
    instant each idle limit is reached."""
    deliveries = nt.distinct_deliveries(Context.open(spark, path).store.notices).select("delivery_seq",
                                                                                         "received_at")
    s = sessions(deliveries, "received_at", gap)
    return s.select(
        "session_start",
        "last_received_at",
        "deliveries",
        (F.col("last_received_at") + F.make_dt_interval(secs=F.lit(gap.total_seconds()))).alias("idle_at"),
    )


def late_notices(spark: SparkSession, path: str, bucket: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Deliveries received after a newer write to the same master was already announced.

    The greatest earlier event time per master is a running maximum in receipt order, built in
    two levels so that no task holds all of one master's deliveries: within each time bucket of
    receipt, and across buckets through a small per-bucket table.
    """
    ctx = Context.open(spark, path)
    routed = route_frame(_usable(ctx).where(F.col("event_time").isNotNull()), ctx.registry).where(
        F.col("feed_name").isNotNull()
    )
    span = int(bucket.total_seconds() * 1_000_000)
    rows = routed.withColumn("_b", F.floor(F.unix_micros("received_at") / F.lit(span)))
    inside = Window.partitionBy("bucket", "master_key", "_b").orderBy("received_at", "delivery_seq").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prior_in", F.max("event_time").over(inside))
    per_bucket = rows.groupBy("bucket", "master_key", "_b").agg(F.max("event_time").alias("_bmax"))
    across = Window.partitionBy("bucket", "master_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_prior_out", F.max("_bmax").over(across)).drop("_bmax")
    prior = rows.join(per_bucket, ["bucket", "master_key", "_b"]).withColumn(
        "prior_event_time", F.greatest("_prior_in", "_prior_out"))
    late = prior.where(F.col("prior_event_time") > F.col("event_time"))
    lag = F.unix_micros("prior_event_time") - F.unix_micros("event_time")
    return late.select(
        "delivery_seq", "bucket", "object_key", "master_key", "event_time", "prior_event_time",
        (lag / F.lit(1_000_000.0)).alias("lag_seconds"),
    )


# Deliveries naming a listed object whose announced size or eTag differs from the listing.
STALE_NOTICES_SQL = "WITH " + PARSED_NOTICES_CTE + """
SELECT p.delivery_seq, p.bucket, p.object_key, p.notice_size, o.size_bytes AS listed_size,
       p.notice_etag, o.etag AS listed_etag
FROM p JOIN objects o ON o.bucket = p.bucket AND o.object_key = p.object_key
WHERE p.is_valid
  AND (p.notice_size IS DISTINCT FROM o.size_bytes OR p.notice_etag IS DISTINCT FROM o.etag)
"""


def stale_notices(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries whose announced size or checksum no longer matches the listed object."""
    ctx = Context.open(spark, path)
    listed = _listed(ctx).select("bucket", "object_key", F.col("size_bytes").alias("listed_size"),
                                 F.col("etag").alias("listed_etag"))
    j = _usable(ctx).join(listed, ["bucket", "object_key"])
    stale = j.where(
        ~F.col("notice_size").eqNullSafe(F.col("listed_size")) | ~F.col("notice_etag").eqNullSafe(F.col("listed_etag"))
    )
    return stale.select("delivery_seq", "bucket", "object_key", "notice_size", "listed_size", "notice_etag",
                        "listed_etag")


# Deliveries whose key as given is not listed while its URL-decoded form is.
ENCODED_KEY_MISSES_SQL = "WITH " + PARSED_NOTICES_CTE + """
SELECT delivery_seq, bucket, object_key, decoded_key
FROM p
WHERE is_valid
  AND NOT EXISTS (SELECT 1 FROM objects o WHERE o.bucket = p.bucket AND o.object_key = p.object_key)
  AND EXISTS (SELECT 1 FROM objects o WHERE o.bucket = p.bucket AND o.object_key = p.decoded_key)
"""


def encoded_key_misses(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries reported missing only because the notice URL-encodes its key."""
    ctx = Context.open(spark, path)
    keys = _listed(ctx).select("bucket", "object_key")
    u = _usable(ctx)
    missing = u.join(keys, ["bucket", "object_key"], "left_anti")
    decoded = keys.withColumnRenamed("object_key", "decoded_key")
    return missing.join(decoded, ["bucket", "decoded_key"], "left_semi").select(
        "delivery_seq", "bucket", "object_key", "decoded_key"
    )


# Records after the first of multi-record notices, and whether each names a listed object.
IGNORED_NOTICE_RECORDS_SQL = "WITH " + PARSED_NOTICES_CTE + """,
e AS (
  SELECT p.delivery_seq, i::INTEGER AS record_index,
         json_extract_string(p.j, '$.Records[' || i || '].s3.bucket.name') AS bucket,
         json_extract_string(p.j, '$.Records[' || i || '].s3.object.key') AS object_key
  FROM (SELECT *, unnest(range(1, record_count)) AS i FROM p WHERE is_valid) p
)
SELECT e.*, EXISTS (SELECT 1 FROM objects o WHERE o.bucket = e.bucket AND o.object_key = e.object_key) AS listed
FROM e
"""


def ignored_notice_records(spark: SparkSession, path: str) -> DataFrame:
    """Records after the first in multi-record notices, which merges ignore, and whether their
    objects are listed."""
    ctx = Context.open(spark, path)
    u = ctx.notices(keep_extra=True).where("is_valid AND record_count > 1")
    extra = u.select("delivery_seq", F.posexplode("records").alias("record_index", "r")).where("record_index > 0")
    extra = extra.select(
        "delivery_seq",
        F.col("record_index").cast("int").alias("record_index"),
        F.col("r.s3.bucket.name").alias("bucket"),
        F.col("r.s3.object.key").alias("object_key"),
    )
    listed = _listed(ctx).select("bucket", "object_key", F.lit(True).alias("listed"))
    return extra.join(listed, ["bucket", "object_key"], "left").select(
        "delivery_seq", "record_index", "bucket", "object_key", F.coalesce("listed", F.lit(False)).alias("listed")
    )


# Every (bucket, key) a usable notice names, and whether the listing holds exactly that key.
CHECK_FILES_EXIST_SQL = "WITH " + PARSED_NOTICES_CTE + """
SELECT DISTINCT p.bucket, p.object_key,
       EXISTS (SELECT 1 FROM objects o WHERE o.bucket = p.bucket AND o.object_key = p.object_key) AS "exists"
FROM p WHERE is_valid
"""

def check_files_exist(spark: SparkSession, path: str) -> DataFrame:
    """For every (bucket, key) a usable notice names: is it listed, by exact bucket and key."""
    ctx = Context.open(spark, path)
    named = _usable(ctx).select("bucket", "object_key").distinct()
    listed = _listed(ctx).select("bucket", "object_key", F.lit(True).alias("exists"))
    return named.join(listed, ["bucket", "object_key"], "left").select(
        "bucket", "object_key", F.coalesce("exists", F.lit(False)).alias("exists")
    )


def object_paths(spark: SparkSession, path: str, root: str = "s3://") -> DataFrame:
    """Storage address of every announced upload and of the master it merges into."""
    ctx = Context.open(spark, path)
    named = route_frame(_usable(ctx).select("bucket", "object_key").distinct(), ctx.registry)
    base = F.concat(F.lit(root), F.col("bucket"), F.lit("/"))
    return named.select(
        "bucket",
        "object_key",
        F.concat(base, F.col("object_key")).alias("upload_uri"),
        F.when(F.col("master_key").isNotNull(), F.concat(base, F.col("master_key"))).alias("master_uri"),
    )


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Listed byte size of every announced upload and of its master (0 when absent)."""
    ctx = Context.open(spark, path)
    named = route_frame(_usable(ctx).select("bucket", "object_key").distinct(), ctx.registry).where(
        F.col("feed_name").isNotNull()
    )
    sizes = _listed(ctx).select("bucket", "object_key", "size_bytes")
    up = sizes.withColumnRenamed("size_bytes", "upload_size")
    ms = sizes.select("bucket", F.col("object_key").alias("master_key"), F.col("size_bytes").alias("master_size"))
    return named.join(up, ["bucket", "object_key"], "left").join(ms, ["bucket", "master_key"], "left").select(
        "bucket", "object_key", "master_key", "upload_size", F.coalesce("master_size", F.lit(0)).alias("master_size")
    )


def check_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Admit each routed delivery's upload only if it is listed and under ``user/``."""
    ctx = Context.open(spark, path)
    routed = ctx.routed_notices().where("is_valid AND feed_name IS NOT NULL")
    listed = _listed(ctx).select("bucket", "object_key", F.lit(True).alias("_listed"))
    j = routed.join(listed, ["bucket", "object_key"], "left")
    status = (
        F.when(F.col("_listed").isNull(), F.lit(STATUS_NOT_FOUND))
        .when(~F.col("object_key").startswith(UPLOAD_PREFIX), F.lit(STATUS_OUTSIDE))
        .otherwise(F.lit("Admitted"))
    )
    return j.select("delivery_seq", "bucket", "object_key", status.alias("status"))


# Listed uploads that no usable notice names with the same bucket and key.
UNNOTIFIED_UPLOADS_SQL = "WITH " + PARSED_NOTICES_CTE + """
SELECT object_id, bucket, object_key, size_bytes, modified_at
FROM objects o
WHERE starts_with(object_key, 'user/')
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.is_valid AND p.bucket = o.bucket AND p.object_key = o.object_key)
"""


def unnotified_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Listed uploads that no usable notice names, so they were never merged."""
    ctx = Context.open(spark, path)
    named = _usable(ctx).select("bucket", "object_key")
    ups = ctx.store.objects.where(F.col("object_key").startswith(UPLOAD_PREFIX))
    return ups.join(named, ["bucket", "object_key"], "left_anti").select(
        "object_id", "bucket", "object_key", "size_bytes", "modified_at"
    )


def approx_notice_latency_quantiles(spark: SparkSession, path: str, accuracy: int = 100_000) -> DataFrame:
    """Per bucket, the median and tail delay between an upload's write and its notice's receipt,
    over each message's first delivery."""
    ctx = Context.open(spark, path)
    u = _usable(ctx).where(F.col("event_time").isNotNull())
    first = u.groupBy("msg_id").agg(F.min(F.struct("received_at", "delivery_seq", "bucket", "event_time")).alias("f"))
    lat = first.select(
        F.col("f.bucket").alias("bucket"),
        ((F.unix_micros("f.received_at") - F.unix_micros("f.event_time")) / F.lit(1_000_000.0)).alias("latency"),
    )
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return lat.groupBy("bucket").agg(F.count(F.lit(1)).alias("notices"), q.alias("q")).select(
        "bucket", "notices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def outcome_summary(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries, distinct messages and distinct uploads per bucket and merge outcome."""
    out = Context.open(spark, path).outcomes()
    return out.groupBy("bucket", "status").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("msg_id").alias("distinct_messages"),
        F.count_distinct("object_key").alias("distinct_uploads"),
    )


def route_coverage_by_feed(spark: SparkSession, path: str) -> DataFrame:
    """Announced uploads, listed uploads and their bytes per bucket and feed."""
    ctx = Context.open(spark, path)
    routed = ctx.routed_notices().where("is_valid")
    routed = routed.withColumn("feed", F.when(F.col("is_default"), F.lit("default")).otherwise(F.col("feed_name")))
    listed = _listed(ctx).select("bucket", "object_key", "size_bytes")
    per_key = routed.groupBy("bucket", "feed", "object_key").agg(F.count(F.lit(1)).alias("n")).join(
        listed, ["bucket", "object_key"], "left"
    )
    return per_key.groupBy("bucket", "feed").agg(
        F.sum("n").cast("bigint").alias("notices"),
        F.count(F.lit(1)).alias("uploads"),
        F.count("size_bytes").alias("listed_uploads"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("listed_bytes"),
    ).select("bucket", F.col("feed").alias("feed_name"), "notices", "uploads", "listed_uploads", "listed_bytes")
