"""Streaming jobs over the notification queue.

Each job reads the queue with ``readStream`` and a declared schema, processes everything
available, and returns its result table. ``checkpoint`` and ``out`` locate the run's checkpoint
and output; run again with the same locations and new input, a job resumes after the last
committed batch. Without them a fresh folder under ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import notices as nt
from ..operators.merge import MASTER, STATUS_INVALID, STATUS_KEY_ERROR, STATUS_SUCCESS, STATUS_UNROUTED, MergeRun, in_columns, pack_order, per_key, upload_status
from ..operators.routing import FEED_FIELDS, route_frame
from ..functions.delimited import encode_record, encoded_bytes
from ..operators.running import running
from ..operators.sessions import joined_sessions, sessions
from ..operators.shared_masters import in_phases, sharing_masters, statuses_in_order
from ..sources.files import publish_masters, read_version_records
from ..plans.context import Context
from ..plans.merges import STAT_COLUMNS, _names
from ..session import fresh_dir, materialize
from .runner import VersionedTable, notice_stream, run_until_done

IDLE_GAP = dt.timedelta(minutes=15)


def _dirs(spark: SparkSession, name: str, checkpoint: str | None, out: str | None) -> tuple[str, str]:
    if checkpoint and out:
        return checkpoint, out
    base = fresh_dir(spark, name)
    return checkpoint or f"{base}/checkpoint", out or f"{base}/out"


def _distinct_stream(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """The notice stream with every delivery once. The stream's state remembers each ``delivery_seq``
    for good, so deliveries that arrive late or out of order are neither lost nor repeated."""
    return notice_stream(spark, path, max_files=max_files).dropDuplicates(["delivery_seq"])


def _parse_and_route(stream: DataFrame, ctx: Context) -> DataFrame:
    parsed = nt.with_parsed_body(stream)
    fields = nt.notice_fields(F.col("_r0"), F.col("_n.Records"))
    parsed = parsed.select("delivery_seq", "msg_id", "received_at", *[fields[k].alias(k) for k in (
        "is_valid", "bucket", "object_key")])
    return route_frame(parsed, ctx.registry)


# -- routing front end ---------------------------------------------------------------------------


def stream_route_notices(spark: SparkSession, path: str, checkpoint: str | None = None, out: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Parse and route every delivery once, however often it is stored or replayed.

    Deliveries may arrive in any order, however late.
    """
    checkpoint, out = _dirs(spark, "stream_route_notices", checkpoint, out)
    ctx = Context.open(spark, path)
    routed = _parse_and_route(_distinct_stream(spark, path, max_files), ctx).select("delivery_seq", "received_at", "is_valid", "bucket", "object_key",
                                             *FEED_FIELDS)
    run_until_done(routed, checkpoint, sink=out)
    return spark.read.parquet(out)


# -- one delivery per message --------------------------------------------------------------------

_PASSED = "msg_id string, delivery_seq bigint, received_at timestamp, body string"


def stream_dedupe_deliveries(spark: SparkSession, path: str, checkpoint: str | None = None,
                             out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Pass each queue message on once: its first delivery by received_at, then delivery_seq.

    The messages passed on so far are themselves the record of what not to pass again.
    """
    checkpoint, out = _dirs(spark, "stream_dedupe_deliveries", checkpoint, out)
    passed = VersionedTable(spark, out, _PASSED)

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("msg_id").agg(F.min(F.struct("received_at", "delivery_seq", "body")).alias("d"))
        known = passed.read_all().where(F.col("_v") < batch_id).select(F.col("msg_id").alias("known"))
        new = first.join(known, F.col("msg_id").eqNullSafe(F.col("known")), "left_anti")
        passed.write(new.select("msg_id", "d.delivery_seq", "d.received_at", "d.body"), batch_id)

    run_until_done(notice_stream(spark, path, max_files=max_files), checkpoint, batch_fn=pass_on)
    return passed.read_all().drop("_v")


# -- sessions per bucket -------------------------------------------------------------------------


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


_SESSION_STATE = "bucket string, session_start timestamp, last_received_at timestamp, deliveries bigint"
_SESSION_OUT = "bucket string, session_start timestamp, last_received_at timestamp, deliveries bigint"


def stream_idle_sessions(spark: SparkSession, path: str, checkpoint: str | None = None, out: str | None = None,
                         max_files: int | None = None, gap: dt.timedelta = IDLE_GAP,
                         lateness: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Activity sessions per bucket over usable deliveries; a gap of ``gap`` or more ends a session.

    Deliveries may arrive in any order: up to ``lateness`` behind the bucket's latest one, each joins or links the sessions
    that it belongs to, however the stream is cut into batches. A session is written once, when no such delivery can
    reach it any more or the stream ends. Until then it is one row of versioned state, which a restart keeps."""
    checkpoint, out = _dirs(spark, "stream_idle_sessions", checkpoint, out)
    state = VersionedTable(spark, f"{checkpoint}/open_sessions", _SESSION_STATE)
    closed = VersionedTable(spark, f"{out}/closed", _SESSION_OUT)

    def sessionize_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():  # a batch run only to advance the watermark
            return
        parsed = nt.with_parsed_body(batch)
        fields = nt.notice_fields(F.col("_r0"), F.col("_n.Records"))
        rows = parsed.where(fields["is_valid"]).select(fields["bucket"].alias("bucket"), "received_at")
        fresh = sessions(rows, "received_at", gap, ["bucket"]).drop("session_id")
        joined = joined_sessions(fresh.unionByName(state.read_before(batch_id)), gap, ["bucket"])
        latest = F.max("last_received_at").over(Window.partitionBy("bucket"))
        joined = joined.withColumn("over", F.unix_micros(latest) - F.unix_micros("last_received_at") >= _micros(gap + lateness)).persist()
        closed.write(joined.where("over").drop("over"), batch_id)
        state.write(joined.where("NOT over").drop("over"), batch_id)
        joined.unpersist()

    run_until_done(_distinct_stream(spark, path, max_files), checkpoint, batch_fn=sessionize_batch)
    return closed.read_all().drop("_v").unionByName(state.latest())


# -- hourly outcome counts -----------------------------------------------------------------------

_COUNT_STATE = "window_start timestamp, status string, deliveries bigint"


def _statuses(batch: DataFrame, ctx: Context) -> DataFrame:
    routed = _parse_and_route(batch.dropDuplicates(["delivery_seq"]), ctx)
    decided = upload_status(ctx.catalog, routed)
    status = (
        F.when(~F.col("is_valid"), F.lit(STATUS_INVALID))
        .when(F.col("feed_name").isNull(), F.lit(STATUS_UNROUTED))
        .otherwise(F.col("status"))
    )
    return decided.withColumn("status", status)


def stream_outcome_counts_hourly(spark: SparkSession, path: str, checkpoint: str | None = None,
                                 out: str | None = None, max_files: int | None = None,
                                 lateness: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Deliveries per UTC hour and merge outcome. A window is written once, when received_at has
    passed its end by ``lateness`` (or the stream ends); until then its counts are state, and after
    that later deliveries for it change nothing."""
    checkpoint, out = _dirs(spark, "stream_outcome_counts_hourly", checkpoint, out)
    ctx = Context.open(spark, path)
    state = VersionedTable(spark, f"{checkpoint}/open_windows", _COUNT_STATE)
    final = VersionedTable(spark, f"{out}/final", "window_start timestamp, status string, deliveries bigint")
    clock = VersionedTable(spark, f"{checkpoint}/clock", "seen timestamp")  # the greatest received_at so far
    late_us = int(lateness.total_seconds() * 1_000_000)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():  # a batch run only to advance the watermark
            return
        closed = lambda seen: F.coalesce(F.unix_micros("window_start") + 3_600_000_000 + late_us <= F.unix_micros(seen), F.lit(False))
        before = clock.read_before(batch_id).agg(F.max("seen").alias("before"))
        seen = before.select(F.col("before").alias("seen")).union(batch.select("received_at")).agg(F.max("seen").alias("seen"))
        st = _statuses(batch, ctx)
        counts = st.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "status").agg(
            F.count(F.lit(1)).alias("deliveries")).crossJoin(before).where(~closed("before")).drop("before")
        prior = state.read_before(batch_id)
        merged = prior.unionByName(counts).groupBy("window_start", "status").agg(
            F.sum("deliveries").alias("deliveries")).crossJoin(seen).persist()  # one row: the clock
        final.write(merged.where(closed("seen")).drop("seen"), batch_id)
        state.write(merged.where(~closed("seen")).drop("seen"), batch_id)
        clock.write(seen, batch_id)
        merged.unpersist()

    run_until_done(_distinct_stream(spark, path, max_files), checkpoint, batch_fn=count_batch)
    return final.read_all().drop("_v").unionByName(state.latest())


# -- the merge as a stream -----------------------------------------------------------------------

# Rows are stored as text (``Catalog.keyed_texts``); only those of older versions as a list of values.
_ROWS = ("bucket string, master_key string, key_value string, ord_ts timestamp, ord_seq bigint, ord bigint, "
         "object_id bigint, values array<string>, record_text string, value_bytes bigint, plain_fields int")
POSITION = ["ord_ts", "ord_seq", "ord"]
_COLS = "bucket string, master_key string, column_name string, ord_ts timestamp, ord_seq bigint, pos int"
_MANIFEST = "bucket string, master_key string, version bigint, file_size bigint, primary_key string"
_OUTCOMES = ("delivery_seq bigint, msg_id string, received_at timestamp, bucket string, object_key string, "
             "feed_name string, master_key string, status string")


# Versions that one batch may write: one for each run of deliveries with the same key column.
MOST_PARTS = 1 << 20


class MasterVersions:
    """Masters stored as versions: each batch writes the rows of the masters it touched under
    ``rows/v=<batch>/bucket=.../master_key=...``, and a small manifest (one row per master) names
    each master's newest version. Reading a set of masters touches only their partitions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_root = f"{root}/rows"
        self.manifest = VersionedTable(spark, f"{root}/manifest", _MANIFEST)

    def rows(self, masters: DataFrame, manifest: DataFrame) -> DataFrame:
        """Current rows of ``masters`` (bucket, master_key) under ``manifest``."""
        wanted = manifest.join(masters, MASTER, "left_semi")
        versions = [r["version"] for r in wanted.select("version").distinct().collect()]
        if not versions:
            return self.spark.createDataFrame([], _ROWS)
        # The declared schema keeps buckets and keys text: a bucket named 007 is not the number 7.
        allv = self.spark.read.schema(f"{_ROWS}, v string").option("basePath", self.rows_root).parquet(
            *[f"{self.rows_root}/v={v:019d}" for v in versions]).withColumn("version", F.col("v").cast("bigint")).drop("v")
        return allv.join(wanted, [*MASTER, "version"], "left_semi").drop("version")

    def write_rows(self, rows: DataFrame, batch_id: int) -> None:
        """Write the touched masters' rows as version ``batch_id``, which counts once ``name_version`` names it."""
        folder = f"{self.rows_root}/v={batch_id:019d}"
        # Else every task would write a file for every master.
        rows.hint("rebalance", *MASTER).write.mode("overwrite").partitionBy(*MASTER).parquet(folder)

    def name_version(self, sizes: DataFrame, manifest: DataFrame, batch_id: int) -> None:
        """Make version ``batch_id`` the newest of the masters in ``sizes`` (bucket, master_key, file_size,
        primary_key): their new byte size and the column their rows are keyed by."""
        kept = manifest.join(sizes, MASTER, "left_anti")
        fresh = sizes.select(*MASTER, F.lit(batch_id).cast("bigint").alias("version"), "file_size", "primary_key")
        self.manifest.write(kept.unionByName(fresh), batch_id)


_STATS = "delivery_seq bigint, bucket string, object_key string, master_key string, " + ", ".join(
    f"{c} {'string' if c.endswith('_name') else 'bigint'}" for c in STAT_COLUMNS)


def _first_keys(ok: DataFrame) -> DataFrame:
    """The masters of successful deliveries, with the key column of the feed the first one came through."""
    return ok.groupBy(*MASTER).agg(F.min_by("primary_key", F.struct("received_at", "delivery_seq")).alias("primary_key"))


def _batch_statistics(ctx: Context, ok: DataFrame, old_rows: DataFrame, rekeyed: DataFrame | None, start_rows: DataFrame,
                      current_cols: DataFrame, fresh: DataFrame, manifest: DataFrame,
                      uploaded: DataFrame) -> DataFrame:
    """The fifteen statistics of a batch's Success deliveries, each against its master as the
    earlier deliveries left it: file 0 is the master's state before the batch (its rows, column
    order and byte size), files 1..n the batch's uploads in receipt order."""
    cat = ctx.catalog
    md = ctx.registry.master_dialect(F.col("master_key"))
    w = Window.partitionBy(*MASTER).orderBy("received_at", "delivery_seq")
    ups = ok.select(*MASTER, F.col("upload_id").alias("object_id"), "delivery_seq",
                    F.row_number().over(w).alias("file_seq"))
    # Stored, like the column lists of the text: Spark then knows how short they are and moves no master's rows into one task.
    masters = materialize(_first_keys(ok).select(
        *MASTER, md["delimiter"].alias("delimiter"), md["qualifier"].alias("qualifier"), "primary_key"), "masters")
    zero = masters.select(*MASTER, F.lit(None).cast("bigint").alias("object_id"),
                          F.lit(None).cast("bigint").alias("delivery_seq"), F.lit(0).alias("file_seq"),
                          "delimiter", "qualifier", "primary_key")
    files = zero.unionByName(ups.join(masters, MASTER))
    # The rows of a listed master have their order. Other state rows have one key each and need none, except for those
    # keyed anew: they may repeat a key, of which the last one stays.
    base = old_rows.withColumn("record_no", F.col("ord").cast("int"))
    if rekeyed is not None:
        hour = F.floor(F.unix_micros("ord_ts") / F.lit(3_600_000_000))
        base = base.unionByName(running(rekeyed, MASTER, ["ord_ts", "ord_seq", "ord"], hour, count="record_no"))
    value_bytes = F.coalesce("value_bytes", encoded_bytes(F.col("values"), F.col("delimiter"), F.col("qualifier"))).alias("value_bytes")
    base = base.join(masters.select(*MASTER, "delimiter", "qualifier"), MASTER).select(
        *MASTER, F.lit(0).alias("file_seq"), "record_no", "key_value", value_bytes)
    start = start_rows.select(*MASTER, F.lit(0).alias("file_seq"), F.col("ord").cast("int").alias("record_no"), "key_value", "value_bytes")
    up_rows = ups.join(uploaded, "object_id").select(*MASTER, "file_seq", "record_no", "key_value", "value_bytes")
    stack = base.unionByName(start).unionByName(up_rows).withColumn("ord", pack_order(F.col("file_seq"), F.col("record_no")))
    known = current_cols.groupBy(*MASTER).agg(
        F.sort_array(F.collect_list(F.struct("ord_ts", "ord_seq", "pos", "column_name"))).alias("c")
    ).select(*MASTER, F.transform("c", lambda x: x["column_name"]).alias("header"))
    listed_headers = fresh.select(*MASTER, F.coalesce("header", F.array("primary_key")).alias("header"))
    base_headers = known.join(masters.select(*MASTER), MASTER, "left_semi").unionByName(listed_headers)
    listed_sizes = fresh.join(cat.files.select("object_id", "size_bytes"), "object_id", "left").select(
        *MASTER, F.coalesce("size_bytes", F.lit(0)).cast("bigint").alias("base_size"))
    base_sizes = manifest.select(*MASTER, F.col("file_size").alias("base_size")).join(
        masters.select(*MASTER), MASTER, "left_semi").unionByName(listed_sizes)
    run = MergeRun(catalog=cat, files=files, stack=stack, base_headers=base_headers, base_sizes=base_sizes)
    stats = _names(run.file_statistics())
    return stats.select("delivery_seq", "bucket", "object_key", "master_key", *STAT_COLUMNS)


def _master_records(ctx: Context, rows: DataFrame, cols: DataFrame) -> DataFrame:
    """Masters as written records in their feed's dialect, each row with its position (``POSITION``), by which they are
    written. A header has none and so comes first."""
    md = ctx.registry.master_dialect(F.col("master_key"))
    columns = cols.groupBy(*MASTER).agg(
        F.sort_array(F.collect_list(F.struct("ord_ts", "ord_seq", "pos", "column_name"))).alias("c")
    ).select(*MASTER, F.transform("c", lambda x: x["column_name"]).alias("columns"),
             md["delimiter"].alias("d"), md["qualifier"].alias("q"))
    columns = materialize(columns, "master-columns")
    headers = ctx.catalog.files.select("object_id", F.col("header").alias("_h"))
    # Most uploads have the first columns of their master, in order. Their plain records lack nothing but delimiters.
    missing = F.when(F.slice("columns", F.lit(1), F.size("_h")) == F.col("_h"), F.size("columns") - F.col("plain_fields"))
    body = rows.join(headers, "object_id").join(columns, MASTER).withColumn("missing", missing)
    plain = body.where("missing IS NOT NULL").select(*MASTER, *POSITION, F.concat("record_text", F.expr("repeat(d, missing)")).alias("record_text"))
    other = ctx.catalog.read_values(body.where("missing IS NULL")).withColumn("row_values", in_columns("columns", "values", "_h"))
    body = plain.unionByName(other.select(*MASTER, *POSITION, encode_record(F.col("row_values"), F.col("d"), F.col("q")).alias("record_text")))
    head = columns.select(*MASTER, encode_record(F.col("columns"), F.col("d"), F.col("q")).alias("record_text"))
    return head.unionByName(body, allowMissingColumns=True)


def merge_stream_text(spark: SparkSession, out: str, registry) -> DataFrame:
    """The current text of every master the merge stream writing to ``out`` has changed:
    bucket, master_key, record_no, record_text (each master from its newest version)."""
    manifest = VersionedTable(spark, f"{out}/masters/manifest", _MANIFEST).latest()
    return read_version_records(spark, f"{out}/text", manifest.select(*MASTER, "version"), registry)


def stream_merge_notices(spark: SparkSession, path: str, checkpoint: str | None = None, out: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Keep every feed master current from the notification stream, last row winning per key.

    State is the masters themselves: per master, its surviving rows and its column order, each
    row tagged with its position (received_at, delivery_seq, record_no) in receipt order. A batch
    merges its Success deliveries into the masters they touch by keeping, per key, the row with
    the greatest position; since that rule is associative and commutative, the result does not
    depend on how the stream is cut into batches. Each batch reads and writes only the masters it
    touches, as a new version, plus an outcome row for every delivery; a replayed batch rewrites
    its own version.

    Where feeds with different key columns share a master, the batch is merged in parts, one for each run of
    deliveries with the same key column, and the master's rows are keyed anew in between.
    """
    checkpoint, out = _dirs(spark, "stream_merge_notices", checkpoint, out)
    ctx = Context.open(spark, path)
    cat = ctx.catalog
    masters_t = MasterVersions(spark, f"{out}/masters")
    cols_t = VersionedTable(spark, f"{out}/columns", _COLS)
    outcomes_t = VersionedTable(spark, f"{out}/outcomes", _OUTCOMES)
    stats_t = VersionedTable(spark, f"{out}/statistics", _STATS)
    listed = cat.files.select("object_id", "bucket", F.col("object_key").alias("master_key"), "header")
    written = ctx.registry.master_dialect(F.col("master_key"))
    headers = cat.files.select("object_id", "header")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp")
    key = F.get("values", F.array_position("header", F.col("primary_key")).cast("int") - 1)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Read back in the caller's session: the stream's own one plans without adaptive execution, so that every small
        # table would take as many tasks as a large one.
        st = materialize(_statuses(batch, ctx), "statuses", spark)
        if st.isEmpty():  # a batch run only to advance the watermark
            return
        version = batch_id * MOST_PARTS
        able = st.where(F.col("status").isin(STATUS_SUCCESS, STATUS_KEY_ERROR)).select(*MASTER, "primary_key")
        keyed = masters_t.manifest.read_before(version).select(*MASTER, "primary_key").join(able, MASTER, "left_semi")
        shared = not sharing_masters(able.unionByName(keyed)).isEmpty()
        if shared:
            st = statuses_in_order(cat, st, known=cols_t.read_before(version).join(able, MASTER, "left_semi"))
        outcomes_t.write(st.select(*[c.split(" ")[0] for c in _OUTCOMES.split(", ")]), batch_id)
        ok = st.where(F.col("status") == STATUS_SUCCESS).select(
            *MASTER, "upload_id", "delivery_seq", "received_at", "primary_key")
        if not shared:
            merge_part(ok, version)
        else:
            parts = in_phases(ok.withColumns({"order_a": F.col("received_at"), "order_b": F.col("delivery_seq")}))
            for n in range((parts.agg(F.max("phase")).first()[0] or 0) + 1):
                merge_part(parts.where(F.col("phase") == n).select(*ok.columns), version + n)

    def keyed_anew(rows: DataFrame, ok: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """State rows, by the key column that this part's deliveries merge by: those that have it already, and the others."""
        other = materialize(manifest.withColumnRenamed("primary_key", "_old").join(_first_keys(ok), MASTER).where("_old != primary_key")
                            .select(*MASTER, "primary_key"), "other-keys")
        if other.isEmpty():
            return rows, None
        again = cat.read_values(rows.join(other, MASTER)).join(headers, "object_id").withColumn("key_value", key).select(*rows.columns)
        return rows.join(other, MASTER, "left_anti"), again

    def merge_part(ok: DataFrame, batch_id: int) -> None:
        ok = materialize(ok, "merged-deliveries")
        touched = ok.select(*MASTER).distinct()
        manifest = masters_t.manifest.read_before(batch_id)
        current_cols = cols_t.read_before(batch_id)
        fresh = touched.join(manifest, MASTER, "left_anti")
        # Masters seen for the first time start from their listing (absent: the key column alone).
        fresh = materialize(fresh.join(_first_keys(ok), MASTER).join(listed, MASTER, "left"), "first-seen")
        # The records this batch reads (its uploads and the listings of first-touched masters),
        # stored once for the merge and the statistics. They stay text, which is stored and moved faster than lists of values.
        uploads = ok.select(F.col("upload_id").alias("object_id"), *MASTER).distinct().join(cat.files.select("object_id", "key_position"), "object_id")
        uses = fresh.where(F.col("object_id").isNotNull()).select(
            "object_id", *MASTER, F.array_position("header", F.col("primary_key")).cast("int").alias("key_position"), F.lit(True).alias("is_start"))
        uses = uses.unionByName(uploads.withColumn("is_start", F.lit(False))).select(
            "object_id", "key_position", "is_start", written["delimiter"].alias("delimiter"), written["qualifier"].alias("qualifier"))
        needed = materialize(cat.keyed_texts(materialize(uses, "objects-to-read")), "batch-records")
        uploaded = needed.where("NOT is_start")
        start_rows = fresh.where(F.col("object_id").isNotNull()).join(needed.where("is_start"), "object_id").select(
            *MASTER, "key_value", epoch.alias("ord_ts"), F.lit(0).cast("bigint").alias("ord_seq"),
            F.col("record_no").cast("bigint").alias("ord"), "object_id", "record_text", "value_bytes", "plain_fields")
        start_cols = fresh.select(
            *MASTER, F.posexplode(F.coalesce("header", F.array("primary_key"))).alias("pos", "column_name"),
        ).select(*MASTER, "column_name", epoch.alias("ord_ts"), F.lit(0).cast("bigint").alias("ord_seq"),
                 F.col("pos").cast("int"))
        up_rows = ok.join(uploaded.withColumnRenamed("object_id", "upload_id"), "upload_id").select(
            *MASTER, "key_value", F.col("received_at").alias("ord_ts"), F.col("delivery_seq").alias("ord_seq"),
            F.col("record_no").cast("bigint").alias("ord"), F.col("upload_id").alias("object_id"),
            "record_text", "value_bytes", "plain_fields")
        up_cols = ok.join(headers.withColumnRenamed("object_id", "upload_id"), "upload_id").select(
            *MASTER, F.posexplode("header").alias("pos", "column_name"), "received_at", "delivery_seq",
        ).select(*MASTER, "column_name", F.col("received_at").alias("ord_ts"),
                 F.col("delivery_seq").alias("ord_seq"), F.col("pos").cast("int"))
        old_rows, rekeyed = keyed_anew(masters_t.rows(touched, manifest), ok, manifest)
        state_rows = old_rows if rekeyed is None else old_rows.unionByName(rekeyed)
        all_rows = state_rows.unionByName(start_rows.unionByName(up_rows), allowMissingColumns=True)
        w = per_key().orderBy(
            F.col("ord_ts").desc(), F.col("ord_seq").desc(), F.col("ord").desc())
        # Stored as they come from the merge, in parts of like size. Read back by master, the rows of all large masters would share
        # one task, as Spark packs files by their number when most are small.
        new_rows = materialize(all_rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"), "merged-rows")
        masters_t.write_rows(new_rows, batch_id)
        # Column orders are small (one row per master and column) and kept whole per version.
        all_cols = current_cols.unionByName(start_cols).unionByName(up_cols)
        new_cols = all_cols.groupBy(*MASTER, "column_name").agg(F.min(F.struct("ord_ts", "ord_seq", "pos")).alias("f"))
        new_cols = materialize(new_cols.select(*MASTER, "column_name", "f.ord_ts", "f.ord_seq", "f.pos"), "columns")
        stats = _batch_statistics(ctx, ok, old_rows, rekeyed, start_rows, current_cols, fresh, manifest, uploaded)
        stats_t.write(stats, batch_id)
        sizes = stats_t.read(batch_id).groupBy(*MASTER).agg(F.max_by("mstr_new_file_size", "delivery_seq").alias("file_size")).join(_first_keys(ok), MASTER)
        # The manifest names a version last, when its text and columns are complete.
        # Records are stored before they are put in order, since Spark reads them up to three times for that.
        records = materialize(_master_records(ctx, new_rows, new_cols.join(touched, MASTER, "left_semi")), "records")
        publish_masters(records, f"{out}/text", batch_id, order=POSITION)
        cols_t.write(new_cols, batch_id)
        masters_t.name_version(sizes, manifest, batch_id)

    run_until_done(_distinct_stream(spark, path, max_files), checkpoint, batch_fn=merge_batch)
    manifest = masters_t.manifest.latest()
    # Spread by key: files of large masters are read by few tasks.
    rows = masters_t.rows(manifest.select(*MASTER), manifest).repartition(*MASTER, "key_value")
    cols = cols_t.latest().groupBy(*MASTER).agg(
        F.sort_array(F.collect_list(F.struct("ord_ts", "ord_seq", "pos", "column_name"))).alias("c")
    ).select(*MASTER, F.transform("c", lambda x: x["column_name"]).alias("columns"))
    cols = materialize(cols, "master-columns")
    j = cat.read_values(rows).join(headers.withColumnRenamed("header", "_h"), "object_id").join(cols, MASTER)
    return j.select(*MASTER, "key_value", F.map_from_arrays("columns", in_columns("columns", "values", "_h")).alias("fields"))


def merge_stream_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The outcome of every delivery the merge stream writing to ``out`` has processed."""
    return VersionedTable(spark, f"{out}/outcomes", _OUTCOMES).read_all().drop("_v")


def merge_stream_statistics(spark: SparkSession, out: str) -> DataFrame:
    """The fifteen statistics of every Success the merge stream writing to ``out`` has applied."""
    return VersionedTable(spark, f"{out}/statistics", _STATS).read_all().drop("_v")


def stream_merge_outcome_log(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Run the merge stream over the queue and return the outcome it recorded for every delivery."""
    checkpoint, out = _dirs(spark, "stream_merge_outcome_log", None, None)
    stream_merge_notices(spark, path, checkpoint=checkpoint, out=out, max_files=max_files)
    return merge_stream_outcomes(spark, out)


def stream_merge_statistics(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Run the merge stream over the queue and return the fifteen statistics it recorded for
    every successful merge, each against the master as the earlier deliveries left it."""
    checkpoint, out = _dirs(spark, "stream_merge_statistics", None, None)
    stream_merge_notices(spark, path, checkpoint=checkpoint, out=out, max_files=max_files)
    return merge_stream_statistics(spark, out)
