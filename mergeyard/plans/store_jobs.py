"""Jobs over the store: routing of listed keys, file headers, parse checks and key profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.column_types import file_column_types
from ..operators.routing import FEED_FIELDS, MASTER_PREFIX, UPLOAD_PREFIX, default_feed, route_frame, strip_prefix
from ..session import fresh_dir
from .context import Context


def _keys(ctx: Context) -> DataFrame:
    return ctx.store.objects.select("object_key").distinct()


def route_uploads(spark: SparkSession, path: str) -> DataFrame:
    """The feed of every distinct listed key: first matching pattern by priority, else the
    default feed for keys under ``user/``, else none."""
    ctx = Context.open(spark, path)
    return route_frame(_keys(ctx), ctx.registry).select("object_key", *FEED_FIELDS, "is_default")


def derive_default_feeds(spark: SparkSession, path: str) -> DataFrame:
    """The one-off feed of every listed key under ``user/`` that no registered pattern matches."""
    ctx = Context.open(spark, path)
    keys = _keys(ctx).where(F.col("object_key").startswith(UPLOAD_PREFIX))
    unmatched = keys.withColumn("_fi", ctx.registry.registered_index(F.col("object_key"))).where("_fi IS NULL")
    d = default_feed(F.col("object_key"))
    return unmatched.select(
        "object_key",
        d["feed_name"].alias("feed_name"),
        d["file_pattern"].alias("file_pattern"),
        d["master_key"].alias("master_key"),
        d["primary_key"].alias("primary_key"),
        d["delimiter"].alias("delimiter"),
        d["qualifier"].alias("qualifier"),
    )


def pattern_overlaps(spark: SparkSession, path: str) -> DataFrame:
    """Listed keys that two or more registered patterns match, and the feed routing picks."""
    ctx = Context.open(spark, path)
    m = _keys(ctx).withColumn("matching_feeds", ctx.registry.matching_feeds(F.col("object_key")))
    return m.where(F.size("matching_feeds") >= 2).select(
        "object_key", "matching_feeds", F.col("matching_feeds")[0].alias("chosen_feed")
    )


def display_names(spark: SparkSession, path: str) -> DataFrame:
    """The short upload and master names shown in merge statistics."""
    ctx = Context.open(spark, path)
    o = ctx.listing.where(F.col("feed_name").isNotNull())
    return o.select(
        "object_id",
        strip_prefix(F.col("object_key"), UPLOAD_PREFIX).alias("stg_file_name"),
        strip_prefix(F.col("master_key"), MASTER_PREFIX).alias("mstr_file_name"),
    )


# Objects, bytes, empty objects and last write per bucket and top-level prefix.
STORAGE_USAGE_SQL = """
SELECT bucket,
       CASE WHEN strpos(object_key, '/') > 0 THEN split_part(object_key, '/', 1) ELSE object_key END AS prefix,
       count(*) AS objects,
       sum(size_bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_objects,
       max(modified_at) AS last_modified
FROM objects
GROUP BY 1, 2
"""


def storage_usage(spark: SparkSession, path: str) -> DataFrame:
    """Objects, bytes, empty objects and last write per bucket and top-level prefix."""
    o = Context.open(spark, path).store.objects
    prefix = F.when(F.instr("object_key", "/") > 0, F.substring_index("object_key", "/", 1)).otherwise(
        F.col("object_key")
    )
    return o.groupBy("bucket", prefix.alias("prefix")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
        F.max("modified_at").alias("last_modified"),
    )


def masters_without_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Listed masters that no listed upload and no announced key routes to."""
    ctx = Context.open(spark, path)
    from_listing = ctx.listing.where(F.col("feed_name").isNotNull()).select("bucket", "master_key")
    from_queue = ctx.routed_notices().where("is_valid AND feed_name IS NOT NULL").select("bucket", "master_key")
    targets = from_listing.unionByName(from_queue)
    masters = ctx.store.objects.where(F.col("object_key").startswith(MASTER_PREFIX)).select(
        "object_id", "bucket", F.col("object_key").alias("master_key"), "size_bytes"
    )
    return masters.join(targets, ["bucket", "master_key"], "left_anti").select("object_id", "bucket", "master_key", "size_bytes")


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Every data record of every parseable upload and master, keyed by header name."""
    ctx = Context.open(spark, path)
    files = ctx.catalog.files.where("parseable").select("object_id", "bucket", "object_key", "header")
    return ctx.catalog.parsed().join(files, "object_id").select(
        "object_id", "bucket", "object_key", "record_no", F.map_from_arrays("header", "values").alias("fields")
    )


def read_master_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """The master each routed listed object merges into, a missing one read as an empty table
    holding only the key column."""
    ctx = Context.open(spark, path)
    targets = ctx.catalog.objects.where(F.col("feed_name").isNotNull()).select(
        "bucket", "master_key", "primary_key"
    ).dropDuplicates(["bucket", "master_key"])
    files = ctx.catalog.files.select(
        "bucket", F.col("object_key").alias("master_key"), F.lit(True).alias("_exists"), "parseable", "header",
        "row_count",
    )
    j = targets.join(files, ["bucket", "master_key"], "left")
    exists = F.coalesce("_exists", F.lit(False))
    columns = F.when(~exists, F.array("primary_key")).when(F.col("parseable"), F.col("header"))
    rows = F.when(~exists, F.lit(0)).when(F.col("parseable"), F.col("row_count"))
    return j.select(
        "bucket", "master_key", "primary_key", exists.alias("exists"), columns.alias("columns"),
        rows.cast("bigint").alias("row_count"),
    ).withColumn("has_key", F.when(F.col("columns").isNotNull(), F.array_contains("columns", F.col("primary_key"))))


def header_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The header of every read object, with repeated or blank names flagged and the key column
    located."""
    f = Context.open(spark, path).catalog.files.where(F.col("header").isNotNull())
    return f.select(
        "object_id", "bucket", "object_key", F.col("header").alias("columns"),
        F.col("column_count").cast("int").alias("column_count"), "repeated_name", "blank_name", "key_position",
    )


def header_variants_per_feed(spark: SparkSession, path: str) -> DataFrame:
    """Each feed's listed uploads grouped by their exact header."""
    f = Context.open(spark, path).catalog.files.where("is_upload AND header IS NOT NULL")
    return f.groupBy("feed_name", "header").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.first(F.array_contains("header", F.col("primary_key"))).alias("has_key"),
    )


def table_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Data rows and header columns of every parseable upload and master."""
    f = Context.open(spark, path).catalog.files.where("parseable")
    return f.select("object_id", "bucket", "object_key", F.col("row_count").cast("bigint").alias("row_count"),
                    F.col("column_count").cast("bigint").alias("column_count"))


def quarantine_malformed_records(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Records whose field count differs from their header's: ``long`` ones make the object
    unparseable (its merges end in ``Error``), ``short`` ones are padded with nulls.

    The records are set aside as parquet, with their object, position and raw text, in the new folder
    ``out`` (a fresh work folder if none is given).
    """
    ctx = Context.open(spark, path)
    cat = ctx.catalog
    f = cat.files.where(F.col("header").isNotNull()).select("object_id", "bucket", "object_key", "column_count")
    r = cat.records.where(F.col("record_no") > 0).select("object_id", "record_no", F.size("raw").alias("n"))
    odd = r.join(f, "object_id").where(F.col("n") != F.col("column_count"))
    out = out or fresh_dir(spark, "quarantine")
    odd.join(ctx.store.records.select("object_id", "record_no", "record_text"), ["object_id", "record_no"]).select(
        "object_id", "bucket", "object_key", "record_no", "record_text",
        F.col("n").cast("bigint").alias("field_count"), F.col("column_count").cast("bigint").alias("header_count"),
        F.when(F.col("n") > F.col("column_count"), F.lit("long")).otherwise(F.lit("short")).alias("problem"),
    ).write.parquet(out)
    return spark.read.parquet(out).drop("record_text")


def require_key_column(spark: SparkSession, path: str) -> DataFrame:
    """Listed uploads whose header or master lacks the feed's key column (exact name)."""
    cat = Context.open(spark, path).catalog
    ups = cat.files.where(F.col("object_key").startswith(UPLOAD_PREFIX) & F.col("feed_name").isNotNull())
    ms = cat.files.select("bucket", F.col("object_key").alias("master_key"), F.col("header").alias("m_header"),
                          F.lit(True).alias("m_listed"))
    j = ups.join(ms, ["bucket", "master_key"], "left")
    in_up = F.array_contains("header", F.col("primary_key"))
    in_m = F.when(F.col("m_listed").isNull(), F.lit(True)).otherwise(F.array_contains("m_header", F.col("primary_key")))
    return j.select(
        "object_id", "bucket", "object_key", "master_key", "primary_key",
        in_up.alias("key_in_upload"), in_m.alias("key_in_master"),
        F.when(~in_up | ~in_m, F.lit("Key error")).alias("status"),
    )


def infer_column_types(spark: SparkSession, path: str) -> DataFrame:
    """A type for every column of every parseable object, decided over its non-null values:
    BIGINT, else DOUBLE, else BOOLEAN, else STRING."""
    types = file_column_types(Context.open(spark, path).catalog)
    return types.select("object_id", "column_name", (F.col("pos") + 1).cast("int").alias("position"), "inferred_type")


def _key_profile(ctx: Context, where) -> DataFrame:
    f = ctx.catalog.files.where(F.col("parseable") & F.col("key_position").isNotNull() & where)
    per_key = ctx.catalog.parsed().join(f.select("object_id"), "object_id").groupBy("object_id", "key_value").agg(
        F.count(F.lit(1)).alias("n")
    )
    prof = per_key.groupBy("object_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("key_value").isNull(), F.col("n"))), F.lit(0)).alias("null_key_rows"),
        F.max("n").alias("max_rows_per_key"),
    )
    return f.join(prof, "object_id", "left").fillna(0, ["rows", "distinct_keys", "null_key_rows", "max_rows_per_key"])


def count_duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    """Rows, distinct key values and surplus rows of every parseable upload with its key column."""
    p = _key_profile(Context.open(spark, path), F.col("is_upload"))
    return p.select(
        "object_id", "bucket", "object_key", F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.col("rows") - F.col("distinct_keys")).cast("bigint").alias("duplicates"),
        F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
    )


def master_key_integrity(spark: SparkSession, path: str) -> DataFrame:
    """Repeated and null keys in every parseable listed master."""
    p = _key_profile(Context.open(spark, path), F.col("is_master"))
    return p.select(
        "object_id", "bucket", F.col("object_key").alias("master_key"), F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.col("rows") - F.col("distinct_keys")).cast("bigint").alias("duplicate_rows"),
        F.col("null_key_rows").cast("bigint").alias("null_key_rows"),
        F.col("max_rows_per_key").cast("bigint").alias("max_rows_per_key"),
    )


def dedupe_keep_last(spark: SparkSession, path: str) -> DataFrame:
    """Every parseable upload reduced to its last record per key value."""
    ctx = Context.open(spark, path)
    f = ctx.catalog.files.where("parseable AND is_upload AND key_position IS NOT NULL").select("object_id", "header")
    recs = ctx.catalog.parsed().join(f.select("object_id"), "object_id")
    w = Window.partitionBy("object_id", "key_value").orderBy(F.col("record_no").desc())
    last = recs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return last.join(f, "object_id").select(
        "object_id", "key_value", "record_no", F.map_from_arrays("header", "values").alias("fields")
    )


def _upload_keys(ctx: Context) -> DataFrame:
    """Key values of every record of parseable uploads with their key column, with the feed."""
    f = ctx.catalog.files.where("parseable AND is_upload AND key_position IS NOT NULL").select(
        "object_id", "feed_name"
    )
    return ctx.catalog.parsed().select("object_id", "key_value").join(f, "object_id")


def hot_keys_per_feed(spark: SparkSession, path: str, top: int = 10) -> DataFrame:
    """The ``top`` most repeated key values of each feed's uploads."""
    keys = _upload_keys(Context.open(spark, path))
    per = keys.groupBy("feed_name", "key_value").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("object_id").alias("uploads")
    )
    w = Window.partitionBy("feed_name").orderBy(F.col("records").desc(), F.col("key_value").asc_nulls_last())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("feed_name", F.col("rank").cast("int").alias("rank"), "key_value", "records", "uploads")


def approx_heavy_keys(spark: SparkSession, path: str, threshold: float = 0.01) -> DataFrame:
    """Key values holding at least ``threshold`` of a feed's upload records.

    Counted exactly with a map-side-combined aggregate, so the share is exact and the threshold
    sharp; the hot values this looks for are exactly the ones partial aggregation collapses.
    """
    keys = _upload_keys(Context.open(spark, path))
    per = keys.groupBy("feed_name", "key_value").agg(F.count(F.lit(1)).alias("n"))
    total = per.groupBy("feed_name").agg(F.sum("n").alias("total"))
    return per.join(total, "feed_name").select(
        "feed_name", "key_value", (F.col("n") / F.col("total")).alias("share")
    ).where(F.col("share") >= threshold)


def padded_key_collisions(spark: SparkSession, path: str) -> DataFrame:
    """Key values of each master and its uploads that differ as text but equal as integers."""
    ctx = Context.open(spark, path)
    f = ctx.catalog.files.where("parseable AND key_position IS NOT NULL AND (is_upload OR is_master)").select(
        "object_id", "bucket", F.when(F.col("is_master"), F.col("object_key")).otherwise(F.col("master_key")).alias(
            "mk")
    )
    keys = ctx.catalog.parsed().select("object_id", "key_value").where(F.col("key_value").rlike(r"\A[0-9]+\z"))
    per = keys.join(f, "object_id").select("bucket", F.col("mk").alias("master_key"), "key_value").distinct()
    per = per.withColumn("number", F.col("key_value").try_cast("bigint")).where(F.col("number").isNotNull())
    grouped = per.groupBy("bucket", "master_key", "number").agg(F.sort_array(F.collect_list("key_value")).alias(
        "variants"))
    return grouped.where(F.size("variants") >= 2)
