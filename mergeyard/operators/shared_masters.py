"""Masters that several feeds share, each feed with a key column of its own.

An upload merges by its feed's key: of the master's rows and its own, the last one per value of that column
stays, also among rows that the upload doesn't touch. A master's uploads are therefore cut into runs with one
key column each. Within a run the set-based upsert applies as ever; the next run starts from the rows it left.
Only masters with more than one key column take more than one run.

The last rows of masters with two key columns need no such sequence (``_by_two_keys``), however often the two take turns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .catalog import Catalog
from .merge import MASTER, STATUS_KEY_ERROR, STATUS_SUCCESS, MergeRun, build_run, pack_order
from .running import running


def sharing_masters(uploads: DataFrame, more_than: int = 1) -> DataFrame:
    """The masters that ``uploads`` merge into by more than one key column, or ``more_than`` so many."""
    return uploads.groupBy(*MASTER).agg(F.count_distinct("primary_key").alias("keys")).where(F.col("keys") > more_than).select(*MASTER)


def statuses_in_order(catalog: Catalog, decided: DataFrame, order: Sequence[str] = ("received_at", "delivery_seq"),
                      known: DataFrame | None = None) -> DataFrame:
    """Correct the ``status`` of uploads (stored rows of ``upload_status``) whose master may get or lack their key
    column by then. Each master's uploads apply by ``order``.

    A master has a column since the first successful upload that has it; a successful upload in turn needs its own key
    column there. One pass per key column settles this, on one row per upload and column. ``known`` (bucket,
    master_key, column_name, since) holds the columns of masters that were merged into before.
    """
    able = decided.where(F.col("status").isin(STATUS_SUCCESS, STATUS_KEY_ERROR))
    sharing = sharing_masters(able)
    if known is not None:
        sharing = sharing.union(known.select(*MASTER).distinct()).distinct()
    sharing = materialize(sharing, "shared-masters")
    if sharing.isEmpty():
        return decided
    time = F.struct(*[F.col(c) for c in order])
    headers = catalog.files.select("object_id", "header")
    ups = able.join(sharing, MASTER).join(headers.withColumnRenamed("object_id", "upload_id"), "upload_id")
    ups = materialize(ups.where(F.array_contains("header", F.col("primary_key"))).select(
        *MASTER, "primary_key", "master_id", "header", time.alias("time")), "uploads")
    # Columns since before the first upload: those listed, or an absent master's first key.
    listed = ups.join(headers.select(F.col("object_id").alias("master_id"), F.col("header").alias("listed")), "master_id", "left")
    start = listed.groupBy(*MASTER).agg(F.min_by(F.coalesce("listed", F.array("primary_key")), "time").alias("columns"))
    if known is not None:
        start = start.join(known.select(*MASTER).distinct(), MASTER, "left_anti")
    never = F.lit(None).cast(ups.schema["time"].dataType)
    since = start.select(*MASTER, F.explode("columns").alias("primary_key"), never.alias("since"))
    if known is not None:
        since = since.unionByName(known.select(*MASTER, F.col("column_name").alias("primary_key"), never.alias("since")))
    rounds = ups.groupBy(*MASTER).agg(F.count_distinct("primary_key").alias("n")).agg(F.max("n")).first()[0] or 0
    merged = F.col("since").isNull() | (F.col("since") < F.col("time"))
    for _ in range(rounds):
        added = ups.join(since, [*MASTER, "primary_key"]).where(merged).select(*MASTER, F.explode("header").alias("primary_key"), F.col("time").alias("since"))
        both = since.unionByName(added).groupBy(*MASTER, "primary_key")
        since = materialize(both.agg(F.when(F.count("since") == F.count("*"), F.min("since")).alias("since")), "columns")
    good = ups.join(since, [*MASTER, "primary_key"]).where(merged).select(*MASTER, F.col("time").alias("_time"), F.lit(True).alias("_good"))
    found = decided.withColumn("_time", time).join(good, [*MASTER, "_time"], "left").join(sharing.withColumn("_shared", F.lit(True)), MASTER, "left")
    unsure = F.col("_shared") & F.col("status").isin(STATUS_SUCCESS, STATUS_KEY_ERROR)
    status = F.when(unsure, F.when(F.col("_good"), STATUS_SUCCESS).otherwise(STATUS_KEY_ERROR)).otherwise(F.col("status"))
    return materialize(found.withColumn("status", status).select(*decided.columns), "statuses")


def merge_in_order(catalog: Catalog, applied: DataFrame, ignore_masters: bool = False, infer_key_types: bool = False) -> MergeRun:
    """As ``build_run``, with a further run wherever a master's next upload has another key column."""
    sharing = materialize(sharing_masters(applied), "shared-masters")
    if sharing.isEmpty():
        return build_run(catalog, applied, ignore_masters=ignore_masters, infer_key_types=infer_key_types)
    placed = in_phases(applied)
    last = placed.agg(F.max("phase")).first()[0]

    def followed(run: MergeRun, phase: int) -> MergeRun:
        """``run``, knowing how to build those after it."""
        if phase < last:
            run.follow = lambda: followed(_next_run(run, placed.where(F.col("phase") == phase + 1)), phase + 1)
        return run

    first = build_run(catalog, placed.where("phase = 0"), ignore_masters=ignore_masters, infer_key_types=infer_key_types)
    if not infer_key_types and sharing_masters(applied, more_than=2).isEmpty():
        first.at_once = lambda: _by_two_keys(catalog, placed.join(sharing, MASTER, "left_semi"), ignore_masters)
    return followed(first, 0)


def _by_two_keys(catalog: Catalog, placed: DataFrame, ignore_masters: bool) -> MergeRun:
    """One run of all uploads ``placed`` of masters with two key columns, with the rows that stay in the end.

    Within a phase, the last row per value of its key column stays. Such a row then replaces every earlier one with its value
    of that column, and in the next phase, if there is one, every earlier one with its value of the other column: it is
    still there by then. So a row stays in the end if it is the last of those that replace others, for both its values.
    """
    run = build_run(catalog, placed, ignore_masters=ignore_masters)
    columns = placed.groupBy(*MASTER).agg(F.collect_set("primary_key").alias("keys"), F.max("phase").alias("last_phase"),
                                          F.max_by("primary_key", "phase").alias("last_key"))
    turns = placed.select(*MASTER, "primary_key", "phase", F.col("at").alias("file_seq"))
    turns = turns.unionByName(turns.where("file_seq = 1").withColumn("file_seq", F.lit(0))).join(columns, MASTER)
    other = F.array_except("keys", F.array("primary_key"))[0]
    turns = materialize(turns.select(*MASTER, "file_seq", "phase", "primary_key", other.alias("other_key"), (F.col("phase") < F.col("last_phase")).alias("goes_on"), "last_key"), "turns")
    newest = Window.partitionBy(*MASTER, "phase", "key_value").orderBy(F.col("ord").desc())
    rows = run.stack.join(turns, [*MASTER, "file_seq"]).withColumn("_rn", F.row_number().over(newest)).where("_rn = 1")
    rows = rows.join(catalog.files.select("object_id", "header"), "object_id")
    other_value = F.get("values", F.array_position("header", F.col("other_key")).cast("int") - 1)
    # Structs, so that null values equal each other when joined.
    rows = materialize(rows.select(*run.stack.columns, "last_key", "primary_key", "goes_on", *[
        F.struct(*MASTER, F.col(column).alias("column"), value.alias("value")).alias(name)
        for name, column, value in (("own", "primary_key", F.col("key_value")), ("other", "other_key", other_value))]), "rows-by-both-keys")
    replacing = rows.select(F.col("own").alias("id"), "ord").union(rows.where("goes_on").select("other", "ord"))
    latest = materialize(replacing.groupBy("id").agg(F.max("ord").alias("latest")), "latest-rows")
    for name in ("own", "other"):
        found = latest.select(F.col("id").alias(name), F.col("latest").alias(f"latest_{name}"))
        rows = rows.join(found, name, "left").where(F.coalesce(F.col(f"latest_{name}") <= F.col("ord"), F.lit(True)))
    key = F.when(F.col("last_key") == F.col("primary_key"), F.col("key_value")).otherwise(F.col("other.value"))
    run.settled = materialize(rows.withColumn("key_value", key).select(*run.stack.columns), "master-rows")
    return run


def in_phases(applied: DataFrame) -> DataFrame:
    """Number each master's uploads (``at``, from 1, by order_a and order_b) and its runs of one key column (``phase``,
    from 0)."""
    hour = F.floor(F.unix_micros(F.col("order_a").cast("timestamp")) / F.lit(3_600_000_000))
    placed = running(applied, MASTER, ["order_a", "order_b"], hour, lags=["primary_key"], count="at")
    other = F.coalesce((F.col("primary_key") != F.col("primary_key_prev")).cast("int"), F.lit(0))
    placed = running(placed.withColumn("other", other), MASTER, ["order_a", "order_b"], hour, sums=["other"])
    return materialize(placed.select(*applied.columns, "at", F.col("other_run").alias("phase")), "phases")


def _next_run(before: MergeRun, applied: DataFrame) -> MergeRun:
    """The run of ``applied`` on the rows that ``before`` left, compared by the new key column."""
    catalog = before.catalog
    before.settled = before.settled or materialize(before.own_rows(), "master-rows")
    dialect = before.files.where("file_seq = 0").select(*MASTER, "delimiter", "qualifier")
    masters = applied.groupBy(*MASTER).agg(F.min("primary_key").alias("primary_key"), (F.min("at") - 1).alias("earlier")).join(dialect, MASTER)
    zero = masters.select(*MASTER, F.lit(None).cast("bigint").alias("object_id"), F.lit(None).cast("bigint").alias("delivery_seq"),
                          F.lit(0).alias("file_seq"), "delimiter", "qualifier", "primary_key", F.lit(0).alias("at"))
    ups = applied.drop("primary_key").join(masters, MASTER).select(
        *MASTER, F.col("upload_id").alias("object_id"), F.col("delivery_seq").cast("bigint").alias("delivery_seq"),
        (F.col("at") - F.col("earlier")).cast("int").alias("file_seq"), "delimiter", "qualifier", "primary_key", "at")
    files = materialize(zero.unionByName(ups), "files")
    headers = catalog.files.select("object_id", F.col("header").alias("_h"))
    key = F.get("values", F.array_position("_h", F.col("primary_key")).cast("int") - 1)
    base = before.settled.join(masters.select(*MASTER, "primary_key"), MASTER).join(headers, "object_id").withColumn("key_value", key)
    rows = files.where("file_seq > 0").join(catalog.parsed(), "object_id").withColumn("ord", pack_order(F.col("at"), F.col("record_no")))
    columns = before.settled.columns
    stack = base.withColumn("file_seq", F.lit(0)).select(*columns).unionByName(rows.select(*columns))
    known = before.own_columns().join(masters.select(*MASTER), MASTER, "left_semi").withColumnRenamed("columns", "header")
    return MergeRun(catalog=catalog, files=files, stack=stack, base_headers=known, before=before)
