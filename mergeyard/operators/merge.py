"""The keyed upsert of uploads into masters, expressed as one distributed plan per run.

A run applies a sequence of uploads to each master (``bucket``, ``master_key``). File 0 is the
master as listed (absent: an empty table holding only the key column); files 1..n are the uploads
in the order they apply. Because a failed merge changes nothing and a successful one always leaves
a parseable master holding its key column, every upload's outcome can be decided against the
listed master alone, so the whole sequence reduces to set operations:

* the final master keeps, per key value (exact text, null equal to null), the row with the greatest
  ``(file_seq, record_no)``, whole: columns its file lacks are null;
* its columns are the listed header followed by each column at its first appearance;
* per-file statistics come from a ``lag`` over each key's versions and running sums per master.

Where feeds with different key columns share a master, its uploads are cut into runs of one key column each
(``operators.shared_masters``); every run starts from the rows that the one before it left.

Rows move between tasks only in shuffles keyed by ``(bucket, master_key, key_value)``; a hot key
is first reduced to one row per file on the map side, so no task ever holds a key's records.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ..functions.delimited import encode_field, encode_record, encoded_bytes, line_bytes
from ..session import materialize
from .catalog import Catalog
from .running import running
from .routing import UPLOAD_PREFIX

MASTER = ["bucket", "master_key"]
ORDER_SHIFT = 1 << 31  # record_no is an INT, so (file_seq, record_no) packs into one BIGINT

STATUS_INVALID = "Invalid message"
STATUS_UNROUTED = "Unrouted"
STATUS_NOT_FOUND = "User file not found"
STATUS_OUTSIDE = "User object error"
STATUS_ERROR = "Error"
STATUS_KEY_ERROR = "Key error"
STATUS_SUCCESS = "Success"


def pack_order(file_seq: Column, record_no: Column) -> Column:
    return file_seq.cast("bigint") * F.lit(ORDER_SHIFT) + record_no.cast("bigint")


def per_key() -> WindowSpec:
    """The rows of one key value of a master. The hash comes first, since rows are sorted faster by a number that tells them
    apart than by names that they share."""
    return Window.partitionBy(F.xxhash64(*MASTER, "key_value"), *MASTER, "key_value")


def in_columns(columns: str, values: str, header: str) -> Column:
    """A row's ``values``, which stand in the order of its ``header``, in the order of ``columns``: null in those it lacks."""
    found = F.transform(columns, lambda c: F.get(F.col(values), F.array_position(F.col(header), c).cast("int") - 1))
    return F.when(F.col(header) == F.col(columns), F.col(values)).otherwise(found)


# -- outcomes ------------------------------------------------------------------------------------


def upload_status(catalog: Catalog, targets: DataFrame, ignore_masters: bool = False) -> DataFrame:
    """Decide the merge outcome of uploads ``targets`` (bucket, object_key plus routing columns
    feed_name, master_key, primary_key) against their listed masters.

    Adds: upload_id, master_id (null when the master is absent or ignored), master_exists, status
    (null when the key has no feed).
    """
    files = catalog.files.select("object_id", "bucket", "object_key", "parseable", "header")
    up = files.select(
        F.col("object_id").alias("upload_id"),
        "bucket",
        "object_key",
        F.col("parseable").alias("up_ok"),
        F.col("header").alias("up_header"),
    )
    ms = files.select(
        F.col("object_id").alias("master_id"),
        "bucket",
        F.col("object_key").alias("master_key"),
        F.col("parseable").alias("m_ok"),
        F.col("header").alias("m_header"),
    )
    if ignore_masters:
        ms = ms.where(F.lit(False))
    df = targets.join(up, ["bucket", "object_key"], "left").join(ms, ["bucket", "master_key"], "left")
    exists = F.col("master_id").isNotNull()
    pk = F.col("primary_key")
    status = (
        F.when(F.col("feed_name").isNull(), F.lit(None))
        .when(F.col("upload_id").isNull(), F.lit(STATUS_NOT_FOUND))
        .when(~F.col("object_key").startswith(UPLOAD_PREFIX), F.lit(STATUS_OUTSIDE))
        .when(~F.col("up_ok") | (exists & ~F.coalesce(F.col("m_ok"), F.lit(False))), F.lit(STATUS_ERROR))
        .when(
            ~F.array_contains("up_header", pk) | (exists & ~F.coalesce(F.array_contains("m_header", pk), F.lit(False))),
            F.lit(STATUS_KEY_ERROR),
        )
        .otherwise(F.lit(STATUS_SUCCESS))
    )
    return df.select("*", exists.alias("master_exists"), status.alias("status")).drop(
        "up_ok", "up_header", "m_ok", "m_header"
    )


# -- the run ------------------------------------------------------------------------------------


@dataclass
class MergeRun:
    catalog: Catalog
    files: DataFrame  # bucket, master_key, file_seq, object_id, delivery_seq, delimiter, qualifier, primary_key
    # files x records: bucket, master_key, file_seq, object_id, record_no, key_value, values, ord. Statistics alone need only
    # bucket, master_key, file_seq, key_value, ord and value_bytes, the size of the encoded values.
    stack: DataFrame
    # When file 0 is a master state rather than a listed object: its columns and its byte size.
    base_headers: DataFrame | None = None  # bucket, master_key, header
    base_sizes: DataFrame | None = None  # bucket, master_key, base_size
    settled: DataFrame | None = None  # the surviving rows, once they are stored
    # The runs around this one, for masters whose uploads go on with another key column.
    before: MergeRun | None = None
    follow: Callable[[], MergeRun | None] = lambda: None
    # One run of all uploads of those masters, if that settles their last rows.
    at_once: Callable[[], MergeRun | None] = lambda: None
    statistics: DataFrame | None = None  # this run's own, once they are stored

    @cached_property
    def later(self) -> MergeRun | None:
        """The run after this one, built when it is asked for."""
        return self.follow()

    @cached_property
    def whole(self) -> MergeRun | None:
        return self.at_once()

    def phases(self) -> list[MergeRun]:
        """This run and those that follow it."""
        return [self, *(self.later.phases() if self.later else [])]

    def _in_the_end(self, of: Callable[[MergeRun], DataFrame]) -> DataFrame:
        """What ``of`` gives for every master in the last run that merges into it."""
        if self.whole is not None:
            return of(self).join(self.whole.files.where("file_seq = 0").select(*MASTER), MASTER, "left_anti").unionByName(of(self.whole))
        if self.later is None:
            return of(self)
        ended = of(self).join(self.later.files.where("file_seq = 0").select(*MASTER), MASTER, "left_anti")
        return ended.unionByName(self.later._in_the_end(of))

    def settle(self) -> None:
        """Store the surviving rows, for results that read them more than once."""
        for run in [self, self.whole] if self.whole else self.phases():
            run.settled = run.settled or materialize(run.own_rows(), "master-rows")

    # -- columns ----------------------------------------------------------------------------

    def file_headers(self) -> DataFrame:
        """Header of every file of the run; an absent master's is its key column alone."""
        hdr = self.catalog.files.select("object_id", "header")
        f = self.files.join(hdr, "object_id", "left")
        if self.base_headers is not None:
            base = self.base_headers.select(*MASTER, F.col("header").alias("_bh"))
            f = f.join(base, MASTER, "left").withColumn(
                "header", F.when((F.col("file_seq") == 0) & F.col("_bh").isNotNull(), F.col("_bh"))
                .otherwise(F.col("header"))).drop("_bh")
        return f.withColumn(
            "header",
            F.when(F.col("header").isNull() & (F.col("file_seq") == 0), F.array(F.col("primary_key")))
            .otherwise(F.col("header")),
        )

    def column_firsts(self) -> DataFrame:
        """Per master and column, the file and 1-based header position where it first appears."""
        h = self.file_headers().select(*MASTER, "file_seq", F.posexplode("header").alias("pos", "column_name"))
        return h.groupBy(*MASTER, "column_name").agg(F.min(F.struct("file_seq", "pos")).alias("first")).select(
            *MASTER, "column_name", F.col("first.file_seq").alias("first_file_seq"), (F.col("first.pos") + 1).alias(
                "header_position"
            )
        )

    def master_columns(self) -> DataFrame:
        """Final ordered column list per master (small: one row per master)."""
        return self._in_the_end(MergeRun.own_columns)

    def own_columns(self) -> DataFrame:
        """Ordered column list per master when this run ends."""
        firsts = self.column_firsts()
        return firsts.groupBy(*MASTER).agg(
            F.sort_array(F.collect_list(F.struct("first_file_seq", "header_position", "column_name"))).alias("c")
        ).select(*MASTER, F.transform("c", lambda s: s["column_name"]).alias("columns"))

    # -- rows ---------------------------------------------------------------------------------

    def final_rows(self) -> DataFrame:
        """Surviving row per master and key value: the last in merge order."""
        return self._in_the_end(MergeRun.own_rows)

    def own_rows(self) -> DataFrame:
        """The rows that survive this run."""
        if self.settled is not None:
            return self.settled
        w = per_key().orderBy(F.col("ord").desc())
        return self.stack.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")

    @cached_property
    def stored_columns(self) -> DataFrame:
        """``master_columns``, stored: Spark then knows how short the list is and does not move rows to join it."""
        return materialize(self.master_columns(), "master-columns")

    def with_fields(self, rows: DataFrame, columns: DataFrame | None = None) -> DataFrame:
        """Add ``fields``: every master column mapped to the row's value or null."""
        return self._in_columns(rows, columns).withColumn("fields", F.map_from_arrays("columns", "row_values")).drop("row_values")

    def _in_columns(self, rows: DataFrame, columns: DataFrame | None = None) -> DataFrame:
        """Add the master's ``columns`` and ``row_values``, the row's value or null in each."""
        columns = columns if columns is not None else self.stored_columns
        hdr = self.catalog.files.select("object_id", F.col("header").alias("_h"))
        df = rows.join(hdr, "object_id", "left").join(columns, MASTER)
        return df.withColumn("row_values", in_columns("columns", "values", "_h")).drop("_h")

    def in_own_columns(self, rows: DataFrame) -> DataFrame:
        """Add ``row_values``: the row's value or null in each column that its master has when this run ends."""
        return self._in_columns(rows, materialize(self.own_columns(), "master-columns"))

    def final_masters(self) -> DataFrame:
        """bucket, master_key, key_value, fields of every master in its final state."""
        return self.with_fields(self.final_rows()).select(*MASTER, "key_value", "fields")

    # -- text ---------------------------------------------------------------------------------

    def numbered_rows(self, block_bits: int = 16) -> DataFrame:
        """The final rows with ``fields``, ``columns`` and ``row_no``, their place in the master from 1.

        Rows are numbered without a per-master window: survivors are counted per master and block of
        2**block_bits records of a file, offsets come from a running sum over that small table, and only a
        block is ranked in one task.
        """
        return self.with_fields(self._numbered(block_bits))

    def _numbered(self, block_bits: int) -> DataFrame:
        rows = self.final_rows().withColumn("_blk", F.shiftright(F.col("ord"), block_bits))
        counts = rows.groupBy(*MASTER, "_blk").agg(F.count(F.lit(1)).alias("_n"))
        wm = Window.partitionBy(*MASTER).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(wm), F.lit(0))).drop("_n")
        wb = Window.partitionBy(*MASTER, "_blk").orderBy("ord")
        return rows.join(offsets, [*MASTER, "_blk"]).withColumn("row_no", (F.col("_off") + F.row_number().over(wb)).cast("bigint"))

    def master_text(self, block_bits: int = 16) -> DataFrame:
        """The final masters as written records: header first, then rows in merge order."""
        return self._text(self._numbered(block_bits), F.col("row_no"))

    def text_in_order(self) -> DataFrame:
        """As ``master_text``, for writing: ``record_no`` gives the records' order, but has gaps. So no row moves to be numbered."""
        return self._text(self.final_rows(), F.col("ord"))

    def _text(self, rows: DataFrame, record_no: Column) -> DataFrame:
        dialect = self.files.where("file_seq = 0").select(*MASTER, "delimiter", "qualifier")
        body = (
            self._in_columns(rows)
            .select(
                *MASTER,
                record_no.alias("record_no"),
                encode_record(F.col("row_values"), F.col("delimiter"), F.col("qualifier")).alias("record_text"),
            )
        )
        header = self.stored_columns.join(dialect, MASTER).select(
            *MASTER,
            F.lit(0).cast("bigint").alias("record_no"),
            encode_record(F.col("columns"), F.col("delimiter"), F.col("qualifier")).alias("record_text"),
        )
        return header.unionByName(body)

    # -- statistics ---------------------------------------------------------------------------

    def key_versions(self) -> DataFrame:
        """One row per master, key value and file: record count, last record and its byte size,
        with the previous version of the key (``prev_*``, null when the key is new)."""
        known = "value_bytes" in self.stack.columns
        vb = F.col("value_bytes") if known else encoded_bytes(F.col("values"), F.col("delimiter"), F.col("qualifier"))
        per = (
            self.stack.withColumn("_vb", vb)
            .groupBy(*MASTER, "key_value", "file_seq")
            .agg(
                F.count(F.lit(1)).alias("cnt"),
                F.max_by("_vb", "ord").alias("vbytes"),
            )
        )
        w = per_key().orderBy("file_seq")
        return per.select(
            "*",
            F.lag("file_seq").over(w).alias("prev_file_seq"),
            F.lag("cnt").over(w).alias("prev_cnt"),
            F.lag("vbytes").over(w).alias("prev_vbytes"),
        )

    def file_statistics(self) -> DataFrame:
        """The fifteen merge statistics of every applied file, each against the master as the
        earlier files left it (file 0, the listed master, gets no row)."""
        if self.later is None:
            return self._own_statistics()
        self.statistics = self.statistics or materialize(self._own_statistics(), "statistics")
        return self.statistics.unionByName(self.later.file_statistics())

    def _own_statistics(self) -> DataFrame:
        # One pass over the keys serves the listed masters and the uploads. It leaves one row per file.
        sums = materialize(
            self.key_versions()
            .groupBy(*MASTER, "file_seq")
            .agg(
                F.sum("cnt").alias("stg_row_count"),
                F.count(F.lit(1)).alias("stg_distinct_row_count"),
                F.count_if(F.col("prev_file_seq").isNull()).alias("new_record_count"),
                F.sum(
                    F.when(F.col("prev_file_seq").isNull(), 0)
                    .when(F.col("file_seq") == 1, F.col("prev_cnt"))
                    .otherwise(1)
                ).alias("update_count"),
                F.sum(F.col("vbytes") - F.coalesce("prev_vbytes", F.lit(0))).alias("delta_v"),
            ),
            "file-sums",
        )
        per_file = sums.where("file_seq > 0")
        base = sums.where("file_seq = 0").select(
            *MASTER, F.col("stg_row_count").alias("rows0"), F.col("stg_distinct_row_count").alias("keys0"), F.col("delta_v").alias("v0"))
        firsts = self.column_firsts()
        files_all = self.files.select(*MASTER, "file_seq", "object_id", "delivery_seq", "delimiter", "qualifier")
        col_new = (
            firsts.join(files_all.select(*MASTER, "file_seq", "delimiter", "qualifier").withColumnRenamed(
                "file_seq", "first_file_seq"), [*MASTER, "first_file_seq"])
            .groupBy(*MASTER, "first_file_seq")
            .agg(
                F.count(F.lit(1)).alias("n_new"),
                F.sum(F.octet_length(encode_field(F.col("column_name"), F.col("delimiter"), F.col("qualifier"))))
                .alias("hb_new"),
            )
            .withColumnRenamed("first_file_seq", "file_seq")
        )
        cat = self.catalog.files.select(
            "object_id",
            F.col("column_count").alias("f_columns"),
            F.col("row_count").alias("f_rows"),
            F.col("size_bytes").alias("f_size"),
            F.col("object_key").alias("f_key"),
        )
        t = (
            files_all.join(per_file, [*MASTER, "file_seq"], "left")
            .join(col_new, [*MASTER, "file_seq"], "left")
            .join(base, MASTER, "left")
            .join(cat, "object_id", "left")
            .fillna(0, ["stg_row_count", "stg_distinct_row_count", "new_record_count", "update_count", "delta_v",
                        "n_new", "hb_new", "rows0", "keys0", "v0"])
        )
        # Running totals and previous values per master along file_seq, in buckets of 4,096 files.
        blocks = F.floor(F.col("file_seq") / F.lit(4096))
        dl = F.octet_length("delimiter")
        t = t.withColumn("_nr", F.when(F.col("file_seq") > 0, F.col("new_record_count")).otherwise(0)).withColumn(
            "_dv", F.when(F.col("file_seq") > 0, F.col("delta_v")).otherwise(0))
        t = running(t, MASTER, ["file_seq"], blocks, sums=["n_new", "hb_new", "_nr", "_dv"])
        t = (
            t.withColumn("C", F.col("n_new_run"))
            .withColumn("HN", F.col("hb_new_run"))
            .withColumn("N", F.col("keys0") + F.col("_nr_run"))
            .withColumn("V", F.col("v0") + F.col("_dv_run"))
        )
        def size(hn: Column, c: Column, v: Column, n: Column) -> Column:
            return ((hn + (c - 1) * dl + 1) + v + n * ((c - 1) * dl + 1)).cast("bigint")

        t = t.withColumn("S", size(F.col("HN"), F.col("C"), F.col("V"), F.col("N")))
        # The state before a file is its running totals minus the file's own contribution.
        t = (
            t.withColumn("prev_C", F.col("C") - F.col("n_new"))
            .withColumn("prev_N", F.col("N") - F.col("_nr"))
            .withColumn("prev_S", size(F.col("HN") - F.col("hb_new"), F.col("prev_C"), F.col("V") - F.col("_dv"),
                                       F.col("prev_N")))
        )
        listed_size = F.coalesce(F.col("f_size"), F.lit(0))
        m_sizes = t.where(F.col("file_seq") == 0).select(*MASTER, listed_size.alias("m_size"))
        t = t.join(m_sizes, MASTER, "left")
        base_sizes = self.base_sizes
        if self.before is not None:
            base_sizes = self.before.statistics.groupBy(*MASTER).agg(F.max_by("mstr_new_file_size", "file_seq").alias("base_size"))
        if base_sizes is not None:
            t = t.join(base_sizes, MASTER, "left").withColumn(
                "m_size", F.coalesce(F.col("base_size"), F.col("m_size"))).drop("base_size")
        first = F.col("file_seq") == 1
        stats = t.where("file_seq > 0").select(
            *MASTER,
            "file_seq",
            "delivery_seq",
            "object_id",
            F.col("f_key").alias("object_key"),
            F.col("stg_row_count").cast("bigint").alias("stg_row_count"),
            F.col("f_columns").cast("bigint").alias("stg_column_count"),
            F.col("f_size").cast("bigint").alias("stg_file_size"),
            (F.col("stg_row_count") - F.col("stg_distinct_row_count")).cast("bigint").alias("stg_duplicates"),
            F.col("stg_distinct_row_count").cast("bigint").alias("stg_distinct_row_count"),
            F.when(first, F.col("rows0")).otherwise(F.col("prev_N")).cast("bigint").alias("mstr_prev_row_count"),
            F.col("prev_C").cast("bigint").alias("mstr_prev_column_count"),
            F.when(first, F.col("m_size")).otherwise(F.col("prev_S")).cast("bigint").alias("mstr_prev_file_size"),
            F.col("N").cast("bigint").alias("mstr_new_row_count"),
            F.col("C").cast("bigint").alias("mstr_new_column_count"),
            F.col("S").alias("mstr_new_file_size"),
            F.col("update_count").cast("bigint").alias("update_count"),
            F.col("new_record_count").cast("bigint").alias("new_record_count"),
        )
        return stats


def columns_after_each_file(run: MergeRun) -> DataFrame:
    """Per master and applied file, the master's column list right after that file merged."""
    firsts = run.column_firsts()
    files = run.files.where("file_seq > 0").select(*MASTER, F.col("file_seq").alias("at"))
    j = files.join(firsts, MASTER).where(F.col("first_file_seq") <= F.col("at"))
    return j.groupBy(*MASTER, "at").agg(
        F.sort_array(F.collect_list(F.struct("first_file_seq", "header_position", "column_name"))).alias("c")
    ).select(*MASTER, F.col("at").alias("file_seq"), F.transform("c", lambda x: x["column_name"]).alias("cols"))


def key_change_types(run: MergeRun) -> DataFrame:
    """As ``key_changes``, but only ``delivery_seq``, ``change_type`` and ``changed`` of every key.

    Rows are compared by two 64-bit hashes, so their values are not moved.
    """
    rows = run.in_own_columns(run.stack).withColumn("_text", F.to_json("row_values"))
    # Nulls and the places of values are part of the text. A column that the master got later is null in both rows.
    rows = rows.withColumns({"_a": F.xxhash64("_text"), "_b": F.xxhash64(F.lit("again"), "_text")})
    per = rows.groupBy(*MASTER, "key_value", "file_seq").agg(F.max_by("_a", "ord").alias("a"), F.max_by("_b", "ord").alias("b"))
    w = per_key().orderBy("file_seq")
    per = per.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in ("a", "b")]).where("file_seq > 0")
    seq = materialize(run.files.select(*MASTER, "file_seq", "delivery_seq"), "deliveries")
    insert = F.col("prev_a").isNull()
    own = per.join(seq, [*MASTER, "file_seq"]).select(
        *MASTER, "key_value", "delivery_seq", F.when(insert, F.lit("insert")).otherwise(F.lit("update")).alias("change_type"),
        (insert | (F.col("a") != F.col("prev_a")) | (F.col("b") != F.col("prev_b"))).alias("changed"))
    return own if run.later is None else own.unionByName(key_change_types(run.later))


def key_changes(run: MergeRun) -> DataFrame:
    """One row per applied file and distinct key value of its upload: insert or update, whether
    the row changed, and per master column the old and the new value.

    The old row is the key's previous version (the last row of the latest earlier file holding
    the key); both rows are read through their own file's header, so a missing column is null.
    """
    own = _own_key_changes(run)
    return own if run.later is None else own.unionByName(key_changes(run.later))


def _own_key_changes(run: MergeRun) -> DataFrame:
    # Rows move as text, which takes about half of an array's space.
    row = F.struct(F.to_json("values").alias("text"), "object_id")
    per = run.stack.groupBy(*MASTER, "key_value", "file_seq").agg(F.max_by(row, "ord").alias("last"))
    w = per_key().orderBy("file_seq")
    per = per.select("*", F.lag("last").over(w).alias("prev"), F.lag("file_seq").over(w).alias("prev_file_seq"))
    read = lambda c: F.struct(F.from_json(F.col(c)["text"], "array<string>").alias("values"), F.col(c)["object_id"].alias("object_id"))
    per = per.where("file_seq > 0").withColumns({"last": read("last"), "prev": read("prev")})
    hdr = run.catalog.files.select("object_id", "header")
    per = per.join(hdr.select(F.col("object_id").alias("_nid"), F.col("header").alias("new_header")),
                   F.col("last.object_id") == F.col("_nid"), "left")
    per = per.join(hdr.select(F.col("object_id").alias("_oid"), F.col("header").alias("old_header")),
                   F.col("prev.object_id") == F.col("_oid"), "left")
    # After each file, a master has the first columns of its final list. Both tables are stored, so that Spark knows how
    # short they are and does not move rows to join them.
    seq = run.files.select(*MASTER, "file_seq", "delivery_seq")
    known = columns_after_each_file(run).select(*MASTER, "file_seq", F.size("cols").alias("known")).join(seq, [*MASTER, "file_seq"])
    per = per.join(materialize(known, "columns-known"), [*MASTER, "file_seq"]).join(materialize(run.own_columns(), "master-columns"), MASTER)
    per = per.withColumn("cols", F.slice("columns", F.lit(1), F.col("known")))

    def value(row: str, header: str):
        return lambda c: F.get(F.col(f"{row}.values"), F.array_position(F.col(header), c).cast("int") - 1)

    per = per.withColumn("new_values", F.transform("cols", value("last", "new_header")))
    per = per.withColumn("old_values", F.when(
        F.col("prev_file_seq").isNotNull(), F.transform("cols", value("prev", "old_header"))))
    insert = F.col("prev_file_seq").isNull()
    differs = F.exists(
        F.arrays_zip(F.col("old_values").alias("o"), F.col("new_values").alias("n")),
        lambda z: ~z["o"].eqNullSafe(z["n"]),
    )
    return per.select(
        *MASTER, "key_value", "delivery_seq", "file_seq", "cols", "old_values", "new_values", "new_header",
        F.when(insert, F.lit("insert")).otherwise(F.lit("update")).alias("change_type"),
        (insert | differs).alias("changed"),
    )


def column_changes(changes: DataFrame) -> DataFrame:
    """Explode updates into one row per master column with its old and new value."""
    upd = changes.where(F.col("change_type") == "update")
    z = F.arrays_zip(F.col("cols").alias("column_name"), F.col("old_values").alias("old_value"),
                     F.col("new_values").alias("new_value"))
    return upd.select(*MASTER, "key_value", "delivery_seq", "new_header", F.explode(z).alias("z")).select(
        *MASTER, "key_value", "delivery_seq", "new_header",
        F.col("z.column_name").alias("column_name"), F.col("z.old_value").alias("old_value"),
        F.col("z.new_value").alias("new_value"),
    )


def integer_keys(parsed: DataFrame) -> DataFrame:
    """Key values read as integers in files whose key column infers as BIGINT (every non-null key
    is an optional sign and digits within 64 bits), so that ``007`` and ``7`` are one key; keys of
    other files stay text."""
    as_int = F.col("key_value").try_cast("bigint")
    is_int = F.col("key_value").rlike(r"\A[+-]?[0-9]+\z") & as_int.isNotNull()
    per_file = parsed.groupBy("object_id").agg(
        (F.count_if(F.col("key_value").isNotNull() & ~is_int) == 0).alias("_int_keys"))
    return parsed.join(per_file, "object_id").withColumn(
        "key_value", F.when(F.col("_int_keys"), as_int.cast("string")).otherwise(F.col("key_value"))
    ).drop("_int_keys")


def build_run(catalog: Catalog, applied: DataFrame, ignore_masters: bool = False,
              infer_key_types: bool = False) -> MergeRun:
    """Build the run for ``applied`` uploads: bucket, master_key, primary_key, upload_id, delivery_seq and the
    ordering columns ``order_a``, ``order_b`` (uploads apply in that order within a master).
    Only uploads whose outcome is Success belong in ``applied``. With ``infer_key_types``, keys
    compare as integers in files whose key column is integral."""
    registry = catalog.registry
    # Files are numbered per master in apply order, in hourly buckets of the first order column,
    # so a master with a great many deliveries is not numbered in one task.
    hour = F.floor(F.unix_micros(F.col("order_a").cast("timestamp")) / F.lit(3_600_000_000))
    ups = running(applied, MASTER, ["order_a", "order_b"], hour, count="file_seq").select(
        *MASTER,
        F.col("upload_id").alias("object_id"),
        F.col("delivery_seq").cast("bigint").alias("delivery_seq"),
        "file_seq",
    )
    # A master's key column is that of the feed its first upload came through.
    masters = applied.groupBy(*MASTER).agg(F.min_by("primary_key", F.struct("order_a", "order_b")).alias("primary_key"))
    md = registry.master_dialect(F.col("master_key"))
    masters = masters.select(*MASTER, md["delimiter"].alias("delimiter"), md["qualifier"].alias("qualifier"), "primary_key")
    listed = catalog.files.select("bucket", F.col("object_key").alias("master_key"), F.col("object_id"),
                                  F.col("header").alias("listed_header"), F.col("key_position").alias("listed_position"))
    if ignore_masters:
        listed = listed.where(F.lit(False))
    position = F.array_position("listed_header", F.col("primary_key")).cast("int")
    zero = masters.join(listed, MASTER, "left").select(
        *MASTER, "object_id", F.lit(None).cast("bigint").alias("delivery_seq"), F.lit(0).alias("file_seq"),
        "delimiter", "qualifier", "primary_key",
        F.when((position > 0) & ~position.eqNullSafe(F.col("listed_position")), position).alias("other_key"),
    )
    files = materialize(zero.unionByName(ups.join(masters, MASTER), allowMissingColumns=True))
    parsed = catalog.parsed()
    if infer_key_types:
        parsed = integer_keys(parsed)
    stack = files.where(F.col("object_id").isNotNull()).join(parsed, "object_id").select(
        *MASTER, "file_seq", "object_id", "record_no",
        F.when(F.col("other_key").isNotNull(), F.get("values", F.col("other_key") - 1)).otherwise(F.col("key_value")).alias("key_value"),
        "values", "delimiter", "qualifier",
        pack_order(F.col("file_seq"), F.col("record_no")).alias("ord"),
    )
    return MergeRun(catalog=catalog, files=files, stack=stack)


# -- single uploads against listed masters ------------------------------------------------------


def single_statistics(catalog: Catalog, uploads: DataFrame) -> DataFrame:
    """Merge statistics of each upload alone against its listed master, as a dry run.

    ``uploads``: upload_id, bucket, object_key, master_key, master_id (null if absent),
    primary_key — uploads whose merge succeeds. One row per upload.
    """
    parsed = catalog.parsed()
    md = catalog.registry.master_dialect(F.col("master_key"))
    ups = uploads.select(
        "upload_id", "bucket", "object_key", "master_key", "master_id", "primary_key",
        md["delimiter"].alias("delimiter"), md["qualifier"].alias("qualifier"),
    )
    dial = ups.select("upload_id", "master_id", "delimiter", "qualifier")

    def key_summary(ids: DataFrame, id_col: str) -> DataFrame:
        recs = parsed.join(ids.withColumnRenamed(id_col, "object_id"), "object_id")
        vb = encoded_bytes(F.col("values"), F.col("delimiter"), F.col("qualifier"))
        return recs.withColumn("_vb", vb).groupBy("object_id", "key_value").agg(
            F.count(F.lit(1)).alias("n"), F.max_by("_vb", "record_no").alias("vb")
        )

    u_keys = key_summary(dial.select("upload_id", "delimiter", "qualifier").distinct(), "upload_id")
    m_ids = dial.where(F.col("master_id").isNotNull()).select("master_id", "delimiter", "qualifier").distinct()
    m_keys = key_summary(m_ids, "master_id")

    u = u_keys.withColumnRenamed("object_id", "upload_id").join(dial.select("upload_id", "master_id").distinct(),
                                                                 "upload_id")
    m = m_keys.select(F.col("object_id").alias("m_id"), F.col("key_value").alias("m_key"),
                      F.col("n").alias("m_n"), F.col("vb").alias("m_vb"))
    joined = u.join(m, (u["master_id"] == m["m_id"]) & u["key_value"].eqNullSafe(m["m_key"]), "left")
    per_upload = joined.groupBy("upload_id").agg(
        F.sum("n").alias("stg_row_count"),
        F.count(F.lit(1)).alias("stg_distinct_row_count"),
        F.sum(F.coalesce("m_n", F.lit(0))).alias("update_count"),
        F.count_if(F.col("m_n").isNull()).alias("new_record_count"),
        F.sum(F.coalesce("m_vb", F.lit(0))).alias("v_removed"),
        F.sum("vb").alias("v_added"),
    )
    per_master = m_keys.groupBy("object_id").agg(
        F.sum("n").alias("rows0"), F.count(F.lit(1)).alias("keys0"), F.sum("vb").alias("v0")
    ).withColumnRenamed("object_id", "master_id")
    files = catalog.files.select("object_id", "header", "size_bytes", "column_count")
    uf = files.select(F.col("object_id").alias("upload_id"), F.col("header").alias("u_header"),
                      F.col("size_bytes").alias("u_size"), F.col("column_count").alias("u_cols"))
    mf = files.select(F.col("object_id").alias("master_id"), F.col("header").alias("m_header"),
                      F.col("size_bytes").alias("m_size"))
    t = (
        ups.join(per_upload, "upload_id", "left")
        .join(per_master, "master_id", "left")
        .join(uf, "upload_id", "left")
        .join(mf, "master_id", "left")
        .fillna(0, ["stg_row_count", "stg_distinct_row_count", "update_count", "new_record_count", "v_removed",
                    "v_added", "rows0", "keys0", "v0"])
    )
    m_header = F.when(F.col("master_id").isNull(), F.array(F.col("primary_key"))).otherwise(F.col("m_header"))
    new_cols = F.array_union(m_header, F.col("u_header"))
    dl = F.octet_length("delimiter")
    c_new = F.size(new_cols)
    hb = encoded_bytes(new_cols, F.col("delimiter"), F.col("qualifier"))
    n_new = F.col("keys0") + F.col("new_record_count")
    v_new = F.col("v0") - F.col("v_removed") + F.col("v_added")
    size_new = line_bytes(hb, c_new, F.col("delimiter")) + v_new + n_new * ((c_new - 1) * dl + 1)
    return t.select(
        F.col("upload_id").alias("object_id"),
        "bucket",
        "object_key",
        "master_key",
        F.col("stg_row_count").cast("bigint").alias("stg_row_count"),
        F.col("u_cols").cast("bigint").alias("stg_column_count"),
        F.col("u_size").cast("bigint").alias("stg_file_size"),
        (F.col("stg_row_count") - F.col("stg_distinct_row_count")).cast("bigint").alias("stg_duplicates"),
        F.col("stg_distinct_row_count").cast("bigint").alias("stg_distinct_row_count"),
        F.col("rows0").cast("bigint").alias("mstr_prev_row_count"),
        F.size(m_header).cast("bigint").alias("mstr_prev_column_count"),
        F.coalesce(F.col("m_size"), F.lit(0)).cast("bigint").alias("mstr_prev_file_size"),
        n_new.cast("bigint").alias("mstr_new_row_count"),
        c_new.cast("bigint").alias("mstr_new_column_count"),
        size_new.cast("bigint").alias("mstr_new_file_size"),
        F.col("update_count").cast("bigint").alias("update_count"),
        F.col("new_record_count").cast("bigint").alias("new_record_count"),
    )


def upsert_frames(master: DataFrame, staging: DataFrame, key: str, master_order: str | None = None,
                  staging_order: str | None = None) -> DataFrame:
    """Upsert two DataFrames on ``key``: staging rows replace master rows with the same key
    (whole rows: columns staging lacks become null), new keys are added, the rest stay; within
    each side the row with the greatest order column wins, and null keys are one value.

    Columns are aligned by name (the master's first, then staging's new ones); a column of one
    side only is null on the other. Without an order column a side must have unique keys.
    """
    src, order = "_upsert_side", "_upsert_order"
    m = master.withColumn(src, F.lit(0)).withColumn(order, F.col(master_order) if master_order else F.lit(0))
    s = staging.withColumn(src, F.lit(1)).withColumn(order, F.col(staging_order) if staging_order else F.lit(0))
    stacked = m.unionByName(s, allowMissingColumns=True)
    w = Window.partitionBy(key).orderBy(F.col(src).desc(), F.col(order).desc())
    out = stacked.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", src, order)
    drop = [c for c in (master_order, staging_order) if c and c in out.columns]
    return out.drop(*drop)
