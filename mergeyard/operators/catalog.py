"""The object catalog: every listed object with its feed, dialect, header and parse status, and the
parsed data records of the objects that parse.

An object is read when its key has a feed (an upload, in the feed's dialect) or lies under
``mstr/`` (a master, in the dialect of the registered feed with that master_key, else comma and
double quote). It is unparseable when it has zero bytes, a record with more fields than its
header, or a repeated or empty header name; short records are padded with nulls.

Plan shape: the header rows (``record_no = 0``) and one hash aggregate of field counts per object
build the catalog, one row per object; records then join it on ``object_id``. The catalog is
small next to the records, so adaptive execution broadcasts it when it fits and falls back to a
skew-split sort-merge join when it does not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.delimited import encoded_bytes, field_count, null_token_to_null, null_tokens_to_null, pad, split_record, written_as_read
from ..session import materialize
from ..sources.store import Store
from .routing import MASTER_PREFIX, UPLOAD_PREFIX, Registry, route_frame


@dataclass
class Catalog:
    registry: Registry
    objects: DataFrame  # one row per listed object, with routing and read dialect
    headers: DataFrame  # one row per read object with at least one record
    files: DataFrame  # one row per read object: header, counts, parse status, key position
    records: DataFrame  # raw fields of every record of every read object
    texts: DataFrame  # their text, with the delimiter d and the qualifier q that it is read in

    def parsed(self) -> DataFrame:
        """Data records of parseable objects: object_id, record_no, values (padded, null tokens
        mapped), key_value (null where the object lacks its key column)."""
        ok = self.files.where("parseable").select("object_id", "column_count", "key_position")
        data = self.records.where(F.col("record_no") > 0).join(ok, "object_id")
        values = null_tokens_to_null(pad(F.col("raw"), F.col("column_count")))
        return data.select("object_id", "record_no", values.alias("values"), "key_position").select(
            "object_id",
            "record_no",
            "values",
            F.when(F.col("key_position").isNotNull(), F.get(F.col("values"), F.col("key_position") - 1)).alias(
                "key_value"
            ),
        )

    def keyed_texts(self, uses: DataFrame) -> DataFrame:
        """Data records as text, with what a merge needs to know of their values.

        ``uses`` names the parseable objects to read: object_id, key_position (from 1), the delimiter and qualifier they
        are written in, and any columns to keep. Adds record_no, record_text, key_value, value_bytes (the size of the
        encoded values) and plain_fields: the number of fields, if the text can be written as it is, else null.
        """
        data = self.texts.where(F.col("record_no") > 0).join(uses, "object_id")
        data = data.withColumn("raw", split_record(F.col("record_text"), F.col("d"), F.col("q"), self.registry.dialects))
        plain = (F.col("d") == F.col("delimiter")) & (F.col("q") == F.col("qualifier")) & written_as_read(F.col("record_text"), F.col("raw"), F.col("q"))
        data = data.withColumn("plain_fields", F.when(plain, F.size("raw")))
        # A column of its own, so that it is worked out once for a record, and only if that is not plain.
        data = data.withColumn("other_values", F.when(F.col("plain_fields").isNull(), null_tokens_to_null(F.col("raw"))))
        value_bytes = F.when(
            F.col("plain_fields").isNotNull(), F.octet_length(F.replace(F.col("record_text"), F.col("d"), F.lit(""))).cast("bigint")
        ).otherwise(encoded_bytes(F.col("other_values"), F.col("delimiter"), F.col("qualifier")))
        kept = [c for c in uses.columns if c not in ("object_id", "key_position", "delimiter", "qualifier")]
        return data.select(
            "object_id", *kept, "record_no", "record_text", null_token_to_null(F.get("raw", F.col("key_position") - 1)).alias("key_value"),
            value_bytes.alias("value_bytes"), "plain_fields")

    def read_values(self, rows: DataFrame) -> DataFrame:
        """Fill in ``values`` of those ``rows`` (object_id, values, record_text) that hold their text instead."""
        files = self.files.select("object_id", "column_count", F.col("read_delimiter").alias("_d"), F.col("read_qualifier").alias("_q"))
        raw = rows.join(files, "object_id").withColumn("_raw", split_record(F.col("record_text"), F.col("_d"), F.col("_q"), self.registry.dialects))
        values = null_tokens_to_null(pad(F.col("_raw"), F.col("column_count")))
        return raw.withColumn("values", F.coalesce("values", values)).select(*rows.columns)


def routed_objects(store: Store, registry: Registry) -> DataFrame:
    """Listed objects with routing, role and the dialect they are read in."""
    o = route_frame(store.objects, registry)
    md = registry.master_dialect(F.col("object_key"))
    is_master = F.col("object_key").startswith(MASTER_PREFIX)
    has_feed = F.col("feed_name").isNotNull()
    return o.select(
        "*",
        is_master.alias("is_master"),
        (has_feed & F.col("object_key").startswith(UPLOAD_PREFIX)).alias("is_upload"),
        (is_master | has_feed).alias("is_read"),
        F.when(is_master, md["delimiter"]).otherwise(F.col("delimiter")).alias("read_delimiter"),
        F.when(is_master, md["qualifier"]).otherwise(F.col("qualifier")).alias("read_qualifier"),
        F.when(is_master, md["primary_key"]).otherwise(F.col("primary_key")).alias("read_key"),
    )


def build_catalog(store: Store, registry: Registry | None = None) -> Catalog:
    registry = registry or Registry.from_table(store.feeds)
    objs = routed_objects(store, registry)
    # Stored, so that Spark knows its size and does not move all records to join it.
    dialect = materialize(objs.where("is_read").select(
        "object_id", F.col("read_delimiter").alias("d"), F.col("read_qualifier").alias("q")
    ), "dialects")
    recs = store.records.select("object_id", "record_no", "record_text").join(dialect, "object_id")
    raw = split_record(F.col("record_text"), F.col("d"), F.col("q"), registry.dialects)
    records = recs.select("object_id", "record_no", raw.alias("raw"))

    headers = records.where(F.col("record_no") == 0).select("object_id", F.col("raw").alias("header"))
    counts = recs.where(F.col("record_no") > 0).groupBy("object_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max(field_count(F.col("record_text"), F.col("d"), F.col("q"), registry.dialects)).alias("max_fields"),
    )
    files = (
        objs.where("is_read")
        .join(headers, "object_id", "left")
        .join(counts, "object_id", "left")
        .select(
            "*",
            F.size("header").alias("column_count"),
            F.coalesce("row_count", F.lit(0)).alias("data_rows"),
            (F.size("header") != F.size(F.array_distinct("header"))).alias("repeated_name"),
            F.exists("header", lambda h: h == F.lit("")).alias("blank_name"),
            F.when(F.array_position("header", F.col("read_key")) > 0, F.array_position("header", F.col("read_key")))
            .cast("int")
            .alias("key_position"),
        )
        .withColumn(
            "parseable",
            F.col("header").isNotNull()
            & ~F.col("repeated_name")
            & ~F.col("blank_name")
            & (F.coalesce(F.col("max_fields"), F.lit(0)) <= F.col("column_count")),
        )
        .withColumn("parseable", F.coalesce("parseable", F.lit(False)))
        .drop("row_count")
        .withColumnRenamed("data_rows", "row_count")
    )
    files = materialize(files, "catalog")
    return Catalog(registry=registry, objects=objs, headers=headers, files=files, records=records, texts=recs)
