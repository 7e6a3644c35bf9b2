"""Erasing the records of people who asked for it from everything that is stored."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.delimited import DEFAULT_DIALECT, split_record
from ..operators.catalog import build_catalog, routed_objects
from ..operators.routing import Registry
from ..session import fresh_dir, materialize
from ..sources.files import publish_masters
from ..sources.store import Store
from .context import Context

# The master whose contacts withdrew their consent if no requests are given.
CONTACTS = "mstr/contactList.csv"


def erase_contacts(spark: SparkSession, path: str, requests: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Erase every stored record that holds a requested e-mail address as a field; return the erased records and the addresses.

    ``requests`` holds ``bucket`` and ``address``; without it, the contacts of each bucket's contact list with ``OptIn`` false are
    erased. Uploads and masters alike are searched, also those that do not parse or have no feed, so that no later merge brings a
    record back. Every object that loses records is written anew as text under ``out`` (a fresh work folder if none is given),
    by bucket and key; all other objects stay as they are.
    """
    ctx = Context.open(spark, path)
    requests = opted_out(ctx.store, ctx.registry) if requests is None else requests
    erased = materialize(records_of(ctx.store, ctx.registry, requests), "erased-records")
    left = records_without(ctx.store, erased).join(erased.select("object_id", "bucket", F.col("object_key").alias("master_key")).distinct(), "object_id")
    left = left.select("bucket", "master_key", F.col("record_no").cast("bigint").alias("record_no"), "record_text")
    if not erased.isEmpty():
        publish_masters(materialize(left, "records-left"), out or fresh_dir(spark, "rewritten"), time.time_ns())
    return erased


def opted_out(store: Store, registry: Registry) -> DataFrame:
    """``bucket, address`` of the listed contacts whose ``OptIn`` is false. Only the contact lists are parsed."""
    lists = Store(feeds=store.feeds, objects=store.objects.where(F.col("object_key") == CONTACTS), records=store.records, notices=store.notices)
    catalog = build_catalog(lists, registry)
    value = lambda name: F.get("values", F.array_position("header", F.lit(name)).cast("int") - 1)
    rows = catalog.parsed().join(catalog.files.select("object_id", "bucket", "header"), "object_id")
    return rows.where(F.lower(value("OptIn")) == "false").select("bucket", value("Email").alias("address"))


def records_of(store: Store, registry: Registry, requests: DataFrame) -> DataFrame:
    """The data records with a field that is an address of ``requests`` (bucket, address) for their bucket.

    Addresses compare without white space around them and in lower case; text without ``@`` is no address. Only records
    with an ``@`` are split into fields, and only such fields move to the requests.
    """
    asked = requests.select("bucket", compared(F.col("address")).alias("address")).where(F.contains("address", F.lit("@"))).distinct()
    dialect = [F.coalesce(f"read_{name}", F.lit(default)).alias(name) for name, default in zip(("delimiter", "qualifier"), DEFAULT_DIALECT, strict=True)]
    listed = routed_objects(store, registry).select("object_id", "bucket", "object_key", *dialect)
    texts = store.records.where((F.col("record_no") > 0) & F.contains("record_text", F.lit("@"))).join(listed, "object_id")
    fields = F.filter(split_record(F.col("record_text"), F.col("delimiter"), F.col("qualifier"), registry.dialects), lambda f: F.contains(f, F.lit("@")))
    place = ["object_id", "bucket", "object_key", "record_no"]
    held = texts.select(*place, F.explode(fields).alias("address")).withColumn("address", compared(F.col("address")))
    return held.join(asked, ["bucket", "address"]).groupBy(*place).agg(F.array_sort(F.collect_set("address")).alias("addresses"))


def records_without(store: Store, erased: DataFrame) -> DataFrame:
    """The records that stay in the objects that lose some: ``object_id, record_no, record_text``."""
    touched = store.records.join(erased.select("object_id").distinct(), "object_id", "left_semi")
    return touched.join(erased.select("object_id", "record_no"), ["object_id", "record_no"], "left_anti")


def compared(address: Column) -> Column:
    return F.lower(F.regexp_replace(address, r"(?U)\A\s+|\s+\z", ""))
