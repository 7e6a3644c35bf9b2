"""The object store as four tables: the feed registry, the listing, the objects' text and the queue.

``object_records`` holds each object's text as one row per delimited record (record 0 is the
header), so that files of any size are read in parallel and the record order is explicit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("feeds", "objects", "object_records", "notices")


@dataclass(frozen=True)
class Store:
    feeds: DataFrame
    objects: DataFrame
    records: DataFrame
    notices: DataFrame


def load_store(spark: SparkSession, path: str) -> Store:
    """Open the store's parquet tables ``<path>/<table>.parquet``."""
    path = path.rstrip("/")

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{name}.parquet")

    return Store(
        feeds=read("feeds"),
        objects=read("objects"),
        records=read("object_records"),
        notices=read("notices"),
    )
