"""Merged masters as tables with typed columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.column_types import file_column_types, widened_types
from ..operators.merge import MASTER
from ..session import fresh_dir, materialize
from .context import Context

# The map that holds the columns of each type.
MAPS = {"BIGINT": "longs", "DOUBLE": "doubles", "BOOLEAN": "booleans", "STRING": "texts"}


def publish_typed_masters(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Publish the masters of ``merge_with_inferred_types`` as typed tables; return their rows with one map per type.

    A column's type is widened over all files merged into its master: whole and decimal numbers make ``DOUBLE``, every other mix
    is kept as text, as are columns without a value. Each master is written as Parquet under ``<out>/bucket=.../master_key=...``
    (a fresh work folder if no ``out`` is given), its columns in master order.
    """
    ctx = Context.open(spark, path)
    run = ctx.announced_run(infer_key_types=True)
    files = reduce(DataFrame.unionByName, [phase.files.select(*MASTER, "object_id") for phase in run.phases()])
    files = materialize(files.where("object_id IS NOT NULL").distinct(), "merged-files")
    types = widened_types(file_column_types(ctx.catalog, files).join(files, "object_id"), MASTER)
    types = types.groupBy(*MASTER).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "type"))).alias("types"))
    typed = F.transform("columns", lambda c: F.struct(c.alias("name"), F.coalesce(F.col("types")[c], F.lit("STRING")).alias("type")))
    layouts = run.master_columns().join(types, MASTER, "left").select(*MASTER, typed.alias("columns"))
    layouts = materialize(layouts.withColumn("layout", F.sha2(F.to_json("columns"), 256)), "layouts")

    rows = run.final_masters().join(layouts, MASTER).select(*MASTER, "key_value", *[_of_type(kind).alias(name) for kind, name in MAPS.items()], "layout")
    stored = fresh_dir(spark, "typed-rows")
    rows.write.partitionBy("layout").parquet(stored)
    rows = spark.read.schema(rows.schema).parquet(stored)
    _write_tables(rows, layouts, out or fresh_dir(spark, "typed-masters"))
    return rows.drop("layout")


def _of_type(kind: str) -> Column:
    """The row's values in the columns of one type, by name."""
    names = F.transform(F.filter("columns", lambda c: c["type"] == kind), lambda c: c["name"])
    return F.map_from_arrays(names, F.transform(names, lambda name: F.col("fields")[name].cast(kind)))


def _write_tables(rows: DataFrame, layouts: DataFrame, out: str) -> None:
    """Write every master with columns of its own types: one job for all masters that have the same columns.

    Tables don't tell letter case in names apart. A column whose name is taken by then, or by the folders' ``bucket`` and
    ``master_key``, gets its place in the master added.
    """
    for layout in layouts.select("layout", "columns").distinct().toLocalIterator():
        taken, columns = {name.lower() for name in MASTER}, []
        for place, column in enumerate(layout["columns"], start=1):
            name = column["name"]
            while name.lower() in taken:
                name = f"{name}_{place}"
            taken.add(name.lower())
            columns.append(F.col(MAPS[column["type"]])[column["name"]].alias(name))
        # This keeps a master's rows in few files, and splits a large one over many tasks, without sampling rows for the driver.
        alike = rows.where(F.col("layout") == layout["layout"]).hint("rebalance", *MASTER)
        alike.select(*MASTER, *columns).write.mode("append").partitionBy(*MASTER).parquet(out)
