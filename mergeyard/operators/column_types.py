"""Types of delimited columns: found per file from its values, then widened across files.

A column is ``BIGINT``, ``DOUBLE`` or ``BOOLEAN`` if every non-null value reads as one, tried in this order, else ``STRING``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .catalog import Catalog

BOOLEAN_TEXTS = ["True", "False", "TRUE", "FALSE", "true", "false"]
INTEGER_RX = r"\A[+-]?[0-9]+\z"
DECIMAL_RX = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def file_column_types(catalog: Catalog, objects: DataFrame | None = None) -> DataFrame:
    """The type of every column of every parseable object, or of those in ``objects`` (object_id).

    Gives ``object_id, pos, column_name, n, inferred_type``: ``pos`` counts from 0, ``n`` the non-null values. A column without
    values is ``STRING``.
    """
    files, records = catalog.files.where("parseable"), catalog.parsed()
    if objects is not None:
        files, records = files.join(objects, "object_id", "left_semi"), records.join(objects, "object_id", "left_semi")
    cells = records.select("object_id", F.posexplode("values").alias("pos", "v")).where(F.col("v").isNotNull())
    tallies = cells.groupBy("object_id", "pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("v").rlike(INTEGER_RX) & F.col("v").try_cast("bigint").isNotNull()).alias("n_int"),
        F.count_if(F.col("v").rlike(DECIMAL_RX)).alias("n_dec"),
        F.count_if(F.col("v").isin(BOOLEAN_TEXTS)).alias("n_bool"),
    )
    columns = files.select("object_id", F.posexplode("header").alias("pos", "column_name"))
    found = columns.join(tallies, ["object_id", "pos"], "left").fillna(0, ["n", "n_int", "n_dec", "n_bool"])
    kind = (F.when(F.col("n") == 0, "STRING").when(F.col("n_int") == F.col("n"), "BIGINT").when(F.col("n_dec") == F.col("n"), "DOUBLE")
            .when(F.col("n_bool") == F.col("n"), "BOOLEAN").otherwise("STRING"))
    return found.select("object_id", "pos", "column_name", "n", kind.alias("inferred_type"))


def widened_types(types: DataFrame, by: Sequence[str]) -> DataFrame:
    """One type per group ``by`` and column of ``types``: equal ones stay, whole and decimal numbers make ``DOUBLE``, any
    other mix ``STRING``. Files without a value in the column do not count; a column without any is left out."""
    seen = F.array_sort(F.collect_set("inferred_type"))
    return types.where("n > 0").groupBy(*by, "column_name").agg(seen.alias("seen")).select(*by, "column_name", _widest(F.col("seen")).alias("type"))


def _widest(seen: Column) -> Column:
    return F.when(F.size(seen) == 1, seen[0]).when(seen == F.array(F.lit("BIGINT"), F.lit("DOUBLE")), "DOUBLE").otherwise("STRING")
