"""Numbering the rows of groups that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def numbered(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Add ``at``, each row's place from 0 within its ``by``. Rows are sorted over all tasks, so no task needs to hold
    a whole group; only one count per task and group is summed up in order."""
    sort = [F.col(c).asc_nulls_first() for c in [*by, *order]]
    cut = rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
    cut = materialize(cut.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line")), "sorted")
    parts = cut.groupBy("part", *by).agg(F.min("line").alias("from"), F.count("*").alias("lines"))
    before = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(parts.select(F.col("part").alias("_part"), *[F.col(c).alias(f"_{c}") for c in by],
                                      (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("from")).alias("shift")), "starts")
    match = F.col("part") == F.col("_part")
    for c in by:
        match &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return cut.join(starts, match).select(*rows.columns, (F.col("line") + F.col("shift")).alias("at"))
