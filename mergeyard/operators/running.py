"""Running sums and previous-row values in order, without one task per group.

A window ``partitionBy(group).orderBy(order)`` puts a whole group in one task. Here rows are cut
into buckets along the order (``bucket`` must not decrease with the order); sums and lags are taken
within each (group, bucket), and a small table with one row per (group, bucket) carries the
totals and last values across buckets. A group as large as a third of all rows is spread over its
buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(df: DataFrame, group: Sequence[str], order: Sequence[str], bucket: Column,
            sums: Sequence[str] = (), lags: Sequence[str] = (), count: str | None = None) -> DataFrame:
    """Add ``<c>_run`` (inclusive running sum) for each of ``sums``, ``<c>_prev`` (the value on the
    previous row of the group, null on its first row) for each of ``lags``, and, with ``count``,
    the 1-based row number under that name."""
    group, order = list(group), list(order)
    rows = df.withColumn("_rb", bucket)
    w_in = Window.partitionBy(*group, "_rb").orderBy(*order)
    cum = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if count:
        rows = rows.withColumn("_one", F.lit(1).cast("bigint"))
    sum_cols = list(sums) + (["_one"] if count else [])
    for c in sum_cols:
        rows = rows.withColumn(f"_{c}_in", F.sum(c).over(cum))
    for c in lags:
        rows = rows.withColumn(f"_{c}_lag_in", F.lag(c).over(w_in))
    rows = rows.withColumn("_first_in", F.row_number().over(w_in) == 1)

    last = F.struct(*[F.col(o) for o in order], *[F.col(c).alias(f"_l_{c}") for c in lags])
    per = rows.groupBy(*group, "_rb").agg(
        *[F.sum(c).alias(f"_{c}_tot") for c in sum_cols], F.max(last).alias("_last"))
    w_b = Window.partitionBy(*group).orderBy("_rb")
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    for c in sum_cols:
        per = per.withColumn(f"_{c}_off", F.coalesce(F.sum(f"_{c}_tot").over(before), F.lit(0)))
    for c in lags:
        per = per.withColumn(f"_{c}_carry", F.lag(F.col("_last")[f"_l_{c}"]).over(w_b))
    per = per.select(*group, "_rb", *[f"_{c}_off" for c in sum_cols], *[f"_{c}_carry" for c in lags])

    out = rows.join(per, [*group, "_rb"])
    for c in sums:
        out = out.withColumn(f"{c}_run", F.col(f"_{c}_in") + F.col(f"_{c}_off"))
    if count:
        out = out.withColumn(count, (F.col("__one_in") + F.col("__one_off")).cast("int"))
    for c in lags:
        out = out.withColumn(f"{c}_prev", F.when(F.col("_first_in"), F.col(f"_{c}_carry"))
                             .otherwise(F.col(f"_{c}_lag_in")))
    drop = ["_rb", "_first_in", "_one"] + [f"_{c}_in" for c in sum_cols] + [f"_{c}_off" for c in sum_cols]
    drop += [f"_{c}_lag_in" for c in lags] + [f"_{c}_carry" for c in lags]
    return out.drop(*[c for c in drop if c in out.columns])
