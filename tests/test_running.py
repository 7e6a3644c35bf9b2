"""Two-level running sums, previous values and row numbers equal plain ordered windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from mergeyard.operators.running import running


def test_running_equals_windows(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), i, rng.randint(0, 60), rng.choice([None, *range(-5, 6)])) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, o int, t int, x int")
    got = running(df, ["g"], ["t", "o"], F.floor(F.col("t") / 7), sums=["x"], lags=["x", "o"], count="n")
    w = Window.partitionBy("g").orderBy("t", "o")
    expected = (df.withColumn("x_run", F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("x_prev", F.lag("x").over(w)).withColumn("o_prev", F.lag("o").over(w))
                .withColumn("n", F.row_number().over(w)))
    cols = ["g", "o", "x_run", "x_prev", "o_prev", "n"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(
        map(tuple, expected.select(cols).collect()), key=repr)
