"""Near-duplicate vectors: all pairs of one label whose cosine reaches a threshold.

Vectors are turned to their principal axes, so that the first few dimensions hold most of each. They are
compared tile by tile. A tile adds up products over the leading dimensions; what the others can still add is at most the product
of the two remaining norms. It drops vectors that can reach the threshold with none of the other side,
and stops when no vector is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .multi_index import matrix, units, usable

TILE = 2_000
DIMENSIONS_AT_ONCE = 8
# Cosines this near the threshold are worked out again on the original vectors.
NEARLY = 1e-9


def principal_axes(rows: DataFrame, length: int) -> np.ndarray:
    """Axes (columns) of the unit vectors in ``rows.v``, the most spread first. Adds up one matrix per task."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((length, length))
        for batch in batches:
            if len(batch):
                unit = units(matrix(batch["v"]))
                total += unit.T @ unit
        yield pd.DataFrame({"row": range(length), "sums": list(total)})

    parts = rows.select("v").mapInPandas(sums, "row int, sums array<double>").select("row", F.posexplode("sums").alias("at", "value"))
    total = parts.groupBy("row", "at").agg(F.sum("value").alias("value")).toPandas()
    spread = np.zeros((length, length))
    spread[total["row"], total["at"]] = total["value"]
    return np.linalg.eigh(spread)[1][:, ::-1]


def linked(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` of all pairs with a cosine of at least ``threshold``. With ``same``, both sides are
    one block, and each pair comes once."""
    a, b = units(left) @ axes, units(right) @ axes
    i, j = np.arange(len(a)), np.arange(len(b))
    products = np.zeros((len(a), len(b)))
    for start in range(0, a.shape[1], DIMENSIONS_AT_ONCE):
        upto = start + DIMENSIONS_AT_ONCE
        products += a[:, start:upto] @ b[:, start:upto].T
        rest = np.linalg.norm(a[:, upto:], axis=1)[:, None] * np.linalg.norm(b[:, upto:], axis=1)
        alive = products + rest >= threshold - NEARLY
        if same:
            alive &= i[:, None] < j
        rows, columns = alive.any(axis=1), alive.any(axis=0)
        if not rows.any():
            return i[:0], j[:0]
        i, j, a, b, products, alive = i[rows], j[columns], a[rows], b[columns], products[rows][:, columns], alive[rows][:, columns]
    at, by = np.nonzero(alive)
    close = np.flatnonzero(products[at, by] < threshold + NEARLY)
    if len(close):
        x, y = left[i[at[close]]], right[j[by[close]]]
        exact = (x * y).sum(axis=1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
        keep = np.ones(len(at), bool)
        keep[close] = exact >= threshold
        at, by = at[keep], by[keep]
    return i[at], j[by]


def _lowest(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions the lowest one that it reaches over the pairs."""
    low = np.arange(count)
    while True:
        least = np.minimum(low[i], low[j])
        new = low.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def near_duplicate_vectors(df: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label") -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    key reachable by links, its own included) and ``kept`` (whether that is its own).

    Rows link if their labels are equal and their vectors' cosine is at least ``threshold``. Null labels,
    vectors that are null, zero or hold null or non-finite components, and vectors of other than the most
    common length link with nothing. Repeated rows are linked like copies. A null key with no other key in reach has a null ``component_id``.
    """
    rows = df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("v"), F.col(label).alias("label"))
    fit = F.coalesce(F.col("label").isNotNull() & usable("v"), F.lit(False))
    lengths = rows.where(fit).groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else 0
    rows = materialize(rows.withColumn("node", F.when(fit & (F.size("v") == length), F.xxhash64("label", "v"))), "vectors")
    if not length:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    # Equal vectors are compared once and count as often as they occur.
    classes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("v").alias("v"))
    axes = principal_axes(classes, length)
    # Linked unit vectors differ by at most this much along any axis: only neighbouring slabs can hold links.
    width = max(float(np.sqrt(max(0.0, 2 - 2 * threshold))), 0.05) + 1e-6
    along = F.aggregate(F.zip_with("v", F.array(*[F.lit(float(x)) for x in axes[:, 0]]), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, b: a + b.cast("double") * b))
    placed = materialize(classes.withColumn("slab", F.coalesce(F.floor(along / norm / width), F.lit(0)).cast("int")), "slabs")
    blocks = placed.groupBy("label", "slab").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    mine = F.struct("slab", F.pmod("node", "blocks").cast("int").alias("block"))
    partners = (placed.join(blocks, ["label", "slab"]).withColumn("mine", mine)
                .withColumn("near", F.explode(F.array(F.col("slab") - 1, F.col("slab"), F.col("slab") + 1)))
                .join(blocks.withColumnsRenamed({"slab": "near", "blocks": "others"}), ["label", "near"])
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
                .withColumn("other", F.struct(F.col("near").alias("slab"), F.col("other").alias("block"))))
    tiles = partners.select("label", F.least("mine", "other").alias("one"), F.greatest("mine", "other").alias("two"),
                            (F.col("mine") <= F.col("other")).alias("left"), "node", "copies", "v")

    def compared(tile: pd.DataFrame) -> pd.DataFrame:
        same = bool(tile["left"].all()) and tile["one"].iloc[0] == tile["two"].iloc[0]
        side = tile["left"].to_numpy()
        order = np.r_[np.flatnonzero(side), np.flatnonzero(~side)]
        nodes, copies, vectors = tile["node"].to_numpy()[order], tile["copies"].to_numpy()[order], matrix(tile["v"])[order]
        cut = 0 if same else int(side.sum())
        i, j = linked(vectors if same else vectors[:cut], vectors[cut:], axes, threshold, same)
        j = j + cut
        links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
        some = np.flatnonzero(links)
        return pd.DataFrame({"a": nodes[some], "b": nodes[_lowest(len(nodes), i, j)[some]], "links": links[some].astype(np.int64)})

    found = materialize(tiles.groupBy("label", "one", "two").applyInPandas(compared, "a bigint, b bigint, links bigint"), "close-vectors")
    groups = connected_components(found)
    named = placed.select("node", "first_id", "copies").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = (named.join(smallest, "component").join(links, "node", "left")
             .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    out = rows.select("id", "node").join(known, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"))
