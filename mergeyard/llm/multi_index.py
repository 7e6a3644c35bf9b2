"""Approximate nearest neighbours with an inverted multi-index.

The two halves of a vector are quantised separately, so a few centroids per half cut the space into
many cells. Every vector is filed under its cell. A search goes through the cells in order of the
summed distances of their two centroids, until they hold enough vectors, and ranks those exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

CENTROIDS = 32
SAMPLE = 20_000
LLOYD_STEPS = 12
# Vectors of a cell, and searches that visit it, meet in blocks of at most about these sizes.
ENTRY_BLOCK = 2_000
SEARCH_BLOCK = 1_000


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.isNotNull() & (F.size(v) > 0) & ~bad & F.exists(v, lambda x: x != 0)


def matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64).reshape(len(column), -1)


def units(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first keeps extreme values finite."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Halves:
    """Centroids of the first and of the second half of unit vectors."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        squares = lambda x, c: (x * x).sum(1)[:, None] - 2 * x @ c.T + (c * c).sum(1)
        return squares(rows[:, :cut], self.first), squares(rows[:, cut:], self.second)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        a, b = self.distances(rows)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def visits(self, row_first: np.ndarray, row_second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
        """Cells by summed distance, from the nearest, until they hold ``wanted`` vectors."""
        a, b = np.argsort(row_first), np.argsort(row_second)
        cells, held, heap = [], 0, [(row_first[a[0]] + row_second[b[0]], 0, 0)]
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(a[i]) * len(self.second) + int(b[j])
            if sizes[cell]:
                cells.append(cell)
                held += int(sizes[cell])
            # Each pair enters the heap once: down from any row, to the right from the first row only.
            if i + 1 < len(a):
                heapq.heappush(heap, (row_first[a[i + 1]] + row_second[b[j]], i + 1, j))
            if i == 0 and j + 1 < len(b):
                heapq.heappush(heap, (row_first[a[0]] + row_second[b[j + 1]], 0, j + 1))
        return cells


def _centroids(rows: np.ndarray, count: int) -> np.ndarray:
    """Lloyd's algorithm from rows spread over the sample; an empty cluster keeps its centroid."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)]
    for _ in range(LLOYD_STEPS):
        nearest = ((centres * centres).sum(1) - 2 * rows @ centres.T).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, rows[:, k], len(centres)) for k in range(rows.shape[1])], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest(df: DataFrame, searches: DataFrame, count: int = 5, share: float = 0.5, centroids: int = CENTROIDS,
            sample: int = SAMPLE, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` vectors of ``df`` with the largest cosine to each row of ``searches``, itself (the same
    ``key``) left out: ``query_id, rank, vec_id, score``. Ties go to the smaller key.

    Centroids are fitted on at most ``sample`` rows, picked by hash; every row is filed. A search looks
    at the nearest cells that together hold ``share`` of all vectors. ``share`` sets recall: vectors without clusters
    need a large one, clustered vectors a small one.

    Vectors of other than the most common length, null or zero vectors, and vectors with null or
    non-finite components take no part, nor do rows with a null key. Rows that repeat a key and vector count once.
    """
    rows = df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    asked = searches.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    rows, asked = (x.where(F.col("id").isNotNull() & usable("v")).dropDuplicates(["id", "v"]) for x in (rows, asked))
    empty = df.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return empty
    rows, asked = (x.where(F.size("v") == length["n"]) for x in (rows, asked))
    picked = rows.orderBy(F.xxhash64("id")).limit(sample).toPandas()
    known, cut = units(matrix(picked["v"])), max(1, length["n"] // 2)
    halves = Halves(_centroids(known[:, :cut], centroids), _centroids(known[:, cut:], centroids))

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=halves.cells(units(matrix(batch["v"]))).astype(np.int32))

    entries = materialize(rows.mapInPandas(filed, "id bigint, v array<double>, cell int"), "vector-cells")
    cells = entries.groupBy("cell").count().toPandas()  # at most centroids x centroids rows
    sizes = np.zeros(len(halves.first) * len(halves.second), np.int64)
    sizes[cells["cell"]] = cells["count"]
    wanted = max(count + 1, int(np.ceil(share * sizes.sum())))

    def visited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = halves.distances(units(matrix(batch["v"])))
                visits = [halves.visits(a, b, sizes, wanted) for a, b in zip(*near, strict=True)]
                yield batch.assign(cells=visits)

    searching = asked.mapInPandas(visited, "id bigint, v array<double>, cells array<int>")
    blocks = F.create_map(*[F.lit(int(x)) for c, n in zip(cells["cell"], cells["count"], strict=True) for x in (c, -(-n // ENTRY_BLOCK))])
    part = F.pmod(F.xxhash64("id"), F.element_at(blocks, F.col("cell")).cast("bigint")).cast("int")
    left = entries.withColumn("part", part)
    search_parts = max(1, -(-asked.count() // SEARCH_BLOCK))
    right = (searching.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(search_parts)).cast("int"))
             .select("id", "v", "group", F.explode("cells").alias("cell"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.element_at(blocks, F.col("cell")).cast("int") - 1))))
    left = left.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(search_parts - 1))))

    def ranked(entry: pd.DataFrame, search: pd.DataFrame) -> pd.DataFrame:
        if entry.empty or search.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, mine = entry["id"].to_numpy(), search["id"].to_numpy()
        these, those = units(matrix(entry["v"])), units(matrix(search["v"]))
        scores = those @ these.T
        scores[mine[:, None] == ids] = -np.inf
        out = []
        for n, row in enumerate(scores):
            edge = np.partition(row, -count)[-count] if len(row) > count else -2.0
            close = np.flatnonzero(row >= max(edge - 1e-12, -2.0))
            # Summed in one fixed order, equal vectors score equally.
            exact = (these[close] * those[n]).sum(axis=1)
            best = np.lexsort((ids[close], -exact))[:count]
            out += zip([mine[n]] * len(best), ids[close[best]], exact[best], strict=True)
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    by = ["cell", "part", "group"]
    found = left.groupBy(*by).cogroup(right.groupBy(*by)).applyInPandas(ranked, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
