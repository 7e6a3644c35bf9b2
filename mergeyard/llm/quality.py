"""A quality classifier trained by co-training on two views of each document.

One view sees the text's content, the other the record's metadata: source, language, length and line
layout. Each is a logistic regression. In every round, documents without a label that one view is
sure about become labelled examples for the other view. In the end both views are calibrated on the
given labels, and their odds are combined into one score for every document.

Features are made in one pass and stored; all fitting adds up small matrices over the stored rows.
"""

from __future__ import annotations

import operator
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

SOURCE_BINS = 32
ROUNDS = 3
NEWTON_STEPS = 5
SURE = 0.95
RIDGE = 1.0
# Rows a view is sure about still hold steps back this much, which keeps separable classes from running away.
LEAST_CURVATURE = 0.02
_LETTERS = (string.ascii_letters + string.whitespace).encode() + bytes(range(128, 256))
_ROUTINE = b".,;:!?'\"()-" + string.digits.encode()


def content_view(text: bytes) -> list[float]:
    """Shares of repeated, distinct, long and wordless words, and of symbols and digits."""
    words = text.split()
    count = len(words) or 1
    size = len(text) or 1
    symbols = text.translate(None, _LETTERS)
    odd = len(symbols.translate(None, _ROUTINE))
    again = sum(map(operator.eq, words, words[1:]))
    return [1.0, again / count, min(1.0, 10 * again / count), len(set(words)) / count, size / count / 10, odd / size, min(1.0, 20 * odd / size),
            (len(symbols) - odd) / size, sum(map((1).__eq__, map(len, words))) / count, float(not words)]


def metadata_view(text: bytes, source: str | None, lang: str | None) -> list[float]:
    """Length, line layout, language and source (in bins by hash)."""
    size, lines = len(text), text.count(b"\n") + 1
    bins = [0.0] * (SOURCE_BINS + 8)
    bins[zlib.crc32((source or "").encode()) % SOURCE_BINS] = 1.0
    bins[SOURCE_BINS + zlib.crc32((lang or "").encode()) % 8] = 1.0
    length = np.log1p(size) / 10
    return [1.0, length, length * length, np.log1p(lines) / 5, np.log1p(size / lines) / 10, min(1.0, 100 * (lines - 1) / (size + 1)), *bins]


def quality_features(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Stored rows ``(key, label, content, metadata)``, one per row of ``docs`` (text, source, lang).

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad, others ignored). Of several labels for one key
    the lowest counts. Null texts count as empty, null sources and languages as values of their own.
    """
    given = labels.where("quality IN (0, 1)").groupBy(F.col(key).alias("_key")).agg(F.min("quality").cast("int").alias("label"))
    rows = docs.select(F.col(key), F.col("text").cast("binary").alias("text"), F.col("source").cast("string").alias("source"),
                       F.col("lang").cast("string").alias("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column("text")]
            about = zip(texts, batch.column("source").to_pylist(), batch.column("lang").to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([content_view(t) for t in texts], pa.list_(pa.float32())),
                 pa.array([metadata_view(*x) for x in about], pa.list_(pa.float32()))], [key, "content", "metadata"])

    made = rows.mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, content array<float>, metadata array<float>")
    return materialize(made.join(given, F.col(key) == F.col("_key"), "left").drop("_key"), "quality-features")


@dataclass
class QualityModel:
    """Weights of each view, and of the calibrated combination: bias, content odds, metadata odds."""

    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _newton_sums(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Gradient and curvature of the log likelihood as one flat array."""
    p = _probability(rows @ weights)
    return np.concatenate([rows.T @ (labels - p), (rows.T @ (rows * np.maximum(p * (1 - p), LEAST_CURVATURE)[:, None])).ravel()])


def _newton_step(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    size = len(weights)
    return weights + np.linalg.solve(sums[size:].reshape(size, size) + RIDGE * np.eye(size), sums[:size] - RIDGE * weights)


def _added_up(features: DataFrame, work) -> np.ndarray | None:
    """The sum over all rows of what ``work(content, metadata, label)`` returns for blocks of rows; labels are
    NaN where there is none. One small array per task and column reaches the driver's sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                matrix = lambda name, b=batch: np.asarray(b.column(name).flatten(), np.float64).reshape(b.num_rows, -1)
                label = batch.column("label").to_numpy(zero_copy_only=False).astype(np.float64)
                part = work(matrix("content"), matrix("metadata"), label)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    sums = features.select("content", "metadata", "label").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    values = sums.toPandas().sort_values("at")["value"].to_numpy()
    return values if len(values) else None


def learn_quality(features: DataFrame, rounds: int = ROUNDS, sure: float = SURE) -> QualityModel:
    """Co-train both views over all rows of :func:`quality_features`, then calibrate them together.

    Without labelled rows every document scores one half.
    """
    views = [np.zeros(len(content_view(b""))), np.zeros(len(metadata_view(b"", None, None)))]
    for turn in range(rounds + 1):
        teachers = [w.copy() for w in views]
        for _ in range(NEWTON_STEPS):

            def work(content, metadata, label, now=tuple(views), teachers=tuple(teachers), taught=turn > 0):
                rows, parts = (content, metadata), []
                for k in (0, 1):
                    belief = _probability(rows[1 - k] @ teachers[1 - k])
                    pseudo = np.where(belief >= sure, 1.0, np.where(belief <= 1 - sure, 0.0, np.nan)) if taught else np.full(len(label), np.nan)
                    target = np.where(np.isnan(label), pseudo, label)
                    known = ~np.isnan(target)
                    parts.append(_newton_sums(rows[k][known], target[known], now[k]))
                return np.concatenate(parts)

            sums = _added_up(features, work)
            if sums is None:
                return QualityModel(*views, np.zeros(3))
            cut = len(views[0]) * (len(views[0]) + 1)
            views = [_newton_step(s, w) for s, w in zip((sums[:cut], sums[cut:]), views, strict=True)]
    combined = np.zeros(3)
    for _ in range(NEWTON_STEPS + 3):

        def calibrate(content, metadata, label, now=combined):
            known = ~np.isnan(label)
            return _newton_sums(_view_odds(content, metadata, views)[known], label[known], now)

        combined = _newton_step(_added_up(features, calibrate), combined)
    return QualityModel(*views, combined)


def _view_odds(content: np.ndarray, metadata: np.ndarray, views: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.ones(len(content)), np.clip(content @ views[0], -15, 15), np.clip(metadata @ views[1], -15, 15)])


def scored(features: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """``(key, content_score, metadata_score, score)`` for every row: the probability of good quality by each
    view and by both."""
    odds = lambda view, weights: F.aggregate(
        F.zip_with(view, F.array(*[F.lit(float(w)) for w in weights]), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    clipped = lambda name: F.greatest(F.lit(-15.0), F.least(F.lit(15.0), F.col(name)))
    sigmoid = lambda x: 1 / (1 + F.exp(-x))
    bias, content, metadata = map(float, model.combined)
    both = F.lit(bias) + clipped("c") * content + clipped("m") * metadata
    rows = features.select(key, odds("content", model.content).alias("c"), odds("metadata", model.metadata).alias("m"))
    return rows.select(key, sigmoid(F.col("c")).alias("content_score"), sigmoid(F.col("m")).alias("metadata_score"), sigmoid(both).alias("score"))


def with_quality(df: DataFrame, model: QualityModel, name: str = "quality_score") -> DataFrame:
    """Add the combined score to every row of ``df`` (text, source, lang) in one pass, keeping its columns."""
    kept = [c for c in df.columns if c.lower() != name.lower()]
    rows = df.select(F.col("text").cast("binary").alias("_text"), F.col("source").cast("string").alias("_source"), F.col("lang").cast("string").alias("_lang"),
                     F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = [t.as_py() or b"" for t in batch.column("_text")]
                about = zip(texts, batch.column("_source").to_pylist(), batch.column("_lang").to_pylist(), strict=True)
                views = np.array([content_view(t) for t in texts]), np.array([metadata_view(*x) for x in about])
                scores = _probability(_view_odds(*views, [model.content, model.metadata]) @ model.combined)
                yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(scores)], ["_row", "_score"])

    return rows.mapInArrow(run, f"_row {rows.schema['_row'].dataType.simpleString()}, _score double").select("_row.*", F.col("_score").alias(name))
