"""Joining large texts with short lists without moving the texts, and columns that clash with none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ROWS = 1_000_000


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def sent_if_small(stored: DataFrame) -> DataFrame:
    """Mark a stored table of narrow rows for broadcasting if it has at most ``MOST_ROWS`` rows. A longer one
    is joined by shuffling, as Spark plans it."""
    return F.broadcast(stored) if stored.count() <= MOST_ROWS else stored
