"""Route object keys to feeds by the registry's glob patterns.

The registry is configuration: it does not grow with the data, and is read to Spark's driver once. Its patterns are indexed by
their fixed beginnings, the text before the first wildcard. A key looks its own beginnings up there and is tested only against the
patterns it finds, so routing costs the same with ten feeds and with ten thousand. The index is a constant in the plan: no
join and no shuffle, and streams route alike. The first matching pattern by ascending priority wins; an unmatched key
under ``user/`` gets a one-off default feed; other keys get none.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.delimited import DEFAULT_DIALECT
from ..functions.glob import glob_to_regex

UPLOAD_PREFIX = "user/"
MASTER_PREFIX = "mstr/"
DEFAULT_PRIMARY_KEY = "Id"

FEED_FIELDS = ("feed_name", "master_key", "primary_key", "delimiter", "qualifier")


@dataclass(frozen=True)
class Feed:
    priority: int
    feed_name: str
    file_pattern: str
    master_key: str
    primary_key: str
    delimiter: str
    qualifier: str

    @property
    def regex(self) -> str:
        return glob_to_regex(self.file_pattern)

    @property
    def beginning(self) -> str:
        """What every key starts with that the pattern matches."""
        return re.split(r"[*?\[]", self.file_pattern, maxsplit=1)[0]


class Lookup:
    """A constant hash table from texts to lists of structs, for use in column expressions."""

    def __init__(self, entries: list[tuple[str, dict[str, object]]], fields: str):
        """``entries`` pairs each text with the values of ``fields`` (``name: type, ...``)."""
        self.size = max(len(entries), 1)
        buckets: list[list[dict[str, object]]] = [[] for _ in range(self.size)]
        for text, values in entries:
            buckets[zlib.crc32(text.encode()) % self.size].append({"text": text, **values})
        self.table = F.from_json(F.lit(json.dumps(buckets)), f"array<array<struct<text: string, {fields}>>>")

    def find(self, text: Column) -> Column:
        """The entries of ``text``, in the order they were given; null for null."""
        bucket = F.get(self.table, F.pmod(F.crc32(text), F.lit(self.size)).cast("int"))
        return F.filter(bucket, lambda e: e["text"] == text)


class Registry:
    """The registered feeds, ordered by priority."""

    def __init__(self, feeds: list[Feed]):
        self.feeds = sorted(feeds, key=lambda f: f.priority)
        for f in self.feeds:
            if len(f.delimiter) != 1 or len(f.qualifier) != 1:
                raise ValueError(f"feed {f.feed_name!r}: delimiter and qualifier must be one character")

    @classmethod
    def from_table(cls, feeds: DataFrame) -> Registry:
        rows = feeds.collect()
        return cls([
            Feed(int(r["priority"]), r["feed_name"], r["file_pattern"], r["master_key"], r["primary_key"],
                 r["delimiter"], r["qualifier"])
            for r in rows
        ])

    @property
    def dialects(self) -> set[tuple[str, str]]:
        return {(f.delimiter, f.qualifier) for f in self.feeds} | {DEFAULT_DIALECT}

    # -- routing -------------------------------------------------------------------------------

    @cached_property
    def _patterns(self) -> Lookup:
        return Lookup([(f.beginning, {"feed": i, "name": f.feed_name, "regex": f.regex}) for i, f in enumerate(self.feeds)],
                      "feed: int, name: string, regex: string")

    @cached_property
    def _masters(self) -> Lookup:
        return Lookup([(f.master_key, {"delimiter": f.delimiter, "qualifier": f.qualifier, "primary_key": f.primary_key}) for f in self.feeds],
                      "delimiter: string, qualifier: string, primary_key: string")

    def _matches(self, key: Column) -> Column:
        """The registered feeds whose patterns cover the key, by ascending priority."""
        lengths = F.array(*[F.lit(n) for n in sorted({len(f.beginning) for f in self.feeds})]).cast("array<int>")
        candidates = F.transform(F.filter(lengths, lambda n: n <= F.length(key)), lambda n: self._patterns.find(F.substring(key, 1, n)))
        found = F.filter(F.flatten(candidates), lambda e: F.rlike(key, e["regex"]))
        return F.array_sort(F.transform(found, lambda e: F.struct(e["feed"].alias("feed"), e["name"].alias("name"))))

    def registered_index(self, key: Column) -> Column:
        """0-based index (in priority order) of the first matching feed, else null."""
        return F.get(self._matches(key), F.lit(0))["feed"]

    def matching_feeds(self, key: Column) -> Column:
        """Names of every registered feed whose pattern covers the key, by ascending priority."""
        return F.coalesce(F.transform(self._matches(key), lambda e: e["name"]), F.array().cast("array<string>"))

    def master_dialect(self, master_key: Column) -> Column:
        """Dialect and key column of a master: those of the registered feed with that master_key
        (first by priority), else comma, double quote and ``Id``."""
        feed = F.get(self._masters.find(master_key), F.lit(0))
        defaults = {"delimiter": DEFAULT_DIALECT[0], "qualifier": DEFAULT_DIALECT[1], "primary_key": DEFAULT_PRIMARY_KEY}
        return F.struct(*[F.coalesce(feed[name], F.lit(default)).alias(name) for name, default in defaults.items()])


def strip_prefix(col: Column, prefix: str) -> Column:
    """Remove a leading prefix only; a text without it is kept whole."""
    return F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30)).otherwise(col)


def default_feed(key: Column) -> Column:
    """The one-off feed of an unregistered key under ``user/`` (null fields for other keys)."""
    under = key.startswith(UPLOAD_PREFIX)
    rest = F.substring(key, len(UPLOAD_PREFIX) + 1, 1 << 30)
    d, q = DEFAULT_DIALECT
    return F.struct(
        F.when(under, rest).alias("feed_name"),
        F.when(under, F.concat(F.lit(MASTER_PREFIX), rest)).alias("master_key"),
        F.when(under, F.lit(DEFAULT_PRIMARY_KEY)).alias("primary_key"),
        F.when(under, F.lit(d)).alias("delimiter"),
        F.when(under, F.lit(q)).alias("qualifier"),
        F.when(under, key).alias("file_pattern"),
    )


def route_frame(df: DataFrame, registry: Registry, key_col: str = "object_key") -> DataFrame:
    """Append the routing columns of ``FEED_FIELDS`` and ``is_default`` to ``df``.

    Patterns are tested once per row, which gives a feed index; that joins the registry as a
    broadcast table: the driver holds it already. The join also keeps later
    predicates on the feed columns from testing the patterns again.
    """
    key = F.col(key_col)
    staged = df.withColumn("_fi", registry.registered_index(key))
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(i, f.feed_name, f.master_key, f.primary_key, f.delimiter, f.qualifier) for i, f in enumerate(registry.feeds)],
        "_ri int, _r_feed_name string, _r_master_key string, _r_primary_key string, _r_delimiter string, "
        "_r_qualifier string",
    )
    joined = staged.join(F.broadcast(table), F.col("_fi") == F.col("_ri"), "left")
    default = default_feed(key)
    cols = [F.when(F.col("_ri").isNotNull(), F.col(f"_r_{a}")).otherwise(default[a]).alias(a) for a in FEED_FIELDS]
    is_default = F.coalesce(F.col("_ri").isNull() & key.startswith(UPLOAD_PREFIX), F.lit(False)).alias("is_default")
    keep = [F.col(c) for c in df.columns]
    return joined.select(*keep, *cols, is_default)
