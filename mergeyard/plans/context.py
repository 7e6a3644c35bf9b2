"""Shared building blocks of the jobs: the store, its registry and catalog, parsed deliveries and
their outcomes. Everything is lazy; each job reads only the columns its plan needs."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalog import Catalog, build_catalog, routed_objects
from ..operators.merge import (
    STATUS_INVALID,
    STATUS_SUCCESS,
    STATUS_UNROUTED,
    MergeRun,
    upload_status,
)
from ..operators.notices import parse_notices
from ..operators.routing import Registry, route_frame
from ..operators.shared_masters import merge_in_order, statuses_in_order
from ..session import materialize
from ..sources.store import TABLES, Store, load_store


# Derived tables of a store snapshot, shared by the jobs of one session: (session, path,
# fingerprint) -> Context. A changed table changes the fingerprint, so nothing stale is reused.
_OPEN: dict[tuple, Context] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    jvm = spark._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in TABLES:
        p = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{name}.parquet")
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            parts.append((name, None))
            continue
        summary = fs.getContentSummary(p)
        parts.append((name, summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime()))
    return tuple(parts)


@dataclass
class Context:
    spark: SparkSession
    store: Store
    _cache: dict = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Context:
        """The context of the store at ``path``; jobs of one session over an unchanged store share
        its registry, catalog and outcomes instead of rebuilding them."""
        key = (spark.sparkContext.applicationId, id(spark), path.rstrip("/"), _fingerprint(spark, path))
        ctx = _OPEN.get(key)
        if ctx is None:
            ctx = _OPEN[key] = cls(spark=spark, store=load_store(spark, path))
        return ctx

    @cached_property
    def registry(self) -> Registry:
        return Registry.from_table(self.store.feeds)

    @cached_property
    def listing(self) -> DataFrame:
        """Listed objects with their feed: the part of the catalog that needs no text."""
        return routed_objects(self.store, self.registry)

    @cached_property
    def catalog(self) -> Catalog:
        return build_catalog(self.store, self.registry)

    def notices(self, keep_extra: bool = False) -> DataFrame:
        """Distinct deliveries with parsed bodies."""
        return parse_notices(self.store.notices, keep_extra=keep_extra)

    def routed_notices(self) -> DataFrame:
        """Distinct deliveries, parsed and routed (routing columns null for unusable bodies)."""
        return route_frame(self.notices(), self.registry)

    def outcomes(self, ignore_masters: bool = False) -> DataFrame:
        """Every distinct delivery with its merge outcome, decided against the listed master
        (one row per delivery, computed once per context)."""
        if ignore_masters in self._cache:
            return self._cache[ignore_masters]
        routed = self.routed_notices()
        decided = upload_status(self.catalog, routed, ignore_masters=ignore_masters)
        status = (
            F.when(~F.col("is_valid"), F.lit(STATUS_INVALID))
            .when(F.col("feed_name").isNull(), F.lit(STATUS_UNROUTED))
            .otherwise(F.col("status"))
        )
        out = statuses_in_order(self.catalog, materialize(decided.withColumn("status", status)))
        self._cache[ignore_masters] = out
        return out

    def announced_run(self, ignore_masters: bool = False, until=None, infer_key_types: bool = False) -> MergeRun:
        """The run of every Success delivery in receipt order (received_at, then delivery_seq),
        optionally only those received at or before ``until``."""
        key = ("run", ignore_masters, str(until), infer_key_types)
        if key in self._cache:
            return self._cache[key]
        out = self.outcomes(ignore_masters=ignore_masters).where(F.col("status") == STATUS_SUCCESS)
        if until is not None:
            out = out.where(F.col("received_at") <= F.lit(until).cast("timestamp"))
        applied = out.select(
            "bucket", "master_key", "primary_key", "upload_id", "delivery_seq",
            F.col("received_at").alias("order_a"), F.col("delivery_seq").alias("order_b"),
        )
        run = merge_in_order(self.catalog, applied, ignore_masters=ignore_masters, infer_key_types=infer_key_types)
        self._cache[key] = run
        return run
