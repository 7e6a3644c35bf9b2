"""Plumbing shared by the streaming jobs: the notice stream, a run-to-completion trigger, and
versioned state tables for ``foreachBatch`` jobs.

A ``foreachBatch`` job keeps its state as one folder per micro-batch id under a state root. Batch
``b`` reads the newest committed version below ``b`` and writes version ``b`` with overwrite, so a
batch replayed after a failure recomputes and replaces its own version instead of applying its
input twice. A version counts once its ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NOTICE_SCHEMA = T.StructType([
    T.StructField("delivery_seq", T.LongType()),
    T.StructField("msg_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("receive_count", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def notice_stream(spark: SparkSession, path: str, table: str = "notices", max_files: int | None = None) -> DataFrame:
    """The queue as a stream: every parquet file of the ``table`` under ``path``, read with a
    declared schema (a file named ``<table>.parquet``, or files inside a folder ``<table>`` or ``<table>.parquet``)."""
    reader = spark.readStream.schema(NOTICE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    for folder in (f"{path.rstrip('/')}/{table}", f"{path.rstrip('/')}/{table}.parquet"):
        fs, jpath = _fs(spark, folder)
        if fs.isDirectory(jpath):
            return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(path)


def run_until_done(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None] | None = None,
                   sink: str | None = None, output_mode: str = "append") -> None:
    """Process everything available now, then stop: either ``batch_fn`` per micro-batch or an
    append to the parquet ``sink``."""
    w = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_fn is not None:
        q = w.foreachBatch(batch_fn).start()
    else:
        q = w.outputMode(output_mode).format("parquet").option("path", sink).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


class VersionedTable:
    """A table kept as one committed folder per batch id: ``<root>/v=<batch id>``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:019d}"

    def versions(self) -> list[int]:
        fs, jpath = _fs(self.spark, self.root)
        if not fs.exists(jpath):
            return []
        out = []
        for st in fs.listStatus(jpath):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def before(self, batch_id: int) -> int | None:
        older = [v for v in self.versions() if v < batch_id]
        return older[-1] if older else None

    def read(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(version))

    def read_before(self, batch_id: int) -> DataFrame:
        return self.read(self.before(batch_id))

    def latest(self) -> DataFrame:
        vs = self.versions()
        return self.read(vs[-1] if vs else None)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._path(batch_id))

    def read_all(self) -> DataFrame:
        """Every committed version's rows, with the version as ``_v``."""
        from pyspark.sql import functions as F

        vs = self.versions()
        if not vs:
            return self.spark.createDataFrame([], self.schema).withColumn("_v", F.lit(None).cast("bigint"))
        df = self.spark.read.option("basePath", self.root).parquet(*[self._path(v) for v in vs])
        return df.withColumn("_v", F.col("v").cast("bigint")).drop("v")
