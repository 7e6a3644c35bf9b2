"""Session helpers: a local session for tests and tools, and the shared work folder of a cluster."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and skewed partitions at
# run time; UTC keeps instants and hour windows aligned to UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "mergeyard") -> SparkSession:
    """A local session with the UI off, for tests, benchmarks and single-machine use."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: ``spark.checkpoint.dir``.

    On a cluster this must name storage every executor can reach. A local session without the
    setting gets a fresh folder of its own, since there all tasks share one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not (spark.sparkContext.master or "").startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mergeyard-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A path under the work root that no other run, thread or application uses."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table", session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` once as parquet under the shared work folder and read it back, in ``session`` if given.

    Used for tables with one row per object, file or delivery that many parts of a plan read:
    the plan stops repeating their computation, lineage is cut, and the planner sees their real
    size, so it broadcasts them only below ``spark.sql.autoBroadcastJoinThreshold`` and
    shuffles otherwise.
    """
    spark = session or df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
