"""Session helpers: table loading, the shared work folder, size-checked broadcast."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a table built on the driver that may be broadcast without measuring
# it further; beyond this a normal shuffle join is planned instead.
BROADCAST_ROW_LIMIT = 200_000


def build_session(master: str = "local[*]", app: str = "shardfit", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, Arrow, no UI)."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their outputs and checkpoints below it.  It must be set: a
    machine-local folder would not survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    d = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def run_id() -> str:
    """Sortable id of one run: UTC time, then a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def persist(df: DataFrame) -> DataFrame:
    """Cache a DataFrame that an iterative job scans many times.

    MEMORY_AND_DISK spills instead of failing; lost blocks are rebuilt from the
    (short) lineage, so losing an executor costs time, not correctness.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def small_table(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A driver-built table (parameters, coefficients) of known, bounded size."""
    return spark.createDataFrame(rows, schema)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", small_rows: int | None = None) -> DataFrame:
    """Join with a side whose row count is known on the driver.

    The small side is broadcast only when its row count is known and under
    ``BROADCAST_ROW_LIMIT``; otherwise the join is left to the planner (and to
    AQE, which broadcasts from measured runtime sizes).
    """
    if small_rows is not None and small_rows <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(small)
    return big.join(small, on, how)


class JobScope:
    """Caches that live for one job.

    ``keep`` persists a DataFrame the job reads several times; ``finish``
    writes the (small) result to the checkpoint folder so it no longer
    depends on those caches, which are then released.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._cached: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        d = persist(df)
        self._cached.append(d)
        return d

    def finish(self, df: DataFrame) -> DataFrame:
        ensure_checkpoint_dir(self.spark)
        out = df.checkpoint(eager=True)
        self.release()
        return out

    def release(self):
        for d in self._cached:
            d.unpersist()
        self._cached = []

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.release()
        return False


def spread_groups(df: DataFrame, key: str, n_groups: int) -> DataFrame:
    """Hash-partition rows by ``key`` into enough partitions to run the groups in parallel.

    For grouped in-task work (``applyInPandas``): an explicit partition
    count keeps adaptive execution from merging small shuffles into a single
    task, and the partitioning already satisfies the grouping, so no second
    shuffle is planned.
    """
    slots = max(1, spark_parallelism(df.sparkSession))
    return df.repartition(max(1, min(n_groups, 4 * slots)), key)


def spark_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism
