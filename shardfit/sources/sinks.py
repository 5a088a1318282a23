"""Writing result tables so that a rerun replaces them atomically.

Each run writes a new version folder ``<root>/<name>/v=<run id>``; only when
the data is fully written is a one-line pointer ``<root>/<name>/_published/<run id>``
added.  Readers take the newest published version.  A run that stops half
way leaves an unpublished folder that no reader sees, so a rerun replaces
the output and never duplicates rows, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfit.session import run_id


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
            fmt: str = "parquet", version: str | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``; returns the version path."""
    version = version or run_id()
    path = f"{root.rstrip('/')}/{name}/v={version}"
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    spark = df.sparkSession
    (spark.createDataFrame([(version,)], "version string").coalesce(1)
         .write.mode("errorifexists").text(f"{root.rstrip('/')}/{name}/_published/{version}"))
    return path


def publish_next(df: DataFrame, root: str, name: str, seen: int) -> str:
    """Publish the version that follows the ``seen`` earlier ones, for updates that start from the latest version.

    The pointer is named by its number, so of two updates that start from the same version the second fails and
    replaces nothing.
    """
    version = f"{seen + 1:08d}-{run_id()}"
    path = f"{root.rstrip('/')}/{name}/v={version}"
    df.write.mode("errorifexists").parquet(path)
    (df.sparkSession.createDataFrame([(version,)], "version string").coalesce(1)
     .write.mode("errorifexists").text(f"{root.rstrip('/')}/{name}/_published/{seen + 1:08d}"))
    return path


def latest_version(spark: SparkSession, root: str, name: str) -> str:
    pointers = spark.read.text(f"{root.rstrip('/')}/{name}/_published/*")
    row = pointers.agg(F.max("value").alias("v")).first()
    if row is None or row.v is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return f"{root.rstrip('/')}/{name}/v={row.v}"


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(latest_version(spark, root, name))


def published_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """All published versions of ``name``, oldest first (empty when none)."""
    import os

    base = f"{root.rstrip('/')}/{name}/_published"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(os.path.basename(str(st.getPath().toString())) for st in fs.listStatus(path) if st.isDirectory())


def read_all_published(spark: SparkSession, root: str, name: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Union of every published version (for tables that grow by appending versions)."""
    versions = published_versions(spark, root, name)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).load([f"{root.rstrip('/')}/{name}/v={v}" for v in versions])
