"""Stored tables: existence checks, creation and versioned publishing.

Outputs that a rerun must replace are never overwritten in place.  Each run writes a new
version folder ``<path>/v=<time>-<id>``; a version is complete once Spark has written its
``_SUCCESS`` marker, and readers take the newest complete version.  Earlier output is
thereby superseded without anything being deleted, and a run stopped half way leaves
only an incomplete version that readers ignore.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (0 when it does not exist)."""
    fs, hadoop_path = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return int(fs.getContentSummary(hadoop_path).getLength())


def child_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``, sorted."""
    fs, hadoop_path = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def new_stamp() -> str:
    """A name that sorts after every earlier one: UTC nanoseconds and a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, path: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version under ``path`` and return the version folder."""
    version = f"{path.rstrip('/')}/v={new_stamp()}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(version)
    return version


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete version folder under ``path``, or ``None``."""
    for name in reversed(child_dirs(spark, path, "v=")):
        version = f"{path.rstrip('/')}/{name}"
        if is_complete(spark, version):
            return version
    return None


def read_latest(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet") -> DataFrame:
    """Read the newest complete version under ``path`` (empty with ``ddl`` if none)."""
    version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).format(fmt).load(version)


def create_table_if_absent(spark: SparkSession, path: str, ddl: str) -> None:
    """Create an empty typed table at ``path``, for ``read_latest``, unless one is already there.
    Several callers at once are safe."""
    if latest_version(spark, path) is None:
        publish(spark.createDataFrame([], ddl), path)
