"""Streaming sources for the ticket line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.model import SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def line_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ticket lines as a stream from Parquet files at ``path``.

    ``path`` is a folder that receives line files, or a single Parquet file (then its
    folder is watched for files of that name).
    """
    reader = spark.readStream.schema(SCHEMAS["ticket_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)
