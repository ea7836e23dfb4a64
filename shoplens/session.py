"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from runtime sizes (turning a
# sort-merge join into a broadcast only when a side is measured small), coalesces small
# shuffle partitions and splits skewed ones, which matters because one product holds a
# large share of all ticket lines.
RECOMMENDED_CONF = {
    # Batch jobs: no web UI server.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming jobs keep exact per-line-id dedupe state; RocksDB keeps it off the heap
    # and spills it to local disk, checkpointed with the query.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove checkpoint files (gapless numbering) once their DataFrame is unreachable.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES,
                           minimum: int = 8, maximum: int = 200_000) -> int:
    """Initial shuffle partition count for an input of ``input_bytes`` (compressed files):
    one partition per target size, capped so that the map-side shuffle bookkeeping
    (map tasks x partitions) stays manageable.  Adaptive execution coalesces small
    partitions and splits skewed ones at runtime; sort-based shuffle spills the rest."""
    return min(maximum, max(minimum, -(-int(input_bytes) // int(target_bytes))))


def build_session(app_name: str = "shoplens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  expected_input_bytes: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``expected_input_bytes`` (the size of the fact table's files) sizes the initial
    shuffle partitions with ``shuffle_partitions_for`` so that partitions stay near 128 MB
    at any scale; an explicit ``shuffle_partitions`` wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if expected_input_bytes and not shuffle_partitions:
        shuffle_partitions = shuffle_partitions_for(expected_input_bytes)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(shuffle_partitions)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Stored outputs of jobs that are not given an explicit location, and checkpoints that
    cut lineage, live there so that they survive the loss of any executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder and return it."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/shoplens/{name}/{uuid.uuid4().hex}"
