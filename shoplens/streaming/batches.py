"""Micro-batch output that survives replays without deleting anything.

Structured Streaming may run a micro-batch again after a failure.  Each attempt writes its
rows below ``<root>/data/month=<month>/batch_id=<id>/attempt=<stamp>`` and then logs itself in
``<root>/attempts/month=<month>``.  Readers take the latest logged attempt of each batch, so a
replay replaces its own output and an unfinished attempt is ignored.  Rows are kept by month so
that a batch lists and reads only the months that it touches, however long the feed has run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.session import shuffle_partitions_for
from shoplens.sources.tables import child_dirs, new_stamp, size_bytes

TASKS = "spark.sql.shuffle.partitions"
STATE_BYTES = 64 * 1024 * 1024      # stored bytes of a feed per part of its state
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PLACE_DDL = "month STRING, batch_id BIGINT, attempt STRING"


def month_name(moment: Column) -> Column:
    """The name of the month that ``moment`` is stored under."""
    return F.coalesce(F.date_format(moment, "yyyy-MM"), F.lit("none"))


def _months(spark: SparkSession, path: str) -> set[str]:
    return {name.removeprefix("month=") for name in child_dirs(spark, path, "month=")}


def write_batch(df: DataFrame, root: str, batch_id: int, moment: Column, months: Iterable[str]) -> None:
    """Store a micro-batch's rows by the month of ``moment``; ``months`` names at least those
    that occur."""
    spark, attempt = df.sparkSession, new_stamp()
    # Rebalancing gives each month few files, and a large month several writers.
    (df.withColumns({"month": month_name(moment), "batch_id": F.lit(int(batch_id)), "attempt": F.lit(attempt)})
     .hint("rebalance", "month")
     .write.mode("append").partitionBy("month", "batch_id", "attempt").parquet(f"{root}/data"))
    log = [(name, int(batch_id), attempt) for name in sorted(months)]
    if log:
        (spark.createDataFrame(log, PLACE_DDL).coalesce(1)
         .write.mode("append").partitionBy("month").parquet(f"{root}/attempts"))


def committed_rows(spark: SparkSession, root: str, ddl: str, months: set[str] | None = None,
                   before: int | None = None) -> DataFrame:
    """Rows of the latest logged attempt of every batch; only those of ``months`` and of batches
    < ``before``, if given."""
    schema = f"{ddl}, {PLACE_DDL}"
    wanted = _months(spark, f"{root}/attempts") & _months(spark, f"{root}/data")
    wanted = sorted(wanted if months is None else wanted & months)
    if not wanted:
        return spark.createDataFrame([], ddl)
    read = lambda part, columns: (spark.read.schema(columns).option("basePath", f"{root}/{part}")
                                  .parquet(*[f"{root}/{part}/month={name}" for name in wanted]))
    log = read("attempts", PLACE_DDL)
    if before is not None:
        log = log.where(F.col("batch_id") < F.lit(before))
    latest = log.groupBy("month", "batch_id").agg(F.max("attempt").alias("attempt"))
    return (read("data", schema).join(latest, ["month", "batch_id", "attempt"], "left_semi")
            .drop("month", "batch_id", "attempt"))


def state_parts_for(spark: SparkSession, path: str) -> int:
    """Into how many parts to split the state of a query over a feed as large as the files at ``path``.

    Every batch opens and stores each part anew, however few rows it holds, so a small feed is
    slow with many.
    """
    return shuffle_partitions_for(size_bytes(spark, path), STATE_BYTES)


def start_batches(rows: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool, output_mode: str = "append", state_parts: int | None = None) -> StreamingQuery:
    """Start a query that gives every micro-batch of ``rows`` to ``handle``.

    Its state is kept in RocksDB, outside the executors' heap, in ``state_parts`` parts or as many
    as the session's shuffles have; a query that resumes keeps the number that it began with.  With
    ``available_now`` it stops once the available input is done.
    """
    conf = rows.sparkSession.conf
    settings = {STATE_STORE: ROCKSDB} | ({TASKS: str(state_parts)} if state_parts else {})
    earlier = {key: conf.get(key) for key in settings}
    writer = rows.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    for key, value in settings.items():
        conf.set(key, value)
    try:
        return writer.start()          # the query keeps the settings that it starts with
    finally:
        for key, value in earlier.items():
            conf.set(key, value)
