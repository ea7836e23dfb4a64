"""Incremental loads of delivered ticket lines, safe to rerun or resume after a stop.

Lines arrive in batches by calendar day of ``recorded_at``.  A store keeps:

``<store>/lines``    the merged line table, one row per line id: one folder per commit
                     (``commit=<stamp>``), partitioned inside by ``batch_day`` (the
                     arrival day);
``<store>/commits``  the log of applied batch days: each day with its commit folder, the
                     summary version and the summary folder (a tiny table, one row per
                     day);
``<store>/summary/v=<stamp>``  per-product totals after each commit (upserts only).

A run takes the delivered arrival days in groups of at most ``days_per_commit`` days.  Each
group: (1) picks the group's lines whose id is not yet stored, (2) writes them to a new
commit folder, (3) writes the next summary version, then (4) appends the days to the log.
Only the line id decides what is new, so a day may be delivered in several parts.  Only folders named in the log are read,
so a stop anywhere before (4) leaves an ignored folder, and a rerun writes a fresh one.  Nothing is stored or counted twice, nothing is lost, and no file
is ever deleted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import new_stamp, path_exists, publish

LINES_DDL = ("id BIGINT, sale_id BIGINT, product_id BIGINT, quantity INT, "
             "recorded_at TIMESTAMP_NTZ")
STORED_LINES_DDL = LINES_DDL + ", commit STRING, batch_day DATE"
COMMITS_DDL = "batch_day DATE, version BIGINT, commit STRING, summary STRING"
SUMMARY_DDL = "product_id BIGINT, lines BIGINT, units BIGINT"


def _commits(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/commits"
    if path_exists(spark, path):
        return spark.read.schema(COMMITS_DDL).parquet(path)
    return spark.createDataFrame([], COMMITS_DDL)


def _stored_lines(spark: SparkSession, store: str, committed: DataFrame) -> DataFrame:
    """Stored lines of committed folders only (the log is small: one row per day)."""
    path = f"{store}/lines"
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_LINES_DDL)
    folders = committed.select("commit").distinct()
    return (spark.read.schema(STORED_LINES_DDL).parquet(path)
            .join(F.broadcast(folders), "commit", "left_semi"))


def _arrival_days(lines: DataFrame) -> list[_dt.date]:
    """Arrival days present in ``lines`` (one row per day)."""
    days = lines.select(F.to_date("recorded_at").alias("batch_day")).distinct()
    return sorted(r["batch_day"] for r in days.collect())


def _groups(days: list[_dt.date], size: int | None) -> list[list[_dt.date]]:
    if not days:
        return []
    size = size or len(days)
    return [days[i:i + size] for i in range(0, len(days), size)]


def _new_lines(spark: SparkSession, lines: DataFrame, store: str,
               days: list[_dt.date], committed: DataFrame) -> DataFrame:
    """The group's lines (one per id) whose id is not stored yet.  Copies of a line are
    identical, so a stored copy lies in the same arrival day and only the group's days are read."""
    first, last = days[0], days[-1] + _dt.timedelta(days=1)
    batch = (lines.where((F.col("recorded_at") >= F.lit(first).cast("timestamp_ntz"))
                         & (F.col("recorded_at") < F.lit(last).cast("timestamp_ntz")))
             .withColumn("batch_day", F.to_date("recorded_at"))
             .where(F.col("batch_day").isin(days))
             .select("id", "sale_id", "product_id", "quantity", "recorded_at", "batch_day")
             .dropDuplicates(["id"]))
    stored = (_stored_lines(spark, store, committed)
              .where(F.col("batch_day").isin(days)).select("batch_day", "id"))
    return batch.join(stored, ["batch_day", "id"], "left_anti")


def _write_group(new: DataFrame, store: str) -> str:
    """Write a group's new lines to a fresh commit folder and return its name.

    Range partitioning on (day, id) gives each writer one or two days, and splits a
    heavy day over several writers, instead of every task writing a file for every day.
    """
    commit = new_stamp()
    n = int(new.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (new.repartitionByRange(n, "batch_day", "id")
     .write.mode("errorifexists").partitionBy("batch_day")
     .parquet(f"{store}/lines/commit={commit}"))
    return commit


def _commit(spark: SparkSession, store: str, days: list[_dt.date], version: int,
            commit: str, summary: str | None = None) -> None:
    (spark.createDataFrame([(d, version, commit, summary) for d in days], COMMITS_DDL)
     .coalesce(1).write.mode("append").parquet(f"{store}/commits"))


def merge_ticket_lines(spark: SparkSession, lines: DataFrame, store: str,
                       days_per_commit: int | None = None) -> DataFrame:
    """Merge delivered lines into the line table at ``<store>/lines`` keyed by id.

    A line whose id is already stored is not inserted again; copies of a line are
    identical, so the order of batches does not matter.  Returns the stored table.
    """
    for days in _groups(_arrival_days(lines), days_per_commit):
        new = _new_lines(spark, lines, store, days, _commits(spark, store)).persist(
            StorageLevel.MEMORY_AND_DISK)
        if not new.isEmpty():
            _commit(spark, store, days, 0, _write_group(new, store))
        new.unpersist()
    return stored_line_table(spark, store)


def stored_line_table(spark: SparkSession, store: str) -> DataFrame:
    """The merged line table (committed folders, without the storage columns)."""
    return _stored_lines(spark, store, _commits(spark, store)).drop("commit", "batch_day")


def _latest_summary(spark: SparkSession, committed: DataFrame) -> tuple[DataFrame, int]:
    top = (committed.where(F.col("summary").isNotNull())
           .orderBy(F.col("version").desc()).select("version", "summary").first())
    if top is None:
        return spark.createDataFrame([], SUMMARY_DDL), 0
    return spark.read.schema(SUMMARY_DDL).parquet(top["summary"]), top["version"]


def upsert_product_totals(spark: SparkSession, lines: DataFrame, store: str,
                          days_per_commit: int | None = None) -> DataFrame:
    """Maintain per-product totals (lines, units) by upserting arrival-day batches.

    Each line id counts once across batches, reruns and restarts: only lines newly
    inserted into the line store are added to the summary.  Lines without product are
    left out; unknown product ids are kept.  Returns the latest summary.  The counted lines are
    kept below ``<store>/product_totals``, apart from those of ``merge_ticket_lines``.
    """
    store = f"{store}/product_totals"
    for days in _groups(_arrival_days(lines), days_per_commit):
        committed = _commits(spark, store)
        old, version = _latest_summary(spark, committed)
        new = _new_lines(spark, lines, store, days, committed).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            if new.isEmpty():
                continue
            commit = _write_group(new, store)
            delta = (new.where(F.col("product_id").isNotNull()).groupBy("product_id")
                     .agg(F.count(F.lit(1)).alias("lines"),
                          F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
            summary = (old.unionByName(delta).groupBy("product_id")
                       .agg(F.sum("lines").cast("bigint").alias("lines"),
                            F.sum("units").cast("bigint").alias("units")))
            summary_at = publish(summary, f"{store}/summary")
        finally:
            new.unpersist()
        _commit(spark, store, days, version + 1, commit, summary_at)
    latest, _ = _latest_summary(spark, _commits(spark, store))
    return latest


MERGE_TICKET_LINES_SQL = """
SELECT DISTINCT id, sale_id, product_id, quantity, recorded_at FROM ticket_lines
"""

UPSERT_PRODUCT_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, quantity FROM ticket_lines
           WHERE product_id IS NOT NULL)
SELECT product_id, COUNT(*) AS lines, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
FROM l GROUP BY product_id
"""


def merged_shop(spark: SparkSession, shop, store: str):
    """``shop`` with its lines read from the merged line store at ``store``.

    The store holds one row per line id, so reports built on the returned shop skip the
    deduplication shuffle of the fact table.
    """
    return shop.with_lines(stored_line_table(spark, store), unique=True)
