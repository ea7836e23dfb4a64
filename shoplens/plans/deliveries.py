"""Loading line deliveries into one stored table, also several at the same time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.model import TICKET_LINES_DDL
from shoplens.sources import commits
from shoplens.sources.tables import new_stamp

LOADS_AT_ONCE = 8


def _read(spark: SparkSession, store: str, loads: list[dict]) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], TICKET_LINES_DDL)
    return spark.read.schema(TICKET_LINES_DDL).parquet(*(f"{store}/lines/{e['load']}" for e in loads))


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """The lines of all loads in the store's log."""
    return _read(spark, store, commits.entries(spark, f"{store}/log"))


def _by_id(lines: DataFrame) -> DataFrame:
    """One row per id, in id order.  Copies of a line meet in the range of ids that is sorted anyway,
    so one shuffle does both."""
    return lines.repartitionByRange("id").dropDuplicates(["id"]).sortWithinPartitions("id")


def load_delivery(spark: SparkSession, delivery: DataFrame, store: str, day: date | None) -> None:
    """Store those of ``delivery``'s lines whose id is not stored yet, and enter the load in the
    log as the delivery of ``day``.  A load with nothing new leaves no entry.

    Other loads may run at the same time.  If one of them takes the next number first, only what
    it stored within this load's range of ids is compared before another try.  Lines without an
    id cannot be told apart and are left out.
    """
    log, seen = f"{store}/log", 0
    rows = delivery.where(F.col("id").isNotNull())
    mine = None
    while True:
        loads = commits.entries(spark, log)
        later = [e for e in loads[seen:]
                 if mine is None or (e["least"] <= mine["greatest"] and e["greatest"] >= mine["least"])]
        ids = _read(spark, store, later).select("id")
        if mine:
            ids = ids.where(F.col("id").between(mine["least"], mine["greatest"]))
        if mine is None or (later and not rows.join(ids, "id", "left_semi").isEmpty()):
            left = rows.join(ids.where(commits.near_keys(rows, "id")), "id", "left_anti") if later else rows
            load = new_stamp()
            _by_id(left).write.parquet(f"{store}/lines/{load}")
            rows = _read(spark, store, [{"load": load}])
            mine = rows.agg(F.count("*").alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
                            F.min("id").alias("least"), F.max("id").alias("greatest")).first().asDict()
            if not mine["lines"]:
                return
        seen = len(loads)
        if commits.enter(spark, log, seen + 1, {"load": load, "delivery": day and day.isoformat(), **mine}):
            return


def load_log(spark: SparkSession, store: str) -> DataFrame:
    """(delivery, version, lines, units) of every load, numbered in the order of their effect."""
    rows = [(e["delivery"], e["version"], e["lines"], e["units"]) for e in commits.entries(spark, f"{store}/log")]
    return (spark.createDataFrame(rows, "delivery STRING, version BIGINT, lines BIGINT, units BIGINT")
            .withColumn("delivery", F.col("delivery").cast("date")))


def load_deliveries_at_once(spark: SparkSession, lines: DataFrame, store: str, times: int = 2) -> DataFrame:
    """Load ``lines`` in deliveries by calendar month of arrival, each sent ``times`` times, with
    several loads running at any moment, and return the log."""
    month = F.trunc("recorded_at", "month")
    days = [r.day for r in lines.select(month.alias("day")).distinct().collect()]      # bounded by the calendar
    with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
        running = [pool.submit(load_delivery, spark, lines.where(month.eqNullSafe(F.lit(day))), store, day)
                   for day in days for _ in range(times)]
        for load in running:
            load.result()
    return load_log(spark, store)


LOAD_DELIVERIES_TOTALS_SQL = """
SELECT CAST(date_trunc('month', recorded_at) AS DATE) AS delivery, COUNT(*) AS lines,
       COALESCE(SUM(quantity), 0)::BIGINT AS units
FROM (SELECT DISTINCT * FROM ticket_lines) GROUP BY 1
"""
