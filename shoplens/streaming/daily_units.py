"""Daily units per sale day from the line feed, with an event-time lateness limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.lines import dated_tickets
from shoplens.sources.tables import child_dirs, is_complete, new_stamp
from shoplens.streaming.batches import start_batches

DAYS = ("date", "units", "lines", "last_arrival")
STORED_DDL = "date DATE, units BIGINT, lines BIGINT, last_arrival TIMESTAMP, final BOOLEAN"


def daily_units(feed: DataFrame, tickets: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Streaming aggregate per sale day.

    A line counts on its ticket's date (on each, if the ticket has two) when it arrives at most
    ``lateness_days`` after that date began; later ones are dropped.  The watermark follows
    arrival times, so a ticket dated ahead cannot make others late.  Copies of a line carry the
    same arrival time, so its id is forgotten once the watermark has passed; besides that the
    state holds one row per day.
    """
    events = (feed.select("id", "sale_id", "quantity",
                          F.col("recorded_at").cast("timestamp").alias("arrival"))
              .withWatermark("arrival", f"{int(lateness_days)} days")
              .join(dated_tickets(tickets), "sale_id")
              .where(F.col("arrival") <= F.date_add("date", int(lateness_days)).cast("timestamp"))
              .dropDuplicates(["id", "date", "arrival"]))
    return (events.groupBy("date")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("lines"), F.max("arrival").alias("last_arrival")))


def _last_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest complete attempt of a batch."""
    attempts = (f"{folder}/{name}" for name in reversed(child_dirs(spark, folder, "attempt=")))
    return next((path for path in attempts if is_complete(spark, path)), None)


def _publish(store: str, lateness_days: int):
    """Every batch stores the days that were open before it or that it updated, and marks those
    whose totals are final.  The next batch reads only this one."""
    def publish_days(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = batch.select(*DAYS, F.lit(1).alias("_new"))
        earlier = _last_attempt(spark, f"{store}/days/batch_id={batch_id - 1}")
        if earlier:
            still_open = spark.read.schema(STORED_DDL).parquet(earlier).where(~F.col("final"))
            days = days.unionByName(still_open.select(*DAYS, F.lit(0).alias("_new")))
        days = (days.groupBy("date").agg(F.max_by(F.struct(*DAYS[1:]), "_new").alias("_day"))
                .select("date", "_day.*"))
        # Lines come in arrival order.  Once arrivals are past a day's lateness limit it takes no
        # more lines.  The latest arrival always belongs to a day that is still open.
        top = F.to_date(F.max("last_arrival").over(Window.partitionBy(F.lit(1))))
        (days.withColumn("final", F.col("date") < F.date_sub(top, int(lateness_days))).coalesce(1)
         .write.parquet(f"{store}/days/batch_id={batch_id}/attempt={new_stamp()}"))
    return publish_days


def stream_daily_units(spark: SparkSession, feed: DataFrame, tickets: DataFrame, store: str,
                       checkpoint: str, lateness_days: int = 3, available_now: bool = True,
                       state_parts: int | None = None):
    """Start the query.  Each micro-batch writes the days that it updated or that are still open
    under ``<store>/days``, those whose lateness limit has passed as final."""
    return start_batches(daily_units(feed, tickets, lateness_days), _publish(store, lateness_days), checkpoint,
                         available_now, "update", state_parts)


def _stored_days(spark: SparkSession, store: str) -> DataFrame:
    """Rows of the last complete attempt of every batch, with their ``batch_id``."""
    batches = child_dirs(spark, f"{store}/days", "batch_id=")
    found = [path for path in (_last_attempt(spark, f"{store}/days/{name}") for name in batches) if path]
    if not found:
        return spark.createDataFrame([], f"{STORED_DDL}, batch_id BIGINT")
    return (spark.read.schema(f"{STORED_DDL}, batch_id BIGINT").option("basePath", f"{store}/days")
            .parquet(*found))


def _one_per_day(days: DataFrame, pick) -> DataFrame:
    return (days.groupBy("date").agg(pick(F.struct("units", "lines"), "batch_id").alias("_day"))
            .select("date", "_day.*").orderBy("date"))


def published_days(spark: SparkSession, store: str) -> DataFrame:
    """Latest published figures per day, final or not (one row per day)."""
    return _one_per_day(_stored_days(spark, store), F.max_by)


def final_days(spark: SparkSession, store: str) -> DataFrame:
    """Days emitted once their lateness limit had passed, with the figures of that moment."""
    return _one_per_day(_stored_days(spark, store).where("final"), F.min_by)
