"""Continuously merge the line feed into the stored line table, exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.streaming.batches import committed_rows, month_name, start_batches, write_batch

LINES_DDL = ("id BIGINT, sale_id BIGINT, product_id BIGINT, quantity INT, "
             "recorded_at TIMESTAMP_NTZ")


def _moment(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _merge_batch(store: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        arrival = F.col("recorded_at")
        found = batch.groupBy(month_name(arrival)).agg(F.min(arrival), F.max(arrival)).collect()
        months = {r[0] for r in found}
        times = sorted(time for r in found for time in r[1:] if time)
        within = arrival.between(_moment(times[0]), _moment(times[-1])) if times else F.lit(False)
        incoming = (batch.select("id", "sale_id", "product_id", "quantity", "recorded_at")
                    .dropDuplicates(["id"]))
        # Copies of a line are identical, so a stored one arrived within the batch's own time
        # span.  Earlier batches only: a replay of this batch recomputes the same rows.
        stored = (committed_rows(batch.sparkSession, f"{store}/lines", LINES_DDL, months, before=batch_id)
                  .where(arrival.isNull() | within))
        write_batch(incoming.join(stored.select("id"), "id", "left_anti"), f"{store}/lines", batch_id,
                    arrival, months)
    return merge


def stream_merge_ticket_lines(spark: SparkSession, feed: DataFrame, store: str,
                              checkpoint: str, available_now: bool = True):
    """Start merging ``feed`` into ``<store>/lines`` (keyed by id, never storing an id
    twice).  Returns the streaming query; with ``available_now`` it stops once the
    available input is merged."""
    return start_batches(feed, _merge_batch(store), checkpoint, available_now)


def merged_lines(spark: SparkSession, store: str) -> DataFrame:
    return committed_rows(spark, f"{store}/lines", LINES_DDL)


STREAM_MERGE_TICKET_LINES_SQL = """
SELECT DISTINCT id, sale_id, product_id, quantity, recorded_at FROM ticket_lines
"""
