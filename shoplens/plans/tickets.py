"""Ticket-level jobs: resolving re-sent tickets and numbering tickets in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.numbering import number_rows


def dedupe_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket id: how many copies arrived, its distinct dates, the date when
    exactly one is known, and whether the copies disagree.

    Copies are first collapsed to distinct (id, date) pairs with counts, so the list of
    dates of an id is bounded by its distinct dates, however many copies were sent.
    """
    pairs = tickets.groupBy("id", "date").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = pairs.groupBy("id").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.array_sort(F.collect_list("date")).alias("dates"))
    n_dates = F.size("dates")
    return (per_id.select(
                "id", "copies", "dates",
                F.when(n_dates == 1, F.col("dates")[0]).alias("date"),
                (n_dates >= 2).alias("conflict")))


def number_tickets_globally(tickets: DataFrame) -> DataFrame:
    """Gapless new ids 1..n over the distinct (id, date) pairs, in date order (NULL dates
    last), then id.  Distributed: no single-partition window."""
    pairs = tickets.select("id", "date").distinct()
    numbered = number_rows(pairs, [F.col("date").asc_nulls_last(), F.col("id").asc()],
                           output="new_id")
    return numbered.select("new_id", "id", "date")


NUMBER_TICKETS_GLOBALLY_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date ASC NULLS LAST, id) AS BIGINT) AS new_id, id, date
FROM (SELECT DISTINCT id, date FROM tickets)
"""

DEDUPE_TICKETS_SQL = """
SELECT id, COUNT(*) AS copies,
       COALESCE(LIST_SORT(LIST(DISTINCT date) FILTER (WHERE date IS NOT NULL)), []) AS dates,
       CASE WHEN COUNT(DISTINCT date) = 1 THEN MIN(date) END AS date,
       COUNT(DISTINCT date) >= 2 AS conflict
FROM tickets GROUP BY id
"""
