"""Line-level building blocks: one row per line id, dated tickets, per-product totals.

Raw deliveries repeat lines (rows with the same id are identical copies), and a re-sent
ticket may carry two different dates.  Every line-level report therefore starts from
``distinct_lines`` and joins to ``dated_tickets``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.model import Shop
from shoplens.session import shuffle_partitions_for
from shoplens.sources.tables import size_bytes

TASK_BYTES = 8 * 1024 * 1024        # stored bytes per task: well under a million lines


def small_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` to a number of tasks that grows with the files they come from.

    Grouping by the keys then holds as many groups in one task for a large table as for a small
    one.  It suits keys that are nearly unique, which gathering rows before the shuffle cannot
    reduce.  Rows that come from no file are dealt out as the session sets.
    """
    size = sum(size_bytes(rows.sparkSession, unquote(path)) for path in rows.inputFiles())
    return rows.repartition(*([shuffle_partitions_for(size, TASK_BYTES)] if size else []), *keys)


def distinct_lines(lines: DataFrame, *columns: str, unique: bool = False) -> DataFrame:
    """One row per line id, keeping ``id`` and ``columns``.

    Copies of a line are identical, so deduplicating on ``id`` alone is exact.  Only the
    named columns are shuffled (Catalyst prunes the scan to them).  Few lines have copies, so
    they are dealt out to small tasks first instead of being gathered where they are read.
    ``unique=True`` skips the shuffle for stores that already hold one row per id.
    """
    cols = ["id", *[c for c in columns if c != "id"]]
    projected = lines.select(*cols)
    return projected if unique else small_tasks(projected, "id").dropDuplicates(["id"])


def shop_lines(shop: Shop, *columns: str) -> DataFrame:
    """``distinct_lines`` over the shop's line table."""
    return distinct_lines(shop.ticket_lines, *columns, unique=shop.lines_unique)


def dated_tickets(tickets: DataFrame, alias: str = "sale_id") -> DataFrame:
    """One row per (ticket id, distinct non-null date); exact repeats collapse."""
    return (tickets.where(F.col("date").isNotNull())
            .select(F.col("id").alias(alias), "date")
            .distinct())


def units_by_product(lines: DataFrame) -> DataFrame:
    """Per product id (NULL included): ``units`` = SUM of non-null quantities (NULL if none).

    Aggregating the fact table before joining the catalogue shrinks the join input from
    lines to products; the partial aggregate also absorbs the best seller's skew.
    """
    return lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))


def day_product_totals(shop: Shop) -> DataFrame:
    """Per (date, product id, NULL included): distinct lines and summed quantity, over dated
    lines.  A line whose ticket has two dates counts on both."""
    lines = small_tasks(shop_lines(shop, "sale_id", "product_id", "quantity"), "sale_id")
    return (lines.join(dated_tickets(shop.tickets), "sale_id")
            .groupBy("date", "product_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))


def narrow_to_key_range(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Add ``column BETWEEN min(keys) AND max(keys)`` to ``df``.

    The bound is one tiny aggregate over the (already filtered) key side.  It is a pure
    superset filter, so results never change, but it reaches the Parquet reader as a pushed
    filter and lets it skip row groups whose statistics fall outside the range: for a day
    of tickets, whose ids are clustered, that skips nearly all of the fact table.
    """
    bounds = keys.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.where(F.lit(False))
    return df.where(F.col(column).between(bounds["lo"], bounds["hi"]))
