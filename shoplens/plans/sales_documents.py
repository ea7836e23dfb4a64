"""Sales documents that are kept up to date as lines arrive.

A document holds one product's sales of one calendar month.  A batch of lines writes new versions
of the documents that get a sale, and of no others; the log of the store says which batches count.
How many sales a product had in earlier months is worked out when documents are read, so a late
line does not touch the months after it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.model import Shop
from shoplens.operators.lines import dated_tickets, distinct_lines
from shoplens.sources import commits
from shoplens.sources.tables import child_dirs, new_stamp

#: Sales as stored, in their order within a document.
SALE = "struct<date: date, line_id: bigint, ticket: bigint, quantity: int, arrived: date>"
STORED = f"product_id BIGINT, version BIGINT, sales ARRAY<{SALE}>, load STRING, month DATE"
DAYS_PER_BATCH = 92


def _versions(spark: SparkSession, store: str, loads: list[dict], months: set[str] | None = None) -> DataFrame:
    """All stored versions of the documents, of ``months`` only if they are given."""
    paths = [f"{store}/documents/load={e['load']}/month={m}" for e in loads for m in e["months"]
             if months is None or m in months]
    if not paths:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).option("basePath", f"{store}/documents").parquet(*paths)


def add_lines(spark: SparkSession, shop: Shop, store: str) -> None:
    """Add the shop's lines to the documents of ``store``.

    A line that a document already holds is not added again, so a batch may be repeated or
    overlap others.  The new versions count once the batch is in the log; if another batch gets
    there first, this one is worked out again on top of it.
    """
    lines = distinct_lines(shop.ticket_lines, "sale_id", "product_id", "quantity", "recorded_at")
    known = shop.products.select(F.col("id").alias("product_id")).distinct()
    sale = F.struct("date", F.col("id").alias("line_id"), F.col("sale_id").alias("ticket"), "quantity",
                    F.to_date("recorded_at").alias("arrived"))
    fresh = (lines.join(dated_tickets(shop.tickets), "sale_id").join(known, "product_id", "left_semi")
             .select("product_id", F.trunc("date", "month").alias("month"), sale.alias("sale"), F.lit(False).alias("held"))
             .persist(StorageLevel.DISK_ONLY))
    key = ["month", "product_id"]
    try:
        while True:
            loads = commits.entries(spark, f"{store}/log")
            # The calendar bounds the number of months.
            months = {str(r.month) for r in fresh.select("month").distinct().collect()} if loads else None
            old = _versions(spark, store, loads, months)
            newest = old.groupBy(*key).agg(F.max("version").alias("version"))
            held = (old.join(newest, [*key, "version"], "left_semi")
                    .select("product_id", "month", F.explode("sales").alias("sale"), F.lit(True).alias("held")))
            # Sales are compared as rows: the time taken grows with a document, not with its square.
            changed = (fresh.unionByName(held).repartitionByRange(*key)
                       .groupBy(*key, "sale").agg(F.max("held").alias("held"))
                       .groupBy(*key).agg(F.sort_array(F.collect_list("sale")).alias("sales"), F.min("held").alias("held"))
                       .where(~F.col("held"))
                       .select("product_id", F.lit(len(loads) + 1).cast("bigint").alias("version"), "sales", "month"))
            load = new_stamp()
            path = f"{store}/documents/load={load}"
            changed.write.partitionBy("month").parquet(path)
            touched = [name.removeprefix("month=") for name in child_dirs(spark, path, "month=")]
            if not touched or commits.enter(spark, f"{store}/log", len(loads) + 1, {"load": load, "months": touched}):
                return
    finally:
        fresh.unpersist()


def sales_documents(spark: SparkSession, store: str) -> DataFrame:
    """(product_id, month, sales_before, sales, updated_on) of every document.

    ``seq`` numbers a document's sales from 1 by date and line id, ``sales_before`` counts the
    product's sales in earlier months, and ``updated_on`` is the last day on which a line of the
    document arrived.
    """
    earlier = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    numbered = F.transform("sales", lambda s, i: F.struct((i + 1).alias("seq"), s["ticket"].alias("ticket"),
                                                          s["date"].alias("date"), s["quantity"].alias("quantity")))
    stored = _versions(spark, store, commits.entries(spark, f"{store}/log"))
    # Sales are counted apart from the documents, so that no task holds all documents of a product.
    newest = (stored.select("product_id", "month", "version", F.size("sales.line_id").alias("n"))
              .groupBy("product_id", "month").agg(F.max("version").alias("version"), F.max_by("n", "version").alias("n"))
              .select("product_id", "month", "version",
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("bigint").alias("sales_before")))
    return stored.join(newest, ["product_id", "month", "version"]).select(
        "product_id", "month", "sales_before", numbered.alias("sales"),
        F.array_max(F.transform("sales", lambda s: s["arrived"])).alias("updated_on"))


def maintain_sales_documents(spark: SparkSession, shop: Shop, store: str, days: int = DAYS_PER_BATCH) -> DataFrame:
    """Add the shop's lines in batches of ``days`` days of arrival, and return all documents."""
    arrived = F.to_date("recorded_at")
    span = shop.ticket_lines.agg(F.min(arrived).alias("first"), F.max(arrived).alias("last")).first()
    day: date | None = span.first
    while day is not None and day <= span.last:
        end = day + timedelta(days=days)
        batch = shop.ticket_lines.where((F.col("recorded_at") >= F.lit(day).cast("timestamp_ntz"))
                                        & (F.col("recorded_at") < F.lit(end).cast("timestamp_ntz")))
        add_lines(spark, shop.with_lines(batch, unique=False), store)
        day = end
    return sales_documents(spark, store)


MAINTAIN_SALES_DOCUMENTS_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity, recorded_at FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL),
s AS (SELECT l.product_id, date_trunc('month', t.date)::DATE AS month, l.id, l.sale_id, t.date, l.quantity,
             l.recorded_at::DATE AS arrived,
             ROW_NUMBER() OVER (PARTITION BY l.product_id, date_trunc('month', t.date) ORDER BY t.date, l.id) AS seq
      FROM l JOIN t ON l.sale_id = t.id WHERE l.product_id IN (SELECT id FROM products)),
d AS (SELECT product_id, month, COUNT(*) AS n, MAX(arrived) AS updated_on,
             list({'seq': seq::INTEGER, 'ticket': sale_id, 'date': date, 'quantity': quantity} ORDER BY seq) AS sales
      FROM s GROUP BY 1, 2)
SELECT product_id, month,
       COALESCE(SUM(n) OVER (PARTITION BY product_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                0)::BIGINT AS sales_before, sales, updated_on
FROM d
"""
