"""A line store clustered by sale month, so that reports on a day or a month read little of it.

Lines carry no date of their own: their ticket has it.  It is looked up once, when lines are
stored, and decides the folder.  A report on one day then opens one month's folder, whatever ids
the tickets of that day have.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import as_day
from shoplens.model import TICKET_LINES_DDL, Shop
from shoplens.operators.lines import shop_lines
from shoplens.plans import table_reports
from shoplens.plans.repairs import latest_shop, repair_shop
from shoplens.sources import commits
from shoplens.sources.tables import new_stamp

STORED = f"{TICKET_LINES_DDL}, date DATE, load STRING, month DATE"


def store_by_month(spark: SparkSession, shop: Shop, store: str, strict: bool = True) -> None:
    """Add the shop's lines to ``store``, one row per line and date of its ticket.

    A ``strict`` load must find the ticket of every line that names one.  Lines without are
    counted while the rows are written, and a load that has any raises ValueError and never
    shows.  Lines that name no ticket, or one without a date, lie in a folder of their own.
    """
    days = shop.tickets.select(F.col("id").alias("sale_id"), "date", F.lit(True).alias("known")).distinct()
    rows = (shop_lines(shop, "sale_id", "product_id", "quantity", "recorded_at").join(days, "sale_id", "left")
            .withColumn("month", F.trunc("date", "month")).repartitionByRange("month", "id"))
    found = Observation()
    lost = F.count_if(F.col("sale_id").isNotNull() & F.col("known").isNull())
    load = new_stamp()
    (rows.observe(found, lost.alias("lost"))
     .select("id", "sale_id", "product_id", "quantity", "recorded_at", "date", "month")
     .write.partitionBy("month").parquet(f"{store}/lines/load={load}"))
    if strict and found.get["lost"]:
        raise ValueError(f"{found.get['lost']} lines name a ticket that does not exist")
    version = len(commits.entries(spark, f"{store}/log"))
    while not commits.enter(spark, f"{store}/log", version := version + 1, {"load": load}):
        pass


def lines_sold(spark: SparkSession, store: str, first: date | str, last: date | str) -> DataFrame:
    """Stored lines whose ticket is dated ``first`` to ``last``, read from the months between."""
    first, last = as_day(first), as_day(last)
    paths = [f"{store}/lines/load={e['load']}" for e in commits.entries(spark, f"{store}/log")]
    if not paths:
        return spark.createDataFrame([], TICKET_LINES_DDL)
    return (spark.read.schema(STORED).option("basePath", f"{store}/lines").parquet(*paths)
            .where(F.col("month").between(F.lit(first.replace(day=1)), F.lit(last)) & F.col("date").between(F.lit(first), F.lit(last)))
            .select("id", "sale_id", "product_id", "quantity", "recorded_at"))


def stored_day_sales(spark: SparkSession, shop: Shop, store: str, day: str = "2024-08-10") -> DataFrame:
    """Repair a raw shop, store its lines by sale month, and report one day from the store."""
    repair_shop(spark, shop, f"{store}/repaired")
    fixed = latest_shop(spark, f"{store}/repaired")
    store_by_month(spark, fixed, store)
    return table_reports.sales_on_date(fixed.with_lines(lines_sold(spark, store, day, day), unique=False), day)
