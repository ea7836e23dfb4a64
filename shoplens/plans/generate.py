"""Generating a consistent stand-in set of tickets and lines over a given catalogue.

Rows come out in id order without a sort: totals are first split at random over days and
over blocks of tickets, which fixes each one's range of ids, and every block then makes its own
rows.  Only the blocks' counts are shuffled.  All draws are seeded (``functions.draws``), so the
same parameters give the same rows under any partitioning.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.draws import draw, weighted_choice
from shoplens.operators.numbering import number_rows
from shoplens.sources.tables import publish

# Quantity mix of a line: values 1..5 with these relative weights (about 81.8% ones).
QUANTITIES = (1, 2, 3, 4, 5)
QUANTITY_WEIGHTS = (5000, 1000, 100, 10, 1)
YEAR_START = _dt.date(2024, 1, 1)
YEAR_DAYS = 366
BLOCK_ROWS = 20_000         # about as many rows are made from one block
STRETCH = 100_000           # blocks whose line counts are summed up in one task

GENERATED_TICKETS_DDL = "id BIGINT, date DATE"
GENERATED_LINES_DDL = "id BIGINT, sale_id BIGINT, product_id BIGINT, quantity INT"


def generate_tickets(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Tickets 1..n (id, date) in date order, as if each had drawn a day of the year."""
    per_day = np.random.default_rng(seed).multinomial(n, np.full(YEAR_DAYS, 1 / YEAR_DAYS))
    ends = np.cumsum(per_day)
    days = [(YEAR_START + _dt.timedelta(days=i), int(end - count + 1), int(end))
            for i, (count, end) in enumerate(zip(per_day, ends, strict=True)) if count]
    blocks = (spark.createDataFrame(days, "date DATE, first BIGINT, last BIGINT")
              .select("date", "last", F.explode(F.sequence("first", "last", F.lit(BLOCK_ROWS))).alias("first"))
              .repartition("first"))
    until = F.least(F.col("last"), F.col("first") + BLOCK_ROWS - 1)
    return blocks.select(F.explode(F.sequence("first", until)).alias("id"), "date")


def generate_sale_ids(spark: SparkSession, n: int, extra: int, seed: int) -> DataFrame:
    """Lines 0..n+extra-1 (id, sale_id) in ticket order: one for each ticket, and ``extra``
    more for tickets drawn at random."""
    size = max(1, BLOCK_ROWS * n // (n + extra))                    # tickets of a block
    drawn = (spark.range(extra).withColumn("ticket", draw(seed, "ticket", "id") % n)
             .groupBy(F.expr(f"ticket div {size}").alias("block")).agg(F.count("*").alias("more")))
    blocks = (spark.range(-(-n // size)).withColumnRenamed("id", "block")
              .join(drawn, "block", "left").fillna(0, ["more"])
              .withColumn("tickets", F.least(F.lit(size), n - F.col("block") * size))
              .withColumn("stretch", F.expr(f"block div {STRETCH}")))
    rows = F.sum(F.col("tickets") + F.col("more"))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = blocks.groupBy("stretch").agg(rows.alias("rows")).select(
        "stretch", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = (blocks.withColumn("within", F.coalesce(rows.over(inside), F.lit(0)))
              .join(stretches, "stretch").repartition("block"))
    again = F.when(F.col("more") > 0, F.transform(
        F.sequence(F.lit(1), "more"),
        lambda i: draw(seed, "place", F.concat_ws("-", "block", i.cast("string"))) % F.col("tickets")))
    places = F.concat(F.sequence(F.lit(0).cast("bigint"), F.col("tickets") - 1),
                      F.coalesce(again, F.array().cast("array<bigint>")))
    return (placed.select("block", "before", "within", F.posexplode(F.array_sort(places)).alias("at", "place"))
            .select((F.col("before") + F.col("within") + F.col("at")).alias("id"),
                    (F.col("block") * size + F.col("place") + 1).alias("sale_id")))


def generate_shop(products: DataFrame, n_tickets: int = 500, extra_lines: int = 1500,
                  seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Return (tickets, lines).

    Tickets are numbered 1..n in date order, each dated uniformly in 2024.  Every ticket
    gets one line and ``extra_lines`` more go to uniformly drawn tickets; lines are
    numbered 0..n+e-1 in ticket order.  Products are drawn uniformly from the distinct
    catalogue ids, quantities from ``QUANTITIES`` with ``QUANTITY_WEIGHTS``.
    """
    if n_tickets < 1 or extra_lines < 0:
        raise ValueError("need at least one ticket and no negative extra lines")
    spark = products.sparkSession
    catalogue = number_rows(products.select(F.col("id").alias("product_id"))
                            .where(F.col("product_id").isNotNull()).distinct(),
                            ["product_id"], start=0, output="_idx")
    size = catalogue.agg(F.count(F.lit(1))).scalar()
    lines = (generate_sale_ids(spark, n_tickets, extra_lines, seed)
             .withColumn("_idx", draw(seed, "product", "id") % size)
             .withColumn("quantity", weighted_choice(seed, "qty", "id", QUANTITIES,
                                                     QUANTITY_WEIGHTS).cast("int"))
             .join(catalogue, "_idx")
             .select("id", "sale_id", "product_id", "quantity"))
    return generate_tickets(spark, n_tickets, seed), lines


def shop_generate(spark: SparkSession, products: DataFrame, store: str, n_tickets: int = 500,
                  extra_lines: int = 1500, seed: int = 42) -> DataFrame:
    """Write generated ``tickets`` and ``ticket_lines`` under ``store`` (each a new
    version, superseding earlier output) and return the lines with their ticket date:
    line_id, sale_id, product_id, quantity, date."""
    tickets, lines = generate_shop(products, n_tickets, extra_lines, seed)
    tickets_at = publish(tickets, f"{store}/tickets")
    lines_at = publish(lines, f"{store}/ticket_lines")
    stored_tickets = spark.read.schema(GENERATED_TICKETS_DDL).parquet(tickets_at)
    stored_lines = spark.read.schema(GENERATED_LINES_DDL).parquet(lines_at)
    return (stored_lines.join(stored_tickets.withColumnRenamed("id", "sale_id"), "sale_id")
            .select(F.col("id").alias("line_id"), "sale_id", "product_id", "quantity", "date")
            .orderBy("line_id"))
