"""Planning stock from past sales: when to reorder, and when a product was probably missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.model import Shop
from shoplens.operators.lines import day_product_totals, small_tasks


def suspected_stockouts(shop: Shop, least_lines: float = 7) -> DataFrame:
    """Spans of days without a line of a product in which ``least_lines`` or more were to be
    expected, from its share of all lines since its first sale.

    Days are those after a product's first sale up to the latest ticket date; ``ongoing`` marks
    spans that reach it.  A product has at most one row per calendar day here.
    """
    sold = day_product_totals(shop).select("date", "product_id", "lines")
    days = (sold.groupBy("date").agg(F.sum("lines").alias("day_lines"))
            .select("date", "day_lines", F.sum("day_lines").over(Window.orderBy("date")).alias("upto")))
    ends = shop.tickets.agg(F.max("date").alias("latest"))
    total = days.agg(F.max("upto").alias("total"))
    own = Window.partitionBy("product_id")
    by_day = own.orderBy("date")
    before = F.col("upto") - F.col("day_lines")
    # One row per calendar day, and one row: both are bounded.
    gaps = (sold.where(F.col("product_id").isNotNull()).join(F.broadcast(days), "date")
            .withColumns({"latest": F.lit(ends.scalar()), "total": F.lit(total.scalar())})
            .select("product_id", F.date_add("date", 1).alias("first_day"), "latest",
                    F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), "latest").alias("last_day"),
                    (F.coalesce(F.lead(before).over(by_day), "total") - F.col("upto")).alias("missed"),
                    (F.sum("lines").over(own) / (F.col("total") - F.min(before).over(own))).alias("share")))
    return (gaps.withColumn("expected_lines", F.col("share") * F.col("missed"))
            .where((F.col("first_day") <= F.col("last_day")) & (F.col("expected_lines") >= least_lines))
            .select("product_id", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("days"),
                    "expected_lines", (F.col("last_day") == F.col("latest")).alias("ongoing")))


def reorder_levels(shop: Shop, delivery_days: int = 7, service_percent: float = 95) -> DataFrame:
    """Stock of each product that lasts through a delivery time in ``service_percent`` of all
    cases, with the mean and the highest demand.

    A case is any ``delivery_days`` consecutive days between the first and the last ticket date.
    Only cases with a sale are rows; those without count as demand 0.  A shorter period than one
    delivery gives no rows.
    """
    span = shop.tickets.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    cases = 0 if span.first is None else (span.last - span.first).days + 2 - delivery_days
    first = F.lit(span.first).cast("date")
    last_start = F.date_add(first, max(cases, 1) - 1)
    starts = F.sequence(F.greatest(first, F.date_sub("date", delivery_days - 1)), F.least("date", last_start))
    sold = day_product_totals(shop).where(F.col("product_id").isNotNull() & F.lit(cases > 0))
    # A product has at most one row per calendar day, so all of its cases fit in one task.
    demand = (small_tasks(sold, "product_id")
              .select("product_id", F.coalesce("units", F.lit(0)).alias("units"), F.explode(starts).alias("start"))
              .groupBy("product_id", "start").agg(F.sum("units").alias("demand")))
    own = Window.partitionBy("product_id")
    idle = F.lit(cases) - F.count("*").over(own)
    covered = idle + F.count("*").over(own.orderBy("demand"))
    needed = service_percent * cases / 100
    level = F.when(F.first("idle") >= needed, 0).otherwise(F.min(F.when(F.col("covered") >= needed, F.col("demand"))))
    peak = F.max(F.struct("demand", (-F.datediff("start", first)).alias("after")))
    return (demand.withColumns({"idle": idle, "covered": covered}).groupBy("product_id")
            .agg(level.cast("bigint").alias("reorder_level"), (F.sum("demand") / cases if cases > 0 else F.lit(0.0)).alias("mean_demand"),
                 peak.alias("peak"))
            .select("product_id", "reorder_level", "mean_demand", F.col("peak.demand").alias("peak_demand"),
                    F.when(F.col("peak.demand") == 0, first).otherwise(F.date_sub(first, F.col("peak.after"))).alias("peak_start")))


_SOLD_SQL = """
WITH sold AS (
  SELECT t.date, l.product_id, COUNT(*) AS lines, COALESCE(SUM(l.quantity), 0) AS units
  FROM (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines) l
  JOIN (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL) t ON l.sale_id = t.id GROUP BY 1, 2),
span AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM tickets)
"""

SUSPECTED_STOCKOUTS_SQL = _SOLD_SQL + """,
p AS (SELECT product_id, MIN(date) AS since, SUM(lines) AS own FROM sold WHERE product_id IS NOT NULL GROUP BY 1),
g AS (SELECT product_id, date + 1 AS first_day,
             COALESCE(LEAD(date) OVER (PARTITION BY product_id ORDER BY date) - 1, hi) AS last_day, hi
      FROM sold, span WHERE product_id IS NOT NULL),
e AS (SELECT g.*, own * COALESCE((SELECT SUM(lines) FROM sold WHERE date BETWEEN first_day AND last_day), 0)
                  / (SELECT SUM(lines) FROM sold WHERE date >= since) AS expected
      FROM g JOIN p USING (product_id) WHERE first_day <= last_day)
SELECT product_id, first_day, last_day, (last_day - first_day + 1)::INTEGER AS days, expected::DOUBLE AS expected_lines,
       last_day = hi AS ongoing
FROM e WHERE expected >= 7
"""

REORDER_LEVELS_SQL = _SOLD_SQL + """,
s AS (SELECT UNNEST(generate_series(lo, hi - 6, INTERVAL 1 DAY))::DATE AS start FROM span),
d AS (SELECT p.product_id, s.start, COALESCE(SUM(units), 0)::BIGINT AS demand
      FROM (SELECT DISTINCT product_id FROM sold WHERE product_id IS NOT NULL) p CROSS JOIN s
      LEFT JOIN sold ON sold.product_id = p.product_id AND sold.date BETWEEN s.start AND s.start + 6 GROUP BY 1, 2)
SELECT product_id, list_sort(list(demand))[CEIL(0.95 * COUNT(*))::INTEGER] AS reorder_level, AVG(demand) AS mean_demand,
       MAX(demand) AS peak_demand, ARG_MIN(start, (-demand, start)) AS peak_start
FROM d GROUP BY 1
"""
