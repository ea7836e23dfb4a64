"""Reports over past catalogue prices: lines at the price of their day, and what price changes
and promotions did to sales.

An announced price holds from its day until the product's next one.  Announcements without a
price are ignored, and of several for one day the last (highest id) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import as_double, line_amount
from shoplens.model import Shop
from shoplens.operators.lines import dated_tickets, day_product_totals, shop_lines
from shoplens.session import ensure_checkpoint_dir


def price_periods(history: DataFrame) -> DataFrame:
    """One row per product and price that it held: product_id, valid_from, price, the price and
    start of the period before (old_price, old_from) and of the one after (next_price,
    next_from); NULL where there is none.  The same price announced again continues a period.

    A product has at most one row per calendar day here, so its window stays small.
    """
    days = Window.partitionBy("product_id").orderBy("valid_from")
    daily = (history.where(F.col("price").isNotNull() & F.col("valid_from").isNotNull())
             .groupBy("product_id", "valid_from").agg(F.max_by("price", "id").alias("price")))
    return (daily.withColumn("old_price", F.lag("price").over(days))
            .where(F.col("old_price").isNull() | (F.col("old_price") != F.col("price")))
            .withColumns({"old_from": F.lag("valid_from").over(days),
                          "next_price": F.lead("price").over(days),
                          "next_from": F.lead("valid_from").over(days)}))


def _last_day(shop: Shop):
    """The latest ticket date, as a literal column."""
    return F.lit(shop.tickets.agg(F.max("date")).first()[0]).cast("date")


def lines_at_sale_price(shop: Shop, history: DataFrame) -> DataFrame:
    """Every line with the price that its product had on the sale day; one row per line id and
    distinct ticket date.  The price is NULL for undated lines and before a product's first
    price.

    Periods are cut by month and joined on product and month: a line meets only the few
    periods of its month, and the best seller's lines spread over all months.
    """
    last = _last_day(shop)
    month = lambda day: F.trunc(day, "month")
    end = F.least(F.date_sub("next_from", 1), last)
    prices = (price_periods(history).where(F.col("valid_from") <= last)
              .select(F.col("product_id").alias("_product"), "valid_from", "next_from", "price",
                      F.explode(F.sequence(month("valid_from"), month(end), F.expr("interval 1 month")))
                      .alias("_month")))
    holds = ((F.col("product_id") == F.col("_product")) & (month("date") == F.col("_month"))
             & (F.col("date") >= F.col("valid_from"))
             & (F.col("next_from").isNull() | (F.col("date") < F.col("next_from"))))
    return (shop_lines(shop, "sale_id", "product_id", "quantity")
            .join(dated_tickets(shop.tickets), "sale_id", "left")
            .join(prices, holds, "left")
            .select(F.col("id").alias("line_id"), "sale_id", "date", "product_id", "quantity",
                    as_double("price").alias("sale_price"),
                    as_double(line_amount()).alias("total_price")))


LINES_AT_SALE_PRICE_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL),
h AS (SELECT product_id, valid_from, ARG_MAX(price, id) AS price FROM price_history
      WHERE price IS NOT NULL GROUP BY product_id, valid_from),
d AS (SELECT l.id AS line_id, l.sale_id, t.date, l.product_id, l.quantity
      FROM l LEFT JOIN t ON l.sale_id = t.id)
SELECT d.line_id, d.sale_id, d.date, d.product_id, d.quantity,
       CAST(h.price AS DOUBLE) AS sale_price, CAST(h.price * d.quantity AS DOUBLE) AS total_price
FROM d ASOF LEFT JOIN h ON d.product_id = h.product_id AND d.date >= h.valid_from
"""


def _sold_around(spans: DataFrame, daily: DataFrame) -> DataFrame:
    """``spans`` with the units that the product sold from ``first_day`` to the day before
    ``valid_from`` (units_before) and from then to ``last_day`` (units_after), 0 if none.

    ``daily`` holds totals per product and day, so a product meets at most a calendar of rows.
    """
    sold = daily.select(F.col("product_id").alias("_product"), "date", "units")
    within = ((F.col("product_id") == F.col("_product"))
              & F.col("date").between(F.col("first_day"), F.col("last_day")))
    units = lambda side: F.coalesce(F.sum(F.when(side, F.col("units"))), F.lit(0)).cast("bigint")
    return (spans.join(sold, within, "left").groupBy(*spans.columns)
            .agg(units(F.col("date") < F.col("valid_from")).alias("units_before"),
                 units(F.col("date") >= F.col("valid_from")).alias("units_after")))


def _sold_before_each_day(shop: Shop, daily: DataFrame) -> DataFrame:
    """(day, sold): the whole shop's units before each day, from the first ticket date to the day
    after the last.  One row per calendar day, so one task can add them up."""
    days = (shop.tickets.agg(F.min("date").alias("a"), F.max("date").alias("b"))
            .select(F.explode(F.sequence("a", F.date_add("b", 1))).alias("day")))
    totals = daily.groupBy(F.col("date").alias("day")).agg(F.sum("units").alias("units"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.join(totals, "day", "left").select(
        "day", F.coalesce(F.sum("units").over(before), F.lit(0)).alias("sold"))


def price_change_uplift(shop: Shop, history: DataFrame, days: int = 28) -> DataFrame:
    """Units a day after each price change over units a day before it, for the product and, on the
    same days, for the whole shop.

    Up to ``days`` days count on either side, fewer if a price held for less; none after the
    latest ticket date.  A ratio is NULL if nothing was sold before the change.
    """
    last = _last_day(shop)
    end = F.least(F.date_sub("next_from", 1), last)
    spans = (price_periods(history)
             .where(F.col("old_price").isNotNull() & (F.col("valid_from") <= last))
             .select("product_id", "valid_from", "old_price", "price",
                     F.least(F.lit(days), F.date_diff("valid_from", "old_from")).alias("days_before"),
                     F.least(F.lit(days), F.date_diff(end, "valid_from") + 1).alias("days_after"))
             .withColumns({"first_day": F.expr("date_sub(valid_from, days_before)"),
                           "last_day": F.expr("date_add(valid_from, days_after - 1)")}))
    # Both comparisons read these totals; storing them spares a second pass over the lines.
    ensure_checkpoint_dir(history.sparkSession)
    daily = day_product_totals(shop).checkpoint()
    found = _sold_around(spans, daily)
    calendar = _sold_before_each_day(shop, daily)             # one row per calendar day
    for name, day in (("_first", "first_day"), ("_change", "valid_from"), ("_end", "date_add(last_day, 1)")):
        at = calendar.select(F.col("day").alias("_day"), F.col("sold").alias(name))
        found = found.join(F.broadcast(at), F.expr(day) == F.col("_day"), "left").drop("_day").fillna(0, [name])
    ratio = lambda after, before: F.try_divide(after / F.col("days_after"), before / F.col("days_before"))
    return found.select(
        "product_id", "valid_from", as_double("old_price").alias("old_price"), as_double("price").alias("new_price"),
        "days_before", "days_after", "units_before", "units_after",
        ratio(F.col("units_after"), F.col("units_before")).alias("uplift"),
        ratio(F.col("_end") - F.col("_change"), F.col("_change") - F.col("_first")).alias("shop_uplift"))


PERIODS_SQL = """
WITH h AS (SELECT product_id, valid_from, ARG_MAX(price, id) AS price FROM price_history
           WHERE price IS NOT NULL GROUP BY product_id, valid_from),
c AS (SELECT *, LAG(price) OVER w AS old_price FROM h
      WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)),
p AS (SELECT *, LAG(valid_from) OVER w AS old_from, LEAD(valid_from) OVER w AS next_from,
             LEAD(price) OVER w AS next_price
      FROM c WHERE old_price IS DISTINCT FROM price
      WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)),
l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL),
d AS (SELECT t.date, l.product_id, SUM(l.quantity) AS units FROM l JOIN t ON l.sale_id = t.id
      GROUP BY t.date, l.product_id),
s AS (SELECT date, SUM(units) AS units FROM d GROUP BY date),
z AS (SELECT MAX(date) AS last FROM tickets)
"""

PRICE_CHANGE_UPLIFT_SQL = PERIODS_SQL + """
, x AS (SELECT product_id, valid_from, old_price, price,
               CAST(LEAST(28, valid_from - old_from) AS INT) AS nb,
               CAST(LEAST(28, LEAST(COALESCE(next_from - 1, last), last) - valid_from + 1) AS INT) AS na
        FROM p, z WHERE old_from IS NOT NULL AND valid_from <= last),
u AS (SELECT x.*, (SELECT COALESCE(SUM(units), 0) FROM d WHERE d.product_id = x.product_id
                   AND date >= valid_from - nb AND date < valid_from) AS ub,
             (SELECT COALESCE(SUM(units), 0) FROM d WHERE d.product_id = x.product_id
              AND date >= valid_from AND date < valid_from + na) AS ua,
             (SELECT COALESCE(SUM(units), 0) FROM s
              WHERE date >= valid_from - nb AND date < valid_from) AS sb,
             (SELECT COALESCE(SUM(units), 0) FROM s
              WHERE date >= valid_from AND date < valid_from + na) AS sa
      FROM x)
SELECT product_id, valid_from, CAST(old_price AS DOUBLE) AS old_price,
       CAST(price AS DOUBLE) AS new_price, nb AS days_before, na AS days_after,
       ub AS units_before, ua AS units_after, (ua / na) / NULLIF(ub / nb, 0) AS uplift,
       (sa / na) / NULLIF(sb / nb, 0) AS shop_uplift
FROM u
"""


def promotion_payoff(shop: Shop, history: DataFrame, max_days: int = 28) -> DataFrame:
    """Units and revenue of each finished promotion against equally many days before it.

    A promotion is a lower price that held for at most ``max_days`` days and was followed by one
    no lower than the price before it.
    """
    length = F.date_diff("next_from", "valid_from")
    spans = (price_periods(history)
             .where((F.col("price") < F.col("old_price")) & (F.col("next_price") >= F.col("old_price"))
                    & (length <= max_days) & (F.date_sub("next_from", 1) <= _last_day(shop)))
             .select("product_id", "valid_from", "old_price", "price",
                     F.date_sub("valid_from", length).alias("first_day"),
                     F.date_sub("next_from", 1).alias("last_day")))
    earned = line_amount("price", "units_after") - line_amount("old_price", "units_before")
    return _sold_around(spans, day_product_totals(shop)).select(
        "product_id", F.col("valid_from").alias("start_date"), F.col("last_day").alias("end_date"),
        as_double("old_price").alias("regular_price"), as_double("price").alias("promo_price"),
        F.col("units_after").alias("units"), F.col("units_before").alias("base_units"),
        (F.col("units_after") - F.col("units_before")).alias("extra_units"),
        as_double(earned).alias("extra_revenue"))


PROMOTION_PAYOFF_SQL = PERIODS_SQL + """
, x AS (SELECT p.*, CAST(next_from - valid_from AS INT) AS n FROM p, z
        WHERE price < old_price AND next_price >= old_price AND next_from - valid_from <= 28
          AND next_from - 1 <= last),
u AS (SELECT x.*, (SELECT COALESCE(SUM(units), 0) FROM d WHERE d.product_id = x.product_id
                   AND date >= valid_from AND date < next_from) AS units,
             (SELECT COALESCE(SUM(units), 0) FROM d WHERE d.product_id = x.product_id
              AND date >= valid_from - n AND date < valid_from) AS base
      FROM x)
SELECT product_id, valid_from AS start_date, next_from - 1 AS end_date,
       CAST(old_price AS DOUBLE) AS regular_price, CAST(price AS DOUBLE) AS promo_price,
       units, base AS base_units, units - base AS extra_units,
       CAST(units * price - base * old_price AS DOUBLE) AS extra_revenue
FROM u
"""
