"""Forecasting next month's daily units per category.

A seasonal model fitted per category name on daily units (days without sales count 0):

    forecast(day) = level x weekday factor x month factor

``level`` is the category's mean daily units, the weekday factor the mean on that weekday
over the level, and the month factor the mean in that calendar month over the level (so
December's peak carries into a December forecast).  A month the history does not cover
gets factor 1.  All fitting runs on per-(category, day) totals, a table bounded by the
calendar, not by the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.model import Shop
from shoplens.operators.lines import dated_tickets, shop_lines


def daily_units_by_category(shop: Shop, until: _dt.date | None = None) -> DataFrame:
    """Units per (category name, day) over every calendar day of the history (up to and
    including ``until`` when given), 0 when nothing sold."""
    lines = shop_lines(shop, "sale_id", "product_id", "quantity")
    products = shop.products.select(F.col("id").alias("product_id"), "category_id")
    categories = shop.categories.select(F.col("id").alias("category_id"),
                                        F.col("name").alias("category"))
    tickets = dated_tickets(shop.tickets)
    if until is not None:
        tickets = tickets.where(F.col("date") <= F.lit(until))
    daily = (lines.join(tickets, "sale_id")
             .groupBy("date", "product_id").agg(F.sum("quantity").alias("_q"))
             .join(products, "product_id").join(categories, "category_id")
             .groupBy("category", "date")
             .agg(F.coalesce(F.sum("_q"), F.lit(0)).alias("units")))
    lo = daily.agg(F.min("date")).scalar()
    hi = daily.agg(F.max("date")).scalar()
    calendar = (daily.select("category").distinct()
                .select("category", F.explode(F.sequence(lo, hi)).alias("date")))
    return (calendar.join(daily, ["category", "date"], "left")
            .select("category", "date", F.coalesce("units", F.lit(0)).cast("double")
                    .alias("units")))


def forecast_daily_units(shop: Shop, until: _dt.date | None = None) -> DataFrame:
    """Daily forecast for the calendar month after the last sale day (of the history up
    to ``until`` when given), per category: category, date, level, weekday_factor,
    month_factor, forecast_units."""
    history = daily_units_by_category(shop, until)
    level = history.groupBy("category").agg(F.avg("units").alias("level"))
    weekday = (history.groupBy("category", F.dayofweek("date").alias("_dow"))
               .agg(F.avg("units").alias("_w")))
    month = (history.groupBy("category", F.month("date").alias("_moy"))
             .agg(F.avg("units").alias("_m")))
    start = F.add_months(F.trunc(history.agg(F.max("date")).scalar(), "month"), 1)
    days = level.select("category", "level",
                        F.explode(F.sequence(start, F.last_day(start))).alias("date"))
    rows = (days.withColumn("_dow", F.dayofweek("date")).withColumn("_moy", F.month("date"))
            .join(weekday, ["category", "_dow"], "left")
            .join(month, ["category", "_moy"], "left"))
    wf = F.coalesce(F.try_divide(F.col("_w"), F.col("level")), F.lit(1.0))
    mf = F.coalesce(F.try_divide(F.col("_m"), F.col("level")), F.lit(1.0))
    return (rows.select("category", "date", "level", wf.alias("weekday_factor"),
                        mf.alias("month_factor"),
                        (F.col("level") * wf * mf).alias("forecast_units"))
            .orderBy("category", "date"))
