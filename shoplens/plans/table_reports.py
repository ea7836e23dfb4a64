"""Sales reports over the relational tables.

Each report first reduces the fact table (one row per line id, then per product where the
question allows it) and only then joins the catalogue, so the wide joins run on products,
not on lines.  Names are compared exactly, as stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import as_day
from shoplens.functions.money import as_double, line_amount
from shoplens.model import Shop
from shoplens.operators.lines import (dated_tickets, narrow_to_key_range, shop_lines,
                                      units_by_product)


def _category_names(shop: Shop) -> DataFrame:
    return shop.categories.select(F.col("id").alias("category_id"),
                                  F.col("name").alias("category"))


def category_units(shop: Shop) -> DataFrame:
    """Units sold per category name, starting from the lines.

    A line with no known product, or whose product has no known category, falls in the
    group with category NULL.  Categories that never sold are absent.  Unordered.
    """
    per_product = units_by_product(shop_lines(shop, "product_id", "quantity"))
    products = shop.products.select(F.col("id").alias("product_id"), "category_id")
    joined = (per_product.join(products, "product_id", "left")
              .join(_category_names(shop), "category_id", "left"))
    return (joined.groupBy("category")
            .agg(F.sum("units").cast("bigint").alias("total_quantity"))
            .select("total_quantity", "category"))


CATEGORY_UNITS_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, quantity FROM ticket_lines)
SELECT CAST(SUM(l.quantity) AS BIGINT) AS total_quantity, c.name AS category
FROM l
LEFT JOIN products p ON l.product_id = p.id
LEFT JOIN categories c ON p.category_id = c.id
GROUP BY c.name
"""


def product_revenue(shop: Shop) -> DataFrame:
    """Units and revenue per (product name, price); unsold products give 0.

    Ordered by revenue descending with NULL revenue (unknown price) last.
    """
    per_product = units_by_product(shop_lines(shop, "product_id", "quantity"))
    products = shop.products.select(F.col("id").alias("product_id"), "name", "price")
    grouped = (products.join(per_product, "product_id", "left")
               .groupBy("name", "price")
               .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("total_saled")))
    return (grouped.select(
                "name",
                as_double("price").alias("unit_price"),
                "total_saled",
                as_double(line_amount("price", "total_saled")).alias("total_earned"))
            .orderBy(F.col("total_earned").desc_nulls_last(), "name", "unit_price"))


PRODUCT_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, quantity FROM ticket_lines),
u AS (SELECT product_id, SUM(quantity) AS units FROM l GROUP BY product_id),
g AS (
  SELECT p.name, p.price, CAST(COALESCE(SUM(u.units), 0) AS BIGINT) AS total_saled
  FROM products p LEFT JOIN u ON u.product_id = p.id
  GROUP BY p.name, p.price)
SELECT name, CAST(price AS DOUBLE) AS unit_price, total_saled,
       CAST(price * total_saled AS DOUBLE) AS total_earned
FROM g
"""


def sales_on_date(shop: Shop, day: str | _dt.date = "2024-08-10") -> DataFrame:
    """Every line sold on ``day`` with category, product, price and line total.

    Only lines whose product and category both exist are listed.  Ordered by category,
    then line total descending.
    """
    day = as_day(day)
    tickets = (shop.tickets.where(F.col("date") == F.lit(day))
               .select(F.col("id").alias("sale_id")).distinct())
    raw = shop.ticket_lines.select("id", "sale_id", "product_id", "quantity")
    raw = narrow_to_key_range(raw, "sale_id", tickets, "sale_id")
    lines = raw.join(tickets, "sale_id", "left_semi")
    if not shop.lines_unique:
        lines = lines.dropDuplicates(["id"])
    products = shop.products.select(F.col("id").alias("product_id"), "name", "price",
                                    "category_id")
    rows = (lines.join(products, "product_id").join(_category_names(shop), "category_id"))
    return (rows.select(
                "category", "name",
                as_double("price").alias("unit_price"),
                "quantity",
                as_double(line_amount("price", "quantity")).alias("total_price"),
                F.lit(day).alias("date"))
            .orderBy(F.col("category").asc_nulls_last(),
                     F.col("total_price").desc_nulls_last(), "name", "quantity"))


SALES_ON_DATE_SQL = """
WITH t AS (SELECT DISTINCT id FROM tickets WHERE date = DATE '2024-08-10'),
l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines)
SELECT c.name AS category, p.name AS name, CAST(p.price AS DOUBLE) AS unit_price,
       l.quantity, CAST(p.price * l.quantity AS DOUBLE) AS total_price,
       DATE '2024-08-10' AS date
FROM l JOIN t ON l.sale_id = t.id
JOIN products p ON l.product_id = p.id
JOIN categories c ON p.category_id = c.id
"""


def product_sales_in_range(shop: Shop, name: str = "Smart Kettle",
                           start: str | _dt.date = "2024-08-01",
                           end: str | _dt.date = "2024-08-31") -> DataFrame:
    """Every line of the products named ``name`` sold between ``start`` and ``end``.

    All products with that exact name count, whatever their category.  A line of a ticket
    carrying two dates in the range is listed once per date.  The range's ticket ids bound
    the line scan (see ``narrow_to_key_range``).  Ordered by date, then line total
    descending.
    """
    start, end = as_day(start), as_day(end)
    products = (shop.products.where(F.col("name") == F.lit(name))
                .select(F.col("id").alias("product_id"), "name", "price"))
    days = (dated_tickets(shop.tickets).where(F.col("date").between(start, end)))
    lines = shop.ticket_lines.select("id", "sale_id", "product_id", "quantity")
    lines = narrow_to_key_range(lines, "sale_id", days, "sale_id")
    lines = lines.join(products.select("product_id"), "product_id", "left_semi")
    if not shop.lines_unique:
        lines = lines.dropDuplicates(["id"])
    rows = lines.join(products, "product_id").join(days, "sale_id")
    return (rows.select(
                "name",
                as_double("price").alias("unit_price"),
                "quantity",
                as_double(line_amount("price", "quantity")).alias("total_price"),
                "date")
            .orderBy("date", F.col("total_price").desc_nulls_last(), "quantity"))


PRODUCT_SALES_IN_RANGE_SQL = """
WITH t AS (SELECT DISTINCT id, date FROM tickets
           WHERE date BETWEEN DATE '2024-08-01' AND DATE '2024-08-31'),
l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines)
SELECT p.name, CAST(p.price AS DOUBLE) AS unit_price, l.quantity,
       CAST(p.price * l.quantity AS DOUBLE) AS total_price, t.date
FROM products p
JOIN l ON l.product_id = p.id
JOIN t ON l.sale_id = t.id
WHERE p.name = 'Smart Kettle'
"""


def _category_product_units(shop: Shop) -> DataFrame:
    """Every category with its products (NULL product for an empty category) and units."""
    per_product = units_by_product(shop_lines(shop, "product_id", "quantity"))
    products = shop.products.select(F.col("id").alias("product_id"),
                                    F.col("name").alias("product"), "category_id")
    return (_category_names(shop)
            .join(products, "category_id", "left")
            .join(per_product, "product_id", "left"))


def units_rollup(shop: Shop, with_level: bool = False) -> DataFrame:
    """Units per (category name, product name) with category subtotals and a grand total.

    Zeros are included.  As with SQL ROLLUP, a category without products yields both a
    detail and a subtotal row ``(category, NULL, 0)``; both are kept.  The grand total is
    its own global aggregate so that it exists even when every table is empty.
    Ordered by category (NULL last), then units descending.  ``with_level`` adds
    ``level`` ('product', 'category' or 'total') to tell the two kinds of NULL apart.
    """
    base = _category_product_units(shop)
    quantity = F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("quantity")
    levels = (base.rollup("category", "product")
              .agg(quantity, F.grouping_id().alias("_g"))
              .where(F.col("_g") < 3))
    total = base.agg(quantity).select(F.lit(None).cast("string").alias("category"),
                                      F.lit(None).cast("string").alias("product"),
                                      "quantity", F.lit(3).alias("_g"))
    out = (levels.unionByName(total)
           .orderBy(F.col("category").asc_nulls_last(), F.col("quantity").desc(),
                    F.col("product").asc_nulls_first(), F.col("_g")))
    if with_level:
        level = (F.when(F.col("_g") == 0, "product").when(F.col("_g") == 1, "category")
                 .otherwise("total"))
        return out.select("category", "product", "quantity", level.alias("level"))
    return out.drop("_g")


UNITS_ROLLUP_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, quantity FROM ticket_lines),
u AS (SELECT product_id, SUM(quantity) AS units FROM l GROUP BY product_id)
SELECT c.name AS category, p.name AS product,
       CAST(COALESCE(SUM(u.units), 0) AS BIGINT) AS quantity
FROM categories c
LEFT JOIN products p ON c.id = p.category_id
LEFT JOIN u ON p.id = u.product_id
GROUP BY ROLLUP (c.name, p.name)
"""


def units_union(shop: Shop) -> DataFrame:
    """Category-name totals and product-name totals as one deduplicated list.

    Both branches are fed from one per-product aggregate of the lines.  A category and a
    product with the same name and total appear once (set union).  Ordered by units
    descending, then name.
    """
    per_product = units_by_product(shop_lines(shop, "product_id", "quantity"))
    products = shop.products.select(F.col("id").alias("product_id"), "name", "category_id")
    with_units = products.join(per_product, "product_id", "left")
    quantity = F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("quantity")
    by_category = (_category_names(shop)
                   .join(with_units.select("category_id", "units"), "category_id", "left")
                   .groupBy(F.col("category").alias("type")).agg(quantity))
    by_product = with_units.groupBy(F.col("name").alias("type")).agg(quantity)
    return (by_category.unionByName(by_product).distinct()
            .orderBy(F.col("quantity").desc(), F.col("type").asc()))


UNITS_UNION_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, quantity FROM ticket_lines),
u AS (SELECT product_id, SUM(quantity) AS units FROM l GROUP BY product_id)
SELECT c.name AS type, CAST(COALESCE(SUM(u.units), 0) AS BIGINT) AS quantity
FROM categories c
LEFT JOIN products p ON c.id = p.category_id
LEFT JOIN u ON p.id = u.product_id
GROUP BY c.name
UNION
SELECT p.name AS type, CAST(COALESCE(SUM(u.units), 0) AS BIGINT) AS quantity
FROM products p LEFT JOIN u ON p.id = u.product_id
GROUP BY p.name
"""
