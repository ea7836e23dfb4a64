"""Reports that explain why two correct-looking figures differ: tables against documents, in
general and entry by entry, and a month's first figures against its later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_day
from shoplens.functions.money import as_double, line_amount
from shoplens.model import Shop
from shoplens.operators.lines import dated_tickets, shop_lines, small_tasks
from shoplens.plans.doc_reports import CatalogDoc


def document_conversion_audit(shop: Shop) -> DataFrame:
    """What becomes of every line when the tables turn into documents keyed by name.

    Each distinct line has the first outcome that applies: no_product, no_category, no_ticket
    (none, or one without a date), overwritten (a product with a higher id has the same
    category name and name, and replaces this one) or kept.  The lines are totalled per product
    before they meet the catalogue.
    """
    dated = dated_tickets(shop.tickets).select("sale_id").distinct().withColumn("dated", F.lit(True))
    totals = (shop_lines(shop, "sale_id", "product_id", "quantity").join(dated, "sale_id", "left")
              .groupBy("product_id", "dated")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))
    categories = shop.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    products = (shop.products.select("id", "name", "price", "category_id")
                .join(categories, "category_id", "left"))
    kept = (products.where(F.col("category").isNotNull()).groupBy("category", "name")
            .agg(F.max("id").alias("id")).select("id", F.lit(True).alias("kept")))
    rows = totals.join(products.join(kept, "id", "left").withColumnRenamed("id", "_known"),
                       F.col("product_id") == F.col("_known"), "left")
    outcome = (F.when(F.col("_known").isNull(), "no_product").when(F.col("category").isNull(), "no_category")
               .when(F.col("dated").isNull(), "no_ticket").when(F.col("kept").isNull(), "overwritten")
               .otherwise("kept"))
    return (rows.groupBy(outcome.alias("outcome"), "category")
            .agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
                 as_double(F.coalesce(F.sum(line_amount("price", "units")), F.lit(0))).alias("revenue")))


DOCUMENT_CONVERSION_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines),
k AS (SELECT MAX(p.id) AS id FROM products p JOIN categories c ON c.id = p.category_id
      GROUP BY c.name, p.name),
o AS (SELECT l.quantity, p.price, c.name AS category,
             CASE WHEN p.id IS NULL THEN 'no_product' WHEN c.id IS NULL THEN 'no_category'
                  WHEN l.sale_id IS NULL OR l.sale_id NOT IN (SELECT id FROM tickets WHERE date IS NOT NULL)
                  THEN 'no_ticket'
                  WHEN p.id NOT IN (SELECT id FROM k) THEN 'overwritten' ELSE 'kept' END AS outcome
      FROM l LEFT JOIN products p ON p.id = l.product_id LEFT JOIN categories c ON c.id = p.category_id)
SELECT outcome, category, COUNT(*) AS lines, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(price * quantity), 0) AS DOUBLE) AS revenue
FROM o GROUP BY outcome, category
"""


def month_close_restatement(shop: Shop, close_days: int = 5) -> DataFrame:
    """Each month's units and revenue per category name when its books closed and now.

    Books close ``close_days`` days after the midnight that ends the month; a line recorded then
    or afterwards is late.  Lines without a date, product or category are left out.
    """
    closes = F.date_add(F.add_months("month", 1), close_days).cast("timestamp_ntz")
    totals = (shop_lines(shop, "sale_id", "product_id", "quantity", "recorded_at")
              .join(dated_tickets(shop.tickets), "sale_id")
              .withColumn("month", F.trunc("date", "month"))
              .groupBy("product_id", "month", (F.col("recorded_at") >= closes).alias("late"))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))
    rows = (totals.join(shop.products.select(F.col("id").alias("product_id"), "price", "category_id"), "product_id")
            .join(shop.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")),
                  "category_id")
            .withColumn("revenue", line_amount("price", "units")))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    in_time = lambda name: F.when(~F.col("late"), F.col(name))
    return (rows.groupBy("month", "category")
            .agg(total(in_time("units")).alias("closed_units"), total("units").alias("units"),
                 total(in_time("revenue")).alias("_closed"), total("revenue").alias("_all"),
                 total(F.when(F.col("late"), F.col("lines"))).alias("late_lines"))
            .select("month", "category", "closed_units", "units", as_double("_closed").alias("closed_revenue"),
                    as_double("_all").alias("revenue"),
                    as_double(F.col("_all") - F.col("_closed")).alias("revenue_change"), "late_lines"))


MONTH_CLOSE_RESTATEMENT_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity, recorded_at FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL),
r AS (SELECT CAST(DATE_TRUNC('month', t.date) AS DATE) AS month, c.name AS category, l.quantity,
             p.price * l.quantity AS amount,
             l.recorded_at >= DATE_TRUNC('month', t.date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS late
      FROM l JOIN t ON l.sale_id = t.id JOIN products p ON l.product_id = p.id
      JOIN categories c ON p.category_id = c.id)
SELECT month, category, CAST(COALESCE(SUM(quantity) FILTER (NOT late), 0) AS BIGINT) AS closed_units,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(amount) FILTER (NOT late), 0) AS DOUBLE) AS closed_revenue,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS revenue,
       CAST(COALESCE(SUM(amount) FILTER (late), 0) AS DOUBLE) AS revenue_change,
       COUNT(*) FILTER (late) AS late_lines
FROM r GROUP BY month, category
"""


def reconcile_stores(shop: Shop, doc: CatalogDoc) -> DataFrame:
    """What the tables and the documents hold differently, per category name and product name.

    Of products that share both names the one with the highest id counts, as it does when the
    tables are turned into documents.  A sale is a ticket, a date and a quantity; equal sales are
    matched one to one, so ``missing_sales`` (in the tables only) and ``extra_sales`` (in the
    documents only) come from counts per distinct sale, and no product's sales meet in one task.
    """
    names = ["category", "product"]
    sale = ["ticket", "date", "quantity"]
    of_tables, of_documents = F.lit("table"), F.lit("document")
    products = (shop.products.join(shop.categories.select(F.col("id").alias("category_id"),
                                                          F.col("name").alias("category")), "category_id")
                .groupBy("category", F.col("name").alias("product"))
                .agg(F.max_by(F.struct("id", "description", "price"), "id").alias("_kept"))
                .select(*names, F.col("_kept.id").alias("product_id"), "_kept.description",
                        as_double("_kept.price").alias("price")))
    sold = (shop_lines(shop, "sale_id", "product_id", "quantity").join(dated_tickets(shop.tickets), "sale_id")
            .join(products.select("product_id", *names), "product_id")
            .select(*names, F.col("sale_id").alias("ticket"), "date", "quantity", F.lit(1).alias("n")))
    written = doc.sales().select(*names, "ticket", parse_day("date_text").alias("date"), "quantity",
                                 F.lit(-1).alias("n"))
    surplus = small_tasks(sold.unionByName(written), *names, *sale).groupBy(*names, *sale).agg(F.sum("n").alias("n"))
    sales = surplus.groupBy(*names).agg(F.sum(F.greatest("n", F.lit(0))).alias("missing_sales"),
                                        F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("extra_sales"))

    entry = lambda rows, store: rows.select(*names, store.alias("store"), F.struct("price", "description").alias("entry"))
    held = lambda store: F.max(F.when(F.col("store") == store, F.col("entry")))
    rows = (entry(products, of_tables).unionByName(entry(doc.entries(), of_documents))
            .groupBy(*names).agg(held(of_tables).alias("t"), held(of_documents).alias("d"))
            .join(sales, names, "left").fillna(0, ["missing_sales", "extra_sales"]))
    same = F.col("t").eqNullSafe(F.col("d")) & (F.col("missing_sales") == 0) & (F.col("extra_sales") == 0)
    status = (F.when(F.col("d").isNull(), "missing").when(F.col("t").isNull(), "extra")
              .when(same, "same").otherwise("changed"))
    return rows.select(*names, status.alias("status"), F.col("t.price").alias("table_price"),
                       F.col("d.price").alias("document_price"), "missing_sales", "extra_sales")
