"""Line-level analytics: enrichment, lateness, baskets, trends and shares.

All reports count a line once per line id and join it to every distinct non-null date of
its ticket.  Where a report only needs totals, lines are first reduced to (date, product)
or (ticket, product) totals so that the catalogue join runs on far fewer rows; money stays
exact (price times summed quantity) until the final cast to DOUBLE.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.money import as_double, line_amount
from shoplens.model import Shop
from shoplens.operators.lines import dated_tickets, day_product_totals, shop_lines, small_tasks
from shoplens.operators.numbering import exact_quantiles
from shoplens.sources.tables import publish


def _products(shop: Shop) -> DataFrame:
    return shop.products.select(F.col("id").alias("product_id"), "name", "price",
                                "category_id")


def _categories(shop: Shop) -> DataFrame:
    return shop.categories.select(F.col("id").alias("category_id"),
                                  F.col("name").alias("category"))


def enrich_lines(shop: Shop) -> DataFrame:
    """Every line with its ticket date(s), product and category, keeping lines that match
    nothing (NULL columns).  One row per line id and distinct ticket date."""
    lines = shop_lines(shop, "sale_id", "product_id", "quantity", "recorded_at")
    rows = (lines.join(dated_tickets(shop.tickets), "sale_id", "left")
            .join(_products(shop), "product_id", "left")
            .join(_categories(shop), "category_id", "left"))
    return rows.select(F.col("id").alias("line_id"), "sale_id", "date", "product_id", "name",
                       as_double("price").alias("price"), "category_id", "category",
                       "quantity", as_double(line_amount()).alias("total_price"),
                       "recorded_at")


ENRICH_LINES_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity, recorded_at FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL)
SELECT l.id AS line_id, l.sale_id, t.date, l.product_id, p.name, CAST(p.price AS DOUBLE) AS price,
       p.category_id, c.name AS category, l.quantity,
       CAST(p.price * l.quantity AS DOUBLE) AS total_price, l.recorded_at
FROM l LEFT JOIN t ON l.sale_id = t.id
LEFT JOIN products p ON l.product_id = p.id
LEFT JOIN categories c ON p.category_id = c.id
"""


def late_arriving_lines(shop: Shop, days: int = 2) -> DataFrame:
    """Lines recorded ``days`` or more whole days after midnight of their sale day."""
    lines = shop_lines(shop, "sale_id", "recorded_at")
    late = F.datediff(F.to_date("recorded_at"), F.col("date"))
    return (lines.join(dated_tickets(shop.tickets), "sale_id")
            .select(F.col("id").alias("line_id"), "sale_id", "date", "recorded_at",
                    late.cast("int").alias("days_late"))
            .where(F.col("days_late") >= F.lit(days)))


LATE_ARRIVING_LINES_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, recorded_at FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL)
SELECT l.id AS line_id, l.sale_id, t.date, l.recorded_at,
       CAST(date_diff('day', t.date, CAST(l.recorded_at AS DATE)) AS INTEGER) AS days_late
FROM l JOIN t ON l.sale_id = t.id
WHERE date_diff('day', t.date, CAST(l.recorded_at AS DATE)) >= 2
"""


def _dated_product_lines(shop: Shop, *columns: str) -> DataFrame:
    lines = shop_lines(shop, "sale_id", "product_id", *columns)
    return (lines.where(F.col("product_id").isNotNull())
            .join(dated_tickets(shop.tickets), "sale_id"))


def product_first_last_sale(shop: Shop) -> DataFrame:
    """First and last sale day, distinct sale days and lines of each product that sold
    (unknown product ids included)."""
    # A line counts on the first of its ticket's dates only, so lines add up over the days.
    days = (shop.tickets.where(F.col("date").isNotNull()).groupBy(F.col("id").alias("sale_id"))
            .agg(F.array_sort(F.collect_set("date")).alias("_dates"))
            .select("sale_id", F.posexplode("_dates").alias("_nth", "date")))
    per_day = (shop_lines(shop, "sale_id", "product_id").where(F.col("product_id").isNotNull())
               .join(days, "sale_id").groupBy("product_id", "date")
               .agg(F.count_if(F.col("_nth") == 0).alias("_lines")))
    return (per_day.groupBy("product_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count("date").alias("sale_days"), F.sum("_lines").alias("lines"))
            .orderBy("product_id"))


PRODUCT_FIRST_LAST_SALE_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id FROM ticket_lines WHERE product_id IS NOT NULL),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL)
SELECT l.product_id, MIN(t.date) AS first_date, MAX(t.date) AS last_date,
       COUNT(DISTINCT t.date) AS sale_days, COUNT(DISTINCT l.id) AS lines
FROM l JOIN t ON l.sale_id = t.id GROUP BY l.product_id
"""


def repeated_product_in_ticket(shop: Shop) -> DataFrame:
    """(ticket, product) pairs listed on two or more distinct lines, with their units."""
    lines = shop_lines(shop, "sale_id", "product_id", "quantity")
    named = lines.where(F.col("sale_id").isNotNull() & F.col("product_id").isNotNull())
    return (small_tasks(named, "sale_id", "product_id").groupBy("sale_id", "product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
            .where(F.col("lines") >= 2))


REPEATED_PRODUCT_IN_TICKET_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines
           WHERE sale_id IS NOT NULL AND product_id IS NOT NULL)
SELECT sale_id, product_id, COUNT(*) AS lines, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units
FROM l GROUP BY sale_id, product_id HAVING COUNT(*) >= 2
"""


def quantity_distribution(shop: Shop) -> DataFrame:
    """How many lines carry each quantity (NULL included) and their share of all lines."""
    counts = (shop_lines(shop, "quantity").groupBy("quantity")
              .agg(F.count(F.lit(1)).alias("lines")))
    total = counts.agg(F.sum("lines")).scalar()
    return (counts.select("quantity", "lines", (F.col("lines") / total).alias("share"))
            .orderBy(F.col("quantity").asc_nulls_last()))


QUANTITY_DISTRIBUTION_SQL = """
WITH l AS (SELECT DISTINCT id, quantity FROM ticket_lines)
SELECT quantity, COUNT(*) AS lines, COUNT(*) / (SELECT COUNT(*) FROM l) AS share
FROM l GROUP BY quantity
"""


def monthly_product_units_change(shop: Shop) -> DataFrame:
    """Units per product and calendar month, from its first to its last month with lines
    (empty months count 0), with the change from the previous month."""
    monthly = (_dated_product_lines(shop, "quantity")
               .groupBy("product_id", F.trunc("date", "month").alias("month"))
               .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    spans = (monthly.groupBy("product_id")
             .agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
             .select("product_id", F.explode(F.sequence(
                 "_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    full = (spans.join(monthly, ["product_id", "month"], "left")
            .withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint")))
    prev = F.lag("units").over(Window.partitionBy("product_id").orderBy("month"))
    return (full.withColumn("prev_units", prev)
            .withColumn("change", F.col("units") - F.col("prev_units"))
            .select("product_id", "month", "units", "prev_units", "change")
            .orderBy("product_id", "month"))


MONTHLY_PRODUCT_UNITS_CHANGE_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines
           WHERE product_id IS NOT NULL),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL),
m AS (SELECT l.product_id, date_trunc('month', t.date)::DATE AS month,
             COALESCE(SUM(l.quantity), 0) AS units
      FROM l JOIN t ON l.sale_id = t.id GROUP BY 1, 2),
s AS (SELECT product_id, UNNEST(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH))::DATE AS month
      FROM m GROUP BY product_id),
f AS (SELECT s.product_id, s.month, CAST(COALESCE(m.units, 0) AS BIGINT) AS units
      FROM s LEFT JOIN m USING (product_id, month))
SELECT product_id, month, units,
       LAG(units) OVER (PARTITION BY product_id ORDER BY month) AS prev_units,
       units - LAG(units) OVER (PARTITION BY product_id ORDER BY month) AS change
FROM f
"""


def _category_day_totals(shop: Shop) -> DataFrame:
    """Per (date, category name): units (0 if none) and exact revenue."""
    rows = (day_product_totals(shop).join(_products(shop), "product_id")
            .join(_categories(shop), "category_id"))
    return (rows.groupBy("date", "category")
            .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum(line_amount("price", "units")), F.lit(0)).alias("revenue")))


def daily_category_units(shop: Shop) -> DataFrame:
    """Units and revenue per sale day and category name (equal names merge)."""
    return (_category_day_totals(shop)
            .select("date", "category", "units", as_double("revenue").alias("revenue"))
            .orderBy("date", "category"))


DAILY_CATEGORY_UNITS_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL)
SELECT t.date, c.name AS category, CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(p.price * l.quantity), 0) AS DOUBLE) AS revenue
FROM l JOIN t ON l.sale_id = t.id JOIN products p ON l.product_id = p.id
JOIN categories c ON p.category_id = c.id
GROUP BY t.date, c.name
"""


def monthly_category_revenue(shop: Shop) -> DataFrame:
    """Monthly units and revenue per category name, with per-category, per-month and
    grand totals; ``level`` is detail, category, month or total."""
    detail = (_category_day_totals(shop)
              .groupBy(F.trunc("date", "month").alias("month"), "category")
              .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    sums = [F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")]
    cube = (detail.cube("month", "category").agg(*sums, F.grouping_id().alias("_g"))
            .where(F.col("_g") < 3))
    total = detail.agg(*sums).select(F.lit(None).cast("date").alias("month"),
                                     F.lit(None).cast("string").alias("category"),
                                     "units", "revenue", F.lit(3).alias("_g"))
    level = (F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "month")
             .when(F.col("_g") == 2, "category").otherwise("total"))
    return (cube.unionByName(total)
            .select(level.alias("level"), "month", "category", "units",
                    as_double("revenue").alias("revenue"))
            .orderBy(F.col("month").asc_nulls_last(), F.col("category").asc_nulls_last()))


MONTHLY_CATEGORY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL),
r AS (SELECT date_trunc('month', t.date)::DATE AS month, c.name AS category, l.quantity,
             p.price * l.quantity AS amount
      FROM l JOIN t ON l.sale_id = t.id JOIN products p ON l.product_id = p.id
      JOIN categories c ON p.category_id = c.id)
SELECT CASE GROUPING(month, category) WHEN 0 THEN 'detail' WHEN 1 THEN 'month'
            WHEN 2 THEN 'category' ELSE 'total' END AS level,
       month, category, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS revenue
FROM r GROUP BY CUBE (month, category)
"""


def ticket_totals(shop: Shop) -> DataFrame:
    """Basket size, units and value per ticket id; ``priced_all`` says every line had a
    known product with price and quantity.  Tickets without lines give 0s and true."""
    prices = shop.products.select(F.col("id").alias("product_id"), "price")
    priced = (shop_lines(shop, "sale_id", "product_id", "quantity")
              .where(F.col("sale_id").isNotNull()).join(prices, "product_id", "left"))
    amount = line_amount("price", "quantity")
    per_ticket = priced.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
        F.sum(amount).alias("_value"), F.count(amount).alias("_priced"))
    ids = shop.tickets.select(F.col("id").alias("ticket_id")).distinct()
    joined = ids.join(per_ticket, ids.ticket_id == per_ticket.sale_id, "left")
    return (joined.select(
                "ticket_id",
                F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines"),
                F.coalesce("_units", F.lit(0)).cast("bigint").alias("units"),
                as_double(F.coalesce("_value", F.lit(0))).alias("value"),
                F.coalesce(F.col("_priced") == F.col("_lines"), F.lit(True)).alias("priced_all")))


TICKET_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines
           WHERE sale_id IS NOT NULL),
x AS (SELECT l.sale_id, COUNT(*) AS lines, SUM(l.quantity) AS units,
             SUM(p.price * l.quantity) AS value,
             COUNT(*) FILTER (WHERE p.price IS NOT NULL AND l.quantity IS NOT NULL) AS priced
      FROM l LEFT JOIN products p ON l.product_id = p.id GROUP BY l.sale_id),
t AS (SELECT DISTINCT id FROM tickets)
SELECT t.id AS ticket_id, COALESCE(x.lines, 0) AS lines,
       CAST(COALESCE(x.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(x.value, 0) AS DOUBLE) AS value,
       COALESCE(x.priced = x.lines, TRUE) AS priced_all
FROM t LEFT JOIN x ON x.sale_id = t.id
"""


def basket_size_histogram(shop: Shop) -> DataFrame:
    """How many tickets have each number of distinct lines (0 included), with shares."""
    per_ticket = (shop_lines(shop, "sale_id").groupBy("sale_id")
                  .agg(F.count(F.lit(1)).alias("_n")))
    ids = shop.tickets.select(F.col("id").alias("sale_id")).distinct()
    sizes = (ids.join(per_ticket, "sale_id", "left")
             .select(F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_lines")))
    hist = sizes.groupBy("n_lines").agg(F.count(F.lit(1)).alias("tickets"))
    total = hist.agg(F.sum("tickets")).scalar()
    return (hist.select("n_lines", "tickets", (F.col("tickets") / total).alias("share"))
            .orderBy("n_lines"))


BASKET_SIZE_HISTOGRAM_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id FROM ticket_lines),
n AS (SELECT sale_id, COUNT(*) AS n FROM l GROUP BY sale_id),
t AS (SELECT DISTINCT id FROM tickets),
s AS (SELECT COALESCE(n.n, 0) AS n_lines FROM t LEFT JOIN n ON n.sale_id = t.id)
SELECT n_lines, COUNT(*) AS tickets, COUNT(*) / (SELECT COUNT(*) FROM t) AS share
FROM s GROUP BY n_lines
"""


def _product_revenue(shop: Shop) -> DataFrame:
    """Per catalogued product: exact revenue over its lines (0 when none or no price)."""
    per_product = (shop_lines(shop, "product_id", "quantity").groupBy("product_id")
                   .agg(F.sum("quantity").alias("_units"), F.count(F.lit(1)).alias("_lines")))
    return (_products(shop).join(per_product, "product_id", "left")
            .withColumn("_revenue", F.coalesce(line_amount("price", "_units"), F.lit(0))))


def top_products_per_category(shop: Shop, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue in each category (ties by product id).

    The ``row_number() <= k`` filter lets Spark keep only k rows per category on each
    map task before the shuffle, so a large category never reaches one task whole.
    """
    ranked = (_product_revenue(shop).join(_categories(shop), "category_id")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("category_id")
                  .orderBy(F.col("_revenue").desc(), F.col("product_id").asc()))))
    return (ranked.where(F.col("rank") <= F.lit(k))
            .select("category_id", "category", F.col("rank").cast("int").alias("rank"),
                    "product_id", "name", as_double("_revenue").alias("revenue"))
            .orderBy("category_id", "rank"))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, quantity FROM ticket_lines),
u AS (SELECT product_id, SUM(quantity) AS units FROM l GROUP BY product_id),
r AS (SELECT p.category_id, c.name AS category, p.id AS product_id, p.name,
             COALESCE(p.price * u.units, 0) AS revenue
      FROM products p JOIN categories c ON p.category_id = c.id
      LEFT JOIN u ON u.product_id = p.id),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id)
              AS rank FROM r)
SELECT category_id, category, CAST(rank AS INTEGER) AS rank, product_id, name,
       CAST(revenue AS DOUBLE) AS revenue
FROM k WHERE rank <= 5
"""


def running_daily_revenue(shop: Shop) -> DataFrame:
    """Daily lines and revenue over lines of known products, with the running total.

    The running sum is a window over the per-day table, whose size is bounded by the
    number of calendar days, not by the data.
    """
    daily = (day_product_totals(shop).join(_products(shop), "product_id")
             .groupBy("date")
             .agg(F.sum("lines").cast("bigint").alias("lines"),
                  F.coalesce(F.sum(line_amount("price", "units")), F.lit(0)).alias("_rev")))
    running = F.sum("_rev").over(Window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return (daily.select("date", "lines", as_double("_rev").alias("revenue"),
                         as_double(running).alias("cumulative_revenue"))
            .orderBy("date"))


RUNNING_DAILY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL),
d AS (SELECT t.date, COUNT(*) AS lines, COALESCE(SUM(p.price * l.quantity), 0) AS revenue
      FROM l JOIN t ON l.sale_id = t.id JOIN products p ON l.product_id = p.id
      GROUP BY t.date)
SELECT date, lines, CAST(revenue AS DOUBLE) AS revenue,
       CAST(SUM(revenue) OVER (ORDER BY date) AS DOUBLE) AS cumulative_revenue
FROM d
"""


def category_revenue_share(shop: Shop) -> DataFrame:
    """Revenue per category name over lines of catalogued products, and its share of
    the total (NULL when the total is 0)."""
    per_category = (_product_revenue(shop).where(F.col("_lines").isNotNull())
                    .join(_categories(shop), "category_id")
                    .groupBy("category").agg(F.sum("_revenue").alias("_rev")))
    # In DOUBLE: a quotient of wide decimals keeps only six places.
    total = per_category.agg(F.sum("_rev").cast("double")).scalar()
    return (per_category.select("category", as_double("_rev").alias("revenue"),
                                F.try_divide(F.col("_rev").cast("double"), total).alias("share"))
            .orderBy(F.col("revenue").desc(), "category"))


CATEGORY_REVENUE_SHARE_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, quantity FROM ticket_lines),
r AS (SELECT c.name AS category, COALESCE(SUM(p.price * l.quantity), 0) AS revenue
      FROM l JOIN products p ON l.product_id = p.id JOIN categories c ON p.category_id = c.id
      GROUP BY c.name)
SELECT category, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN (SELECT SUM(revenue) FROM r) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST((SELECT SUM(revenue) FROM r) AS DOUBLE) END AS share
FROM r
"""

# Reasons a line is set aside, in the order they are listed.
QUARANTINE_REASONS = ("missing_sale", "unknown_sale", "missing_product", "unknown_product",
                      "bad_quantity")
LINES_DDL = ("id BIGINT, sale_id BIGINT, product_id BIGINT, quantity INT, "
             "recorded_at TIMESTAMP_NTZ")
QUARANTINE_DDL = LINES_DDL + ", reasons ARRAY<STRING>"


def classify_lines(shop: Shop) -> DataFrame:
    """Distinct lines with ``reasons``, the list of rules each breaks (empty if none).

    Unknown references are found on the distinct referenced values first (anti joins on
    values, not rows); lines then meet only those small sets of unknown values.
    """
    lines = shop_lines(shop, "sale_id", "product_id", "quantity", "recorded_at")
    unknown_sales = (lines.where(F.col("sale_id").isNotNull()).select("sale_id").distinct()
                     .join(shop.tickets.select(F.col("id").alias("sale_id")), "sale_id",
                           "left_anti")
                     .withColumn("_unknown_sale", F.lit(True)))
    unknown_products = (lines.where(F.col("product_id").isNotNull()).select("product_id")
                        .distinct()
                        .join(shop.products.select(F.col("id").alias("product_id")),
                              "product_id", "left_anti")
                        .withColumn("_unknown_product", F.lit(True)))
    flagged = (lines.join(unknown_sales, "sale_id", "left")
               .join(unknown_products, "product_id", "left"))
    checks = [
        F.col("sale_id").isNull(),
        F.col("_unknown_sale").isNotNull(),
        F.col("product_id").isNull(),
        F.col("_unknown_product").isNotNull(),
        F.col("quantity").isNull() | (F.col("quantity") < 1),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, QUARANTINE_REASONS)]),
                       lambda r: r.isNotNull())
    return flagged.select("id", "sale_id", "product_id", "quantity", "recorded_at",
                          reasons.alias("reasons"))


def quarantine_ticket_lines(spark: SparkSession, shop: Shop, store: str) -> DataFrame:
    """Write good lines to ``<store>/lines`` and bad ones, with their reasons, to
    ``<store>/quarantine`` (each a new version); return the good lines as stored."""
    classified = classify_lines(shop).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish(classified.where(F.size("reasons") > 0), f"{store}/quarantine")
        good = publish(classified.where(F.size("reasons") == 0).drop("reasons"),
                       f"{store}/lines")
    finally:
        classified.unpersist()
    return spark.read.schema(LINES_DDL).parquet(good)


QUARANTINE_TICKET_LINES_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity, recorded_at FROM ticket_lines)
SELECT * FROM l
WHERE sale_id IS NOT NULL AND sale_id IN (SELECT id FROM tickets WHERE id IS NOT NULL)
  AND product_id IS NOT NULL AND product_id IN (SELECT id FROM products WHERE id IS NOT NULL)
  AND quantity IS NOT NULL AND quantity >= 1
"""


def weekday_sales_profile(shop: Shop) -> DataFrame:
    """Trade per weekday (1 = Monday .. 7 = Sunday): distinct dated tickets, lines, units,
    exact revenue of lines with a known, priced product, and revenue per ticket."""
    lines = shop_lines(shop, "sale_id", "product_id", "quantity")
    tickets = dated_tickets(shop.tickets)
    per_day_product = (lines.join(tickets, "sale_id")
                       .groupBy("date", "product_id")
                       .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units")))
    weekday = ((F.dayofweek("date") + 5) % 7 + 1).alias("weekday")
    trade = (per_day_product.join(_products(shop).select("product_id", "price"), "product_id",
                                  "left")
             .groupBy(weekday)
             .agg(F.sum("_lines").cast("bigint").alias("lines"),
                  F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
                  F.coalesce(F.sum(line_amount("price", "_units")), F.lit(0)).alias("_rev")))
    counts = tickets.groupBy(weekday).agg(F.count(F.lit(1)).alias("tickets"))
    return (counts.join(trade, "weekday", "left")
            .select("weekday", "tickets",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    as_double(F.coalesce("_rev", F.lit(0))).alias("revenue"),
                    (as_double(F.coalesce("_rev", F.lit(0))) / F.col("tickets"))
                    .alias("revenue_per_ticket"))
            .orderBy("weekday"))


WEEKDAY_SALES_PROFILE_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL),
c AS (SELECT isodow(date) AS weekday, COUNT(*) AS tickets FROM t GROUP BY 1),
r AS (SELECT isodow(t.date) AS weekday, COUNT(*) AS lines,
             COALESCE(SUM(l.quantity), 0) AS units,
             COALESCE(SUM(p.price * l.quantity), 0) AS revenue
      FROM l JOIN t ON l.sale_id = t.id LEFT JOIN products p ON l.product_id = p.id
      GROUP BY 1)
SELECT c.weekday, c.tickets, COALESCE(r.lines, 0) AS lines,
       CAST(COALESCE(r.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(r.revenue, 0) AS DOUBLE) AS revenue,
       CAST(COALESCE(r.revenue, 0) AS DOUBLE) / c.tickets AS revenue_per_ticket
FROM c LEFT JOIN r USING (weekday)
"""


def product_month_revenue_change(shop: Shop) -> DataFrame:
    """Revenue per catalogued product and calendar month, from its first to its last
    month with lines (empty months count 0), with the change from the previous month.
    Lines without quantity, and products without price, add nothing to revenue."""
    lines = shop_lines(shop, "sale_id", "product_id", "quantity")
    monthly = (lines.join(dated_tickets(shop.tickets), "sale_id")
               .groupBy("product_id", F.trunc("date", "month").alias("month"))
               .agg(F.sum("quantity").alias("_units"))
               .join(_products(shop).select("product_id", "price"), "product_id")
               .select("product_id", "month",
                       F.coalesce(line_amount("price", "_units"), F.lit(0)).alias("_rev")))
    spans = (monthly.groupBy("product_id")
             .agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
             .select("product_id", F.explode(F.sequence(
                 "_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    full = (spans.join(monthly, ["product_id", "month"], "left")
            .withColumn("_rev", F.coalesce("_rev", F.lit(0))))
    prev = F.lag("_rev").over(Window.partitionBy("product_id").orderBy("month"))
    return (full.withColumn("_prev", prev)
            .select("product_id", "month", as_double("_rev").alias("revenue"),
                    as_double("_prev").alias("prev_revenue"),
                    as_double(F.col("_rev") - F.col("_prev")).alias("change"))
            .orderBy("product_id", "month"))


PRODUCT_MONTH_REVENUE_CHANGE_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL),
m AS (SELECT l.product_id, date_trunc('month', t.date)::DATE AS month,
             COALESCE(p.price * SUM(l.quantity), 0) AS revenue
      FROM l JOIN t ON l.sale_id = t.id JOIN products p ON l.product_id = p.id
      GROUP BY l.product_id, 2, p.price),
s AS (SELECT product_id, UNNEST(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH))::DATE AS month
      FROM m GROUP BY product_id),
f AS (SELECT s.product_id, s.month, COALESCE(m.revenue, 0) AS revenue
      FROM s LEFT JOIN m USING (product_id, month))
SELECT product_id, month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(LAG(revenue) OVER (PARTITION BY product_id ORDER BY month) AS DOUBLE) AS prev_revenue,
       CAST(revenue - LAG(revenue) OVER (PARTITION BY product_id ORDER BY month) AS DOUBLE) AS change
FROM f
"""


def arrival_delay_by_day(shop: Shop) -> DataFrame:
    """How long lines of each sale day took to reach the store: lines, and the exact
    median, 90th percentile (nearest rank) and maximum of the hours from midnight of the
    sale day to ``recorded_at``, over distinct lines and each distinct ticket date."""
    lines = shop_lines(shop, "sale_id", "recorded_at")
    delays = (lines.join(dated_tickets(shop.tickets), "sale_id")
              .select("date", (F.timestamp_diff("MICROSECOND",
                                                F.col("date").cast("timestamp_ntz"),
                                                F.col("recorded_at")) / 3.6e9)
                      .alias("hours")))
    return (exact_quantiles(delays, "hours", ["date"], {"p90_hours": 0.9, "max_hours": 1.0},
                            median="median_hours", size="lines")
            .select("date", "lines", "median_hours", "p90_hours", "max_hours")
            .orderBy("date"))


ARRIVAL_DELAY_BY_DAY_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, recorded_at FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL),
d AS (SELECT t.date, (epoch_us(l.recorded_at) - epoch_us(CAST(t.date AS TIMESTAMP))) / 3.6e9 AS hours
      FROM l JOIN t ON l.sale_id = t.id),
r AS (SELECT date, hours, ROW_NUMBER() OVER (PARTITION BY date ORDER BY hours) AS rk,
             COUNT(*) OVER (PARTITION BY date) AS n FROM d)
SELECT date, MAX(n) AS lines, MEDIAN(hours) AS median_hours,
       MAX(CASE WHEN rk = GREATEST(CEIL(0.9 * n), 1) THEN hours END) AS p90_hours,
       MAX(hours) AS max_hours
FROM r GROUP BY date
"""


# Lower edges of the catalogue price bands (a band runs up to the next edge).
PRICE_BAND_EDGES = (0, 5, 10, 20, 50, 100)


def price_band(price: str = "price"):
    """The lower edge of the band holding ``price`` (DECIMAL); NULL for an unknown price."""
    col = F.col(price)
    expr = None
    for edge in reversed(PRICE_BAND_EDGES):
        cond = col >= F.lit(edge)
        expr = F.when(cond, F.lit(edge)) if expr is None else expr.when(cond, F.lit(edge))
    return expr.cast("int")


def category_price_bands(shop: Shop) -> DataFrame:
    """Units and revenue per category name and price band (``band_from`` is the band's
    lower edge, NULL for products without a price), over distinct lines of catalogued
    products.  Shows where each category's revenue comes from."""
    per_product = (shop_lines(shop, "product_id", "quantity").groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units")))
    rows = (per_product.join(_products(shop), "product_id")
            .join(_categories(shop), "category_id"))
    return (rows.groupBy("category", price_band().alias("band_from"))
            .agg(F.sum("_lines").cast("bigint").alias("lines"),
                 F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
                 as_double(F.coalesce(F.sum(line_amount("price", "_units")), F.lit(0)))
                 .alias("revenue"))
            .orderBy("category", F.col("band_from").asc_nulls_last()))


CATEGORY_PRICE_BANDS_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, quantity FROM ticket_lines),
r AS (SELECT c.name AS category,
             CASE WHEN p.price >= 100 THEN 100 WHEN p.price >= 50 THEN 50
                  WHEN p.price >= 20 THEN 20 WHEN p.price >= 10 THEN 10
                  WHEN p.price >= 5 THEN 5 WHEN p.price >= 0 THEN 0 END AS band_from,
             l.quantity, p.price * l.quantity AS amount
      FROM l JOIN products p ON l.product_id = p.id JOIN categories c ON p.category_id = c.id)
SELECT category, CAST(band_from AS INTEGER) AS band_from, COUNT(*) AS lines,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS revenue
FROM r GROUP BY 1, 2
"""


def category_basket_mix(shop: Shop) -> DataFrame:
    """Per category name: tickets holding it, how many of those also hold another
    category, and that share, to plan which categories sit side by side.  Tickets are
    the distinct sale ids of lines with a catalogued product of a known category."""
    # Copies of a line name the same ticket and product, so this also removes them.
    pairs = (shop.ticket_lines.where(F.col("sale_id").isNotNull())
             .select("sale_id", "product_id").distinct()
             .join(_products(shop).select("product_id", "category_id"), "product_id")
             .join(_categories(shop), "category_id")
             .select("sale_id", "category").distinct())
    width = pairs.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_categories"))
    return (pairs.join(width, "sale_id")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.count(F.when(F.col("_categories") > 1, True)).alias("mixed_tickets"))
            .withColumn("mixed_share", F.col("mixed_tickets") / F.col("tickets"))
            .orderBy("category"))


CATEGORY_BASKET_MIX_SQL = """
WITH l AS (SELECT DISTINCT sale_id, product_id FROM ticket_lines WHERE sale_id IS NOT NULL),
p AS (SELECT DISTINCT l.sale_id, c.name AS category
      FROM l JOIN products p ON l.product_id = p.id JOIN categories c ON p.category_id = c.id),
w AS (SELECT sale_id, COUNT(*) AS n FROM p GROUP BY sale_id)
SELECT p.category, COUNT(*) AS tickets, COUNT(*) FILTER (WHERE w.n > 1) AS mixed_tickets,
       COUNT(*) FILTER (WHERE w.n > 1) / COUNT(*) AS mixed_share
FROM p JOIN w USING (sale_id) GROUP BY p.category
"""
