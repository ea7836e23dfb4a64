"""Catalogue hygiene: repeated names, name variants, empty and unsold parts of the range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.model import Shop


def dedupe_last_wins(products: DataFrame) -> DataFrame:
    """One product per (category_id, name), the one with the highest id, as a store keyed
    by name keeps it; ``replaced_rows`` counts the others.  A NULL category_id is a group
    of its own; names compare exactly."""
    best = F.max(F.struct("id", "description", "price")).alias("w")
    return (products.groupBy("category_id", "name")
            .agg(best, F.count(F.lit(1)).alias("_n"))
            .select("category_id", "name", F.col("w.id").alias("id"),
                    F.col("w.description").alias("description"),
                    F.col("w.price").cast("double").alias("price"),
                    (F.col("_n") - 1).cast("bigint").alias("replaced_rows"))
            .orderBy(F.col("category_id").asc_nulls_first(), "name"))


DEDUPE_LAST_WINS_SQL = """
WITH g AS (SELECT category_id, name, MAX(id) AS id, COUNT(*) - 1 AS replaced_rows
           FROM products GROUP BY category_id, name)
SELECT g.category_id, g.name, g.id, p.description, CAST(p.price AS DOUBLE) AS price,
       g.replaced_rows
FROM g JOIN products p ON p.id = g.id
"""


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Names held by two or more products, with how many products, categories and prices
    use them and whether some category holds the name twice."""
    per_category = (products.where(F.col("category_id").isNotNull())
                    .groupBy("name", "category_id").agg(F.count(F.lit(1)).alias("_n"))
                    .groupBy("name").agg(F.max("_n").alias("_most")))
    return (products.groupBy("name")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.count_distinct("category_id").alias("categories"),
                 F.count_distinct("price").alias("prices"))
            .where(F.col("products") >= 2)
            .join(per_category, "name", "left")
            .select("name", "products", "categories", "prices",
                    F.coalesce(F.col("_most") >= 2, F.lit(False)).alias("same_category"))
            .orderBy("name"))


DUPLICATE_PRODUCT_NAMES_SQL = """
WITH c AS (SELECT name, MAX(n) AS most FROM (
             SELECT name, category_id, COUNT(*) AS n FROM products
             WHERE category_id IS NOT NULL GROUP BY name, category_id) GROUP BY name)
SELECT p.name, COUNT(*) AS products, COUNT(DISTINCT p.category_id) AS categories,
       COUNT(DISTINCT p.price) AS prices, COALESCE(MAX(c.most) >= 2, FALSE) AS same_category
FROM products p LEFT JOIN c ON c.name = p.name
GROUP BY p.name HAVING COUNT(*) >= 2
"""


def fold_name(name: str = "name"):
    """Name without surrounding white space (Unicode), lower-cased."""
    return F.lower(F.regexp_replace(F.col(name), r"^(?U)\s+|(?U)\s+$", ""))


def category_name_variants(categories: DataFrame) -> DataFrame:
    """Folded category names shared by two or more category ids, with their ids and their
    distinct exact spellings."""
    return (categories.withColumn("folded", fold_name())
            .groupBy("folded")
            .agg(F.array_sort(F.collect_list("id")).alias("ids"),
                 F.array_sort(F.collect_set("name")).alias("names"))
            .where(F.size("ids") >= 2)
            .orderBy("folded"))


def unsold_products(shop: Shop) -> DataFrame:
    """Catalogue products whose id appears on no ticket line (whatever the line's
    ticket or quantity)."""
    sold = shop.ticket_lines.select(F.col("product_id").alias("id")).distinct()
    return (shop.products.join(sold, "id", "left_anti")
            .select("id", "name", "category_id", F.col("price").cast("double").alias("price"))
            .orderBy("id"))


UNSOLD_PRODUCTS_SQL = """
SELECT id, name, category_id, CAST(price AS DOUBLE) AS price FROM products
WHERE id NOT IN (SELECT product_id FROM ticket_lines WHERE product_id IS NOT NULL)
"""


def empty_categories(shop: Shop) -> DataFrame:
    """Categories without products ('empty') and categories whose products never sold
    ('unsold'), by id."""
    sold = shop.ticket_lines.select(F.col("product_id").alias("pid")).distinct()
    products = (shop.products.select(F.col("id").alias("pid"), "category_id")
                .join(sold.withColumn("_sold", F.lit(1)), "pid", "left"))
    per_category = (products.groupBy("category_id")
                    .agg(F.count(F.lit(1)).alias("products"),
                         F.count("_sold").alias("_sold")))
    joined = shop.categories.join(per_category, shop.categories.id == per_category.category_id,
                                  "left")
    status = (F.when(F.col("products").isNull(), F.lit("empty"))
              .when(F.col("_sold") == 0, F.lit("unsold")))
    return (joined.select("id", "name", status.alias("status"),
                          F.coalesce("products", F.lit(0)).cast("bigint").alias("products"))
            .where(F.col("status").isNotNull())
            .orderBy("id"))


EMPTY_CATEGORIES_SQL = """
WITH sold AS (SELECT DISTINCT product_id FROM ticket_lines WHERE product_id IS NOT NULL),
pc AS (SELECT p.category_id, COUNT(*) AS products, COUNT(s.product_id) AS sold
       FROM products p LEFT JOIN sold s ON s.product_id = p.id GROUP BY p.category_id)
SELECT c.id, c.name,
       CASE WHEN pc.products IS NULL THEN 'empty' ELSE 'unsold' END AS status,
       COALESCE(pc.products, 0) AS products
FROM categories c LEFT JOIN pc ON pc.category_id = c.id
WHERE pc.products IS NULL OR pc.sold = 0
"""


CATEGORY_NAME_VARIANTS_SQL = """
WITH f AS (SELECT id, name, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS folded
           FROM categories)
SELECT folded, list(id ORDER BY id) AS ids, list(DISTINCT name ORDER BY name) AS names
FROM f GROUP BY folded HAVING COUNT(*) >= 2
"""
