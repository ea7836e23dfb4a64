"""Making a raw shop fit for its rules, and merging catalogue records entered several times.

Both write all of a shop's tables to a new version below ``store``, which replaces the one before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import iso_text
from shoplens.model import SHOP_TABLES, Shop, load_shop, table_path
from shoplens.operators.lines import distinct_lines
from shoplens.plans.catalogue import fold_name
from shoplens.plans.integrity import REFERENCES
from shoplens.sources.tables import child_dirs, is_complete, new_stamp

LOG = "log"


def _store(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> str:
    version = f"{store.rstrip('/')}/v={new_stamp()}"
    for name, rows in tables.items():
        rows.write.parquet(table_path(version, name))
    return version


def latest_shop(spark: SparkSession, store: str) -> Shop | None:
    """The newest version whose last table is complete."""
    for name in reversed(child_dirs(spark, store, "v=")):
        if is_complete(spark, table_path(f"{store.rstrip('/')}/{name}", LOG)):
            return load_shop(spark, f"{store.rstrip('/')}/{name}", lines_unique=True)
    return None


def repair_shop(spark: SparkSession, shop: Shop, store: str) -> DataFrame:
    """Give every id one row and empty references that lead nowhere, so that the shop passes its
    checks with all of its lines and units; return the log (table_name, id, problem, old_value).

    A ticket keeps its date if its rows know only one.  Of other rows that share an id the least
    counts; rows without an id are left out.

    References that lead nowhere are stored first.  They are few as a rule, and Spark then knows it,
    so that lines are looked up where they are read and move only once, to drop their copies.
    """
    broken = f"{store.rstrip('/')}/broken={new_stamp()}"
    raw = {name: getattr(shop, name).where(F.col("id").isNotNull()) for name in SHOP_TABLES}
    log, tables = [], {}

    def note(name: str, rows: DataFrame, problem: str, old: str) -> None:
        log.append(rows.select(F.lit(name).alias("table_name"), "id", F.lit(problem).alias("problem"),
                               F.expr(old).cast("string").alias("old_value")))

    for name, rows in raw.items():
        repeated = rows.groupBy("id").agg(F.count("*").alias("rows")).where("rows > 1")
        note(name, repeated, "repeated", "rows")
        if name == "tickets":
            dates = rows.groupBy("id").agg(F.array_sort(F.collect_set("date")).alias("dates"))
            tables[name] = dates.select("id", F.when(F.size("dates") == 1, F.col("dates")[0]).alias("date"))
            note(name, dates.where(F.size("dates") > 1).withColumn("text", F.array_join(
                F.transform("dates", iso_text), ",")), "conflicting_dates", "text")
        elif name == "ticket_lines":        # copies of a line are equal: they are dropped at the end
            tables[name] = rows
        else:
            rest = [c for c in rows.columns if c != "id"]
            tables[name] = rows.groupBy("id").agg(F.min(F.struct(*rest)).alias("row")).select("id", "row.*")
    for child, column, parent in REFERENCES:
        rows, path = tables[child], f"{broken}/{child}.{column}"
        (raw[child].where(F.col(column).isNotNull()).select(column).distinct()
         .join(raw[parent].select(F.col("id").alias(column)), column, "left_anti").write.parquet(path))
        lost = spark.read.schema(raw[child].select(column).schema).parquet(path)
        note(child, rows.join(lost, column, "left_semi").dropDuplicates(["id"]), column, column)
        marked = rows.join(lost.withColumn("lost", F.lit(True)), column, "left")
        tables[child] = marked.withColumn(column, F.when(F.col("lost").isNull(), F.col(column))).select(*rows.columns)
    tables["ticket_lines"] = distinct_lines(tables["ticket_lines"], *raw["ticket_lines"].columns)
    version = _store(spark, tables | {LOG: reduce(DataFrame.unionByName, log)}, store)
    return spark.read.parquet(table_path(version, LOG))


def unify_catalogue(spark: SparkSession, shop: Shop, store: str) -> DataFrame:
    """Merge categories of one name, then products of one name and category, and let the lines
    follow; return (product_id, master_id, category_id, units) for every product.

    Names are compared without outer blanks and in lower case.  The lowest category id and the
    highest product id stay.  Products of no known category stay as they are.
    """
    categories = shop.categories.withColumn("name_key", fold_name("name"))
    kept = categories.groupBy("name_key").agg(F.min("id").alias("category"))
    homes = categories.join(kept, "name_key").select(F.col("id").alias("category_id"), "category")
    products = shop.products.join(homes, "category_id", "left").withColumn("name_key", fold_name("name"))
    masters = (products.where(F.col("category").isNotNull()).groupBy("category", "name_key")
               .agg(F.max("id").alias("master")))
    merged = (products.join(masters, ["category", "name_key"], "left")
              .select("id", "name", "description", "price", F.coalesce("category", "category_id").alias("category_id"),
                      F.coalesce("master", "id").alias("master_id")))
    moved = merged.where("id <> master_id").select(F.col("id").alias("product_id"), "master_id")
    lines = distinct_lines(shop.ticket_lines, "sale_id", "product_id", "quantity", "recorded_at", unique=shop.lines_unique)
    version = _store(spark, {
        "categories": shop.categories.join(kept.select(F.col("category").alias("id")), "id", "left_semi"),
        "products": merged.where("id = master_id").drop("master_id"),
        "tickets": shop.tickets,
        "ticket_lines": lines.join(moved, "product_id", "left").select(
            "id", "sale_id", F.coalesce("master_id", "product_id").alias("product_id"), "quantity", "recorded_at"),
        LOG: merged.select(F.col("id").alias("product_id"), "master_id", "category_id")}, store)
    units = (load_shop(spark, version).ticket_lines.groupBy(F.col("product_id").alias("master_id"))
             .agg(F.sum("quantity").alias("units")))
    return (spark.read.parquet(table_path(version, LOG)).join(units, "master_id", "left")
            .select("product_id", "master_id", "category_id", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))


REPAIR_SHOP_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id FROM ticket_lines)
""" + "".join(f"SELECT '{t}' AS table_name, id, 'repeated' AS problem, COUNT(*)::VARCHAR AS old_value FROM {t} "
              "GROUP BY id HAVING COUNT(*) > 1 UNION ALL " for t in SHOP_TABLES) + """
SELECT 'tickets', id, 'conflicting_dates', string_agg(DISTINCT date::VARCHAR, ',' ORDER BY date::VARCHAR)
FROM tickets GROUP BY id HAVING COUNT(DISTINCT date) > 1
UNION ALL SELECT 'products', id, 'category_id', category_id::VARCHAR FROM products
WHERE category_id NOT IN (SELECT id FROM categories)
UNION ALL SELECT 'ticket_lines', id, 'sale_id', sale_id::VARCHAR FROM l WHERE sale_id NOT IN (SELECT id FROM tickets)
UNION ALL SELECT 'ticket_lines', id, 'product_id', product_id::VARCHAR FROM l
WHERE product_id NOT IN (SELECT id FROM products)
"""

UNIFY_CATALOGUE_SQL = r"""
WITH c AS (SELECT id, MIN(id) OVER (PARTITION BY lower(regexp_replace(name, '^\s+|\s+$', '', 'g'))) AS category
           FROM categories),
p AS (SELECT p.id, c.category, p.category_id, lower(regexp_replace(p.name, '^\s+|\s+$', '', 'g')) AS folded
      FROM products p LEFT JOIN c ON c.id = p.category_id),
m AS (SELECT id, COALESCE(category, category_id) AS category_id,
             CASE WHEN category IS NULL THEN id ELSE MAX(id) OVER (PARTITION BY category, folded) END AS master_id
      FROM p),
u AS (SELECT master_id, SUM(quantity) AS units
      FROM (SELECT DISTINCT id, product_id, quantity FROM ticket_lines) l JOIN m ON m.id = l.product_id GROUP BY 1)
SELECT m.id AS product_id, master_id, category_id, COALESCE(units, 0)::BIGINT AS units FROM m LEFT JOIN u USING (master_id)
"""
