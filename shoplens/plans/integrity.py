"""Checks of the shop's keys and references, and the checked all-or-nothing load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.model import SHOP_TABLES, Shop, SCHEMAS
from shoplens.operators.integrity import (foreign_key_violations, not_null_violations,
                                          primary_key_violations, rows_of_values)
from shoplens.sources.commits import enter, entries, near_keys
from shoplens.sources.tables import create_table_if_absent, new_stamp, read_latest

# The declared references of the shop schema: (child table, column, parent table).
REFERENCES = (
    ("products", "category_id", "categories"),
    ("ticket_lines", "sale_id", "tickets"),
    ("ticket_lines", "product_id", "products"),
)
# Tables whose name is required.
NAMED_TABLES = ("categories", "products")


def _tables(shop: Shop) -> dict[str, DataFrame]:
    return {name: getattr(shop, name) for name in SHOP_TABLES}


def check_primary_key(shop: Shop) -> DataFrame:
    """Per table, the id values that are NULL or repeated, with how many rows carry them."""
    parts = [primary_key_violations(df, name) for name, df in _tables(shop).items()]
    return reduce(DataFrame.unionByName, parts)


CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, COUNT(*) AS rows FROM {t} GROUP BY id "
    f"HAVING id IS NULL OR COUNT(*) > 1" for t in SHOP_TABLES)


def check_not_null(shop: Shop) -> DataFrame:
    """Catalogue rows (categories, products) whose name is NULL, one row per occurrence."""
    tables = _tables(shop)
    return reduce(DataFrame.unionByName,
                  [not_null_violations(tables[name], name) for name in NAMED_TABLES])


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id FROM {t} WHERE name IS NULL" for t in NAMED_TABLES)


def check_foreign_key(shop: Shop) -> DataFrame:
    """Child rows whose reference points to no parent row, per declared reference."""
    tables = _tables(shop)
    parts = [foreign_key_violations(tables[child], child, column, tables[parent])
             for child, column, parent in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


CHECK_FOREIGN_KEY_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS table_name, '{col}' AS column_name, id, {col} AS missing "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p} "
    f"WHERE id IS NOT NULL)" for c, col, p in REFERENCES)


def violation_counts(shop: Shop, stored: Shop | None = None) -> DataFrame:
    """One row per (table_name, rule) — all nine pairs — with its number of violations.

    ``primary_key`` counts offending key values; ``not_null`` and the reference rules
    (named after the checked column) count offending rows.

    ``stored`` holds rows that already keep the rules.  Those that ``shop`` adds are then
    checked against them: keys must be new there, and references may point there.  Only the
    stored rows near the added keys are read.
    """
    tables = _tables(shop)
    before = _tables(stored) if stored else {}
    spark = shop.categories.sparkSession
    parts = []
    for name, df in tables.items():
        broken = primary_key_violations(df, name).select("id")
        if stored:
            old = before[name].select("id").where(near_keys(df, "id"))
            broken = broken.union(df.select("id").join(old, "id", "left_semi")).distinct()
        parts.append(broken.select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule")))
    for name in NAMED_TABLES:
        parts.append(tables[name].where(F.col("name").isNull())
                     .select(F.lit(name).alias("table_name"), F.lit("not_null").alias("rule")))
    for child, column, parent in REFERENCES:
        values = tables[child].where(F.col(column).isNotNull()).select(F.col(column).alias("id")).distinct()
        missing = values.join(tables[parent].select("id"), "id", "left_anti")
        if stored:
            missing = missing.join(before[parent].select("id").where(near_keys(values, "id")), "id", "left_anti")
        missing = missing.withColumnRenamed("id", column)
        parts.append(rows_of_values(tables[child], missing, column)
                     .select(F.lit(child).alias("table_name"), F.lit(column).alias("rule")))
    found = (reduce(DataFrame.unionByName, parts)
             .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations")))
    rules = ([(t, "primary_key") for t in SHOP_TABLES] + [(t, "not_null") for t in NAMED_TABLES]
             + [(c, col) for c, col, _ in REFERENCES])
    all_rules = spark.createDataFrame(rules, "table_name STRING, rule STRING")
    return (all_rules.join(found, ["table_name", "rule"], "left")
            .select("table_name", "rule",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


def _shop_of(spark: SparkSession, store: str, loads: list[dict]) -> Shop:
    tables = []
    for name in SHOP_TABLES:
        paths = [f"{store}/{name}/load={e['load']}" for e in loads]
        tables.append(spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths
                      else read_latest(spark, f"{store}/{name}/load=empty", SCHEMAS[name]))
    return Shop(*tables)


def stored_shop(spark: SparkSession, store: str) -> Shop:
    """The tables of a checked store: rows of the loads in its log only."""
    return _shop_of(spark, store, entries(spark, f"{store}/log"))


def load_shop_checked(spark: SparkSession, new: Shop, store: str) -> DataFrame:
    """Validate raw shop tables against the store's keys and references, then append all
    four tables, or nothing at all.

    The store holds one table per shop table under ``store``, each a set of load folders
    (``<table>/load=<stamp>``), plus ``<store>/log``, the log of committed loads; absent
    tables are created empty.  When every count is 0 the four tables are written to new load
    folders and then one log entry commits them together: readers (``stored_shop``) see all
    four or none, and a stop before the entry leaves only ignored folders.  If another load
    is entered in the meantime, the new rows are checked again, against the rows of that
    load.  Returns the nine (table_name, rule, violations) counts.

    Load folders are sorted by key, so a small load reads few of the stored files.
    """
    for name in SHOP_TABLES:
        create_table_if_absent(spark, f"{store}/{name}/load=empty", SCHEMAS[name])
    columns = {name: [f.split()[0] for f in SCHEMAS[name].split(", ")] for name in SHOP_TABLES}
    incoming = Shop(*(df.select(*columns[name]) for name, df in _tables(new).items()))
    load = None
    while True:
        loads = entries(spark, f"{store}/log")
        stored = _shop_of(spark, store, loads) if loads else None
        # Nine rows: the decision is taken on the driver from a bounded result.
        rows = violation_counts(incoming, stored).collect()
        if any(r["violations"] for r in rows):
            break
        if load is None:
            load = new_stamp()
            for name, df in _tables(incoming).items():
                (df.repartitionByRange("id").sortWithinPartitions("id")
                 .write.mode("errorifexists").parquet(f"{store}/{name}/load={load}"))
            incoming = _shop_of(spark, store, [{"load": load}])
        if enter(spark, f"{store}/log", len(loads) + 1, {"load": load}):
            break
    return spark.createDataFrame(rows, "table_name STRING, rule STRING, violations BIGINT")


# Counts of the checked load into an empty store: the raw tables alone.
LOAD_SHOP_CHECKED_SQL = """
WITH pk AS (
  SELECT 'categories' AS table_name, COUNT(*) AS v FROM (
    SELECT id FROM categories GROUP BY id HAVING id IS NULL OR COUNT(*) > 1)
  UNION ALL SELECT 'products', COUNT(*) FROM (
    SELECT id FROM products GROUP BY id HAVING id IS NULL OR COUNT(*) > 1)
  UNION ALL SELECT 'tickets', COUNT(*) FROM (
    SELECT id FROM tickets GROUP BY id HAVING id IS NULL OR COUNT(*) > 1)
  UNION ALL SELECT 'ticket_lines', COUNT(*) FROM (
    SELECT id FROM ticket_lines GROUP BY id HAVING id IS NULL OR COUNT(*) > 1))
SELECT table_name, 'primary_key' AS rule, v AS violations FROM pk
UNION ALL SELECT 'categories', 'not_null', COUNT(*) FROM categories WHERE name IS NULL
UNION ALL SELECT 'products', 'not_null', COUNT(*) FROM products WHERE name IS NULL
UNION ALL SELECT 'products', 'category_id', COUNT(*) FROM products
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)
UNION ALL SELECT 'ticket_lines', 'sale_id', COUNT(*) FROM ticket_lines
  WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT id FROM tickets WHERE id IS NOT NULL)
UNION ALL SELECT 'ticket_lines', 'product_id', COUNT(*) FROM ticket_lines
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
"""
