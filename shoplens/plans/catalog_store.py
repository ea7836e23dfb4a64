"""Loading the catalogue export into stored tables, with a quarantine for bad lines: as one row
per product entry, or as the shop's four keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_day
from shoplens.model import Shop, load_shop, table_path
from shoplens.operators.numbering import number_rows
from shoplens.plans.doc_reports import catalog_entries, read_catalog
from shoplens.sources.tables import child_dirs, is_complete, new_stamp, publish, read_latest

ENTRIES_DDL = ("position BIGINT, category STRING, product STRING, description STRING, "
               "price DOUBLE, sales ARRAY<STRUCT<seq: INT, ticket: BIGINT, date: DATE, "
               "quantity: INT>>")
QUARANTINE_DDL = "line_no BIGINT, body STRING, reason STRING"


def store_catalog(spark: SparkSession, catalog_json: DataFrame, store: str) -> DataFrame:
    """Read the export with its schema into one row per surviving product entry.

    Malformed lines go to ``<store>/quarantine`` with their line number and reason; the
    entries go to ``<store>/entries`` (each a new version; a rerun supersedes the last).
    Returns the stored entries.
    """
    doc = read_catalog(catalog_json)
    publish(doc.errors, f"{store}/quarantine")
    version = publish(catalog_entries(doc), f"{store}/entries")
    return spark.read.schema(ENTRIES_DDL).parquet(version)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return read_latest(spark, f"{store}/quarantine", QUARANTINE_DDL).orderBy(F.col("line_no"))


def import_catalog(spark: SparkSession, catalog_json: DataFrame, store: str) -> Shop:
    """Turn the export back into categories, products, tickets and ticket lines.

    Categories are numbered from 1 in document order, products from 1 by category and name, and
    lines from 0 by ticket, product and sale number.  A ticket has the earliest real date among
    its sales.  The tables are written to a new version folder of ``store`` that replaces the
    last one as a whole; malformed lines, and those with a price that the shop's tables cannot
    hold, go to its ``quarantine``.  Returns the stored shop.
    """
    doc = read_catalog(catalog_json, price_type="decimal(12,2)")
    version = f"{store.rstrip('/')}/v={new_stamp()}"
    doc.errors.write.parquet(table_path(version, "quarantine"))

    categories = number_rows(doc.categories, ["position", "category"], output="category_id")
    entries = doc.entries(F.col("sales")).join(categories.select("category", "category_id"), "category")
    products = number_rows(entries.select("category_id", "product", "description", "price", "sales"),
                           ["category_id", "product"], output="product_id")
    sales = (products.select("product_id", F.explode("sales").alias("sale"))
             .select(F.col("sale.ticket").alias("sale_id"), "product_id", F.col("sale.quantity").alias("quantity"),
                     F.col("sale.seq").alias("seq"), parse_day("sale.date_text").alias("date")))
    lines = number_rows(sales.drop("date"), ["sale_id", "product_id", "seq"], start=0, output="id")
    tables = {
        "categories": categories.select(F.col("category_id").alias("id"), F.col("category").alias("name"),
                                        F.lit(None).cast("string").alias("description")),
        "products": products.select(F.col("product_id").alias("id"), F.col("product").alias("name"), "description",
                                    F.col("price").cast("decimal(12,2)").alias("price"), "category_id"),
        "tickets": sales.groupBy(F.col("sale_id").alias("id")).agg(F.min("date").alias("date")),
        "ticket_lines": lines.select("id", "sale_id", "product_id", "quantity"),
    }
    for name, rows in tables.items():
        rows.write.parquet(table_path(version, name))
    return load_shop(spark, version, lines_unique=True)


def imported_shop(spark: SparkSession, store: str) -> Shop | None:
    """The shop of the newest import whose last table, the lines, is complete."""
    for name in reversed(child_dirs(spark, store, "v=")):
        version = f"{store.rstrip('/')}/{name}"
        if is_complete(spark, table_path(version, "ticket_lines")):
            return load_shop(spark, version, lines_unique=True)
    return None
