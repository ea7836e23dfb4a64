"""The shop's data model: table schemas and the ``Shop`` bundle of DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

# Relational model: Categories 1-* Products 1-* ticket lines *-1 tickets.
CATEGORIES_DDL = "id BIGINT, name STRING, description STRING"
PRODUCTS_DDL = "id BIGINT, name STRING, description STRING, price DECIMAL(12,2), category_id BIGINT"
TICKETS_DDL = "id BIGINT, date DATE"
TICKET_LINES_DDL = ("id BIGINT, sale_id BIGINT, product_id BIGINT, quantity INT, "
                    "recorded_at TIMESTAMP_NTZ")
# Announced catalogue prices: each holds from its day until the product's next one.
PRICE_HISTORY_DDL = "id BIGINT, product_id BIGINT, valid_from DATE, price DECIMAL(12,2)"
# A nested catalogue export, one JSON object per line and category.
CATALOG_JSON_DDL = "line_no BIGINT, body STRING"
# Benchmark timings: one row per timed run of an operation under a storage variant.
MEASUREMENTS_DDL = "run_id BIGINT, variant STRING, operation STRING, seconds DOUBLE"

SCHEMAS = {
    "categories": CATEGORIES_DDL,
    "products": PRODUCTS_DDL,
    "tickets": TICKETS_DDL,
    "ticket_lines": TICKET_LINES_DDL,
    "price_history": PRICE_HISTORY_DDL,
    "catalog_json": CATALOG_JSON_DDL,
    "measurements": MEASUREMENTS_DDL,
}

SHOP_TABLES = ("categories", "products", "tickets", "ticket_lines")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Shop:
    """The four relational tables.

    ``lines_unique`` says that ``ticket_lines`` already holds one row per line id (as the
    merged line store does), so reports can skip the deduplication shuffle.  Raw
    deliveries repeat lines, so it defaults to ``False``.
    """

    categories: DataFrame
    products: DataFrame
    tickets: DataFrame
    ticket_lines: DataFrame
    lines_unique: bool = False

    def with_lines(self, lines: DataFrame, unique: bool) -> "Shop":
        return replace(self, ticket_lines=lines, lines_unique=unique)


def load_shop(spark: SparkSession, root: str, lines_unique: bool = False) -> Shop:
    """Read the four shop tables stored under ``root``."""
    return Shop(*(read_table(spark, root, name) for name in SHOP_TABLES),
                lines_unique=lines_unique)
