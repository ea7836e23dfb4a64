"""Running caller-supplied SQL against the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.model import SHOP_TABLES, Shop

# Example report: units and distinct lines per category name on one sale day.
UNITS_ON_DAY_SQL = """
SELECT c.name AS category, SUM(l.quantity) AS units, COUNT(*) AS lines
FROM (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines) l
JOIN (SELECT DISTINCT id FROM tickets WHERE date = :day) t ON l.sale_id = t.id
JOIN products p ON l.product_id = p.id
JOIN categories c ON p.category_id = c.id
GROUP BY c.name
"""


def register_shop(shop: Shop) -> None:
    """Expose the shop tables to SQL as temporary views named after the tables."""
    for name in SHOP_TABLES:
        getattr(shop, name).createOrReplaceTempView(name)


def sql_query(spark: SparkSession, shop: Shop, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL ``text`` with named parameters ``args`` (``:name`` markers) against the
    shop tables; Catalyst plans it like any DataFrame job."""
    register_shop(shop)
    return spark.sql(text, args=args or {})


# The example report with its parameter bound to 2024-08-10.
UNITS_ON_DAY_RESULT_SQL = UNITS_ON_DAY_SQL.replace(":day", "DATE '2024-08-10'")
