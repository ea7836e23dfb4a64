"""Running units per category name over the line feed, restartable without double
counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import publish, read_latest
from shoplens.streaming.batches import start_batches

TOTALS_DDL = "category STRING, units BIGINT, lines BIGINT"


def category_totals(feed: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Streaming aggregate: per category name (NULL for lines without a known product or
    category), units and distinct lines.  Each line id counts once: the dedupe state is
    kept in the checkpoint, so it holds across restarts."""
    lines = feed.select("id", "product_id", "quantity").dropDuplicates(["id"])
    prods = products.select(F.col("id").alias("product_id"), "category_id")
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return (lines.join(prods, "product_id", "left").join(cats, "category_id", "left")
            .groupBy("category")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("lines")))


def _publish(path: str):
    def publish_totals(batch: DataFrame, batch_id: int) -> None:
        publish(batch, path)
    return publish_totals


def stream_category_units(spark: SparkSession, feed: DataFrame, products: DataFrame,
                          categories: DataFrame, store: str, checkpoint: str,
                          available_now: bool = True, state_parts: int | None = None):
    """Start the query; every micro-batch publishes the complete totals as a new version
    under ``<store>/totals``."""
    return start_batches(category_totals(feed, products, categories), _publish(f"{store}/totals"), checkpoint,
                         available_now, "complete", state_parts)


def published_totals(spark: SparkSession, store: str) -> DataFrame:
    return read_latest(spark, f"{store}/totals", TOTALS_DDL)


STREAM_CATEGORY_UNITS_SQL = """
WITH l AS (SELECT DISTINCT id, product_id, quantity FROM ticket_lines)
SELECT c.name AS category, CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units,
       COUNT(*) AS lines
FROM l LEFT JOIN products p ON l.product_id = p.id
LEFT JOIN categories c ON p.category_id = c.id
GROUP BY c.name
"""
