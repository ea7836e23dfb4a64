"""Approximate and sampled views of the line table, for exploration at scale.

The sketches used here (HyperLogLog++ for distinct counts, quantile summaries for
percentiles) are merged map side, so hot keys cost no more memory than cold ones and no
group is ever gathered whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.draws import uniform
from shoplens.model import Shop
from shoplens.plans.line_reports import ticket_totals


def approx_distinct_tickets_per_product(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct tickets per product (relative standard error ``rsd``).

    Repeated deliveries of a line cannot change a distinct count, so the raw table is
    sketched directly, with no deduplication shuffle.  A sketch is a short list of values
    until a product has many tickets, so rarely sold products stay small.
    """
    log_buckets = math.ceil(2 * math.log2(1.04 / rsd))
    return (lines.where(F.col("product_id").isNotNull() & F.col("sale_id").isNotNull())
            .groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("sale_id", log_buckets)).alias("tickets"))
            .orderBy("product_id"))


def approx_heavy_products(lines: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all distinct lines, with their share.

    A product has at least as many rows as distinct lines, so a plain row count, which needs no
    sketch, finds all candidates: at most (rows / distinct lines) / threshold of them.  Their
    distinct lines are then counted exactly, against the exact number of distinct line ids
    (NULL products count in the total).
    """
    total = lines.agg(F.count_distinct("id")).scalar()
    candidates = (lines.where(F.col("product_id").isNotNull()).groupBy("product_id")
                  .agg(F.count(F.lit(1)).alias("_rows"))
                  .where(F.col("_rows") >= F.lit(threshold) * total).select("product_id"))
    exact = (lines.join(F.broadcast(candidates), "product_id", "left_semi")
             .groupBy("product_id").agg(F.count_distinct("id").alias("_lines")))
    return (exact.select("product_id", (F.col("_lines") / total).alias("share"))
            .where(F.col("share") >= F.lit(threshold))
            .orderBy(F.col("share").desc(), "product_id"))


def approx_ticket_value_quantiles(shop: Shop, accuracy: int = 10000) -> DataFrame:
    """Exact ticket count and approximate p50/p90/p99 of basket value (exact per-ticket
    values; the percentile sketch has rank error below tickets / accuracy)."""
    values = ticket_totals(shop).select("ticket_id", "value")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return values.agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q")).select(
        "tickets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def sample_ticket_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each distinct line id independently with probability ``fraction``.

    The draw is a seeded hash of the id, so the sample is the same for the same seed
    and input whatever the partitioning, and every copy of a line gets the same draw;
    the filter runs before the (now small) deduplication.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return (lines.where(uniform(seed, "sample", "id") < F.lit(fraction))
            .select("id", "sale_id", "product_id", "quantity", "recorded_at")
            .dropDuplicates(["id"])
            .orderBy("id"))
