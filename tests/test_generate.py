"""Generated shops obey the laws of the shop's own data, whatever the partitioning."""

from __future__ import annotations

import math
from collections import Counter

from shoplens.model import read_table
from shoplens.plans.generate import (QUANTITY_WEIGHTS, generate_sale_ids, generate_shop,
                                      generate_tickets, shop_generate)


def test_generated_laws(spark, sf001, scratch):
    products = read_table(spark, sf001, "products")
    n, e = 500, 1500
    rows = shop_generate(spark, products, scratch, n, e, seed=11).collect()
    assert [r["line_id"] for r in rows] == list(range(n + e))
    sale_ids = [r["sale_id"] for r in rows]
    assert sale_ids == sorted(sale_ids) and set(sale_ids) == set(range(1, n + 1))
    dates = {}
    for r in rows:
        assert r["date"].year == 2024
        dates.setdefault(r["sale_id"], set()).add(r["date"])
    assert all(len(d) == 1 for d in dates.values())
    ordered = [dates[i].pop() for i in range(1, n + 1)]
    assert ordered == sorted(ordered)
    catalogue = {r["id"] for r in products.select("id").distinct().collect()}
    assert {r["product_id"] for r in rows} <= catalogue
    ones = sum(1 for r in rows if r["quantity"] == 1)
    p = QUANTITY_WEIGHTS[0] / sum(QUANTITY_WEIGHTS)
    assert abs(ones - p * len(rows)) <= 5 * math.sqrt(len(rows) * p * (1 - p))


def test_same_rows_under_other_partitioning(spark, sf001):
    products = read_table(spark, sf001, "products")
    _, a = generate_shop(products.repartition(3), 50, 120, seed=5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        _, b = generate_shop(products.repartition(9), 50, 120, seed=5)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_ids_need_no_sort_and_have_no_gaps_between_blocks(spark):
    n, extra = 50_000, 70_000
    tickets, lines = generate_tickets(spark, n, 3), generate_sale_ids(spark, n, extra, 3)
    for made in (tickets, lines.select("id")):
        plan = made._jdf.queryExecution().executedPlan().toString()
        assert "Generate" in plan and "Exchange" not in plan.split("Generate")[0]
    dated = tickets.orderBy("id").collect()
    assert [r.id for r in dated] == list(range(1, n + 1))
    assert [r.date for r in dated] == sorted(r.date for r in dated)
    assert len({r.date for r in dated}) == 366
    rows = lines.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(n + extra))
    sales = [r.sale_id for r in rows]
    assert sales == sorted(sales) and set(sales) == set(range(1, n + 1))
    counts = Counter(Counter(sales).values())
    assert abs(counts[1] - n * math.exp(-extra / n)) < 5 * math.sqrt(n)          # tickets without an extra line
    assert generate_sale_ids(spark, 1, 0, 3).collect() == [(0, 1)]
