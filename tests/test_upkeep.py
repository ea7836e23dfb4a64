"""Laws of the jobs that repair, merge and maintain stored tables, and the printed reports."""

from __future__ import annotations

import re
import time
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.model import SCHEMAS, load_shop
from shoplens.plans import integrity, month_store, repairs, sales_documents, table_reports
from shoplens.sources import commits
from tests.conftest import bag, make_shop


def units(lines):
    return lines.select("id", "quantity").distinct().agg(F.sum("quantity")).first()[0]


def test_a_repaired_shop_passes_its_checks_and_needs_no_repair(spark, odd, scratch):
    raw = load_shop(spark, odd)
    assert repairs.repair_shop(spark, raw, scratch).count() > 0
    fixed = repairs.latest_shop(spark, scratch)
    assert not any(r.violations for r in integrity.violation_counts(fixed).collect())
    assert units(fixed.ticket_lines) == units(raw.ticket_lines)
    assert repairs.repair_shop(spark, fixed, scratch + "/again").count() == 0


def test_unifying_again_changes_nothing(spark, odd, scratch):
    raw = load_shop(spark, odd)
    repairs.unify_catalogue(spark, raw, scratch)
    once = repairs.latest_shop(spark, scratch)
    assert units(once.ticket_lines) == units(raw.ticket_lines)
    assert repairs.unify_catalogue(spark, once, scratch + "/again").where("product_id <> master_id").count() == 0
    twice = repairs.latest_shop(spark, scratch + "/again")
    assert twice.categories.count() == once.categories.count() < raw.categories.count()


def test_late_lines_rewrite_only_their_month(spark, odd, scratch):
    shop = load_shop(spark, odd)
    want = bag(sales_documents.maintain_sales_documents(spark, shop, scratch + "/all", days=400).collect())
    parts = [F.pmod("id", F.lit(3)) == i for i in (2, 0, 1)]        # batches that do not follow the calendar
    for part in [*parts, parts[0]]:
        sales_documents.add_lines(spark, shop.with_lines(shop.ticket_lines.where(part), unique=False), scratch + "/parts")
    assert len(commits.entries(spark, scratch + "/parts/log")) == 3     # the repeated batch left no entry
    assert bag(sales_documents.sales_documents(spark, scratch + "/parts").collect()) == want

    product, ticket, day = shop.ticket_lines.join(shop.products.select(F.col("id").alias("product_id")), "product_id").join(
        shop.tickets.where("month(date) = 5").select(F.col("id").alias("sale_id"), "date"), "sale_id").select(
        "product_id", "sale_id", "date").first()
    late = spark.createDataFrame([(-5, ticket, product, 3, None)], SCHEMAS["ticket_lines"])
    sales_documents.add_lines(spark, shop.with_lines(late, unique=False), scratch + "/parts")
    last = commits.entries(spark, scratch + "/parts/log")[-1]
    assert last["months"] == [str(day.replace(day=1))]
    assert spark.read.parquet(f"{scratch}/parts/documents/load={last['load']}").count() == 1


def test_a_document_with_very_many_sales_is_updated_in_proportion_to_them(spark, scratch):
    # Made-up shop: one product with 60,000 sales in a month, most of them stored before the rest arrives.
    n = 60_000
    shop = make_shop(spark, [(1, "c", None)], [(1, "p", None, Decimal(1), 1)], [(1, date(2024, 5, 2))], [])
    lines = spark.range(n).selectExpr("id", "1L AS sale_id", "1L AS product_id", "1 AS quantity",
                                      "TIMESTAMP_NTZ'2024-05-02 10:00:00' AS recorded_at")
    began = time.monotonic()
    for part in (lines.where(f"id < {n} - 10"), lines.where("id >= 10"), lines):
        sales_documents.add_lines(spark, shop.with_lines(part, unique=False), scratch)
    (got,) = sales_documents.sales_documents(spark, scratch).select(
        "sales_before", F.size("sales").alias("n"), F.expr("sales[59999].seq").alias("last")).collect()
    assert tuple(got) == (0, n, n)
    assert len(commits.entries(spark, scratch + "/log")) == 2
    assert time.monotonic() - began < 40        # comparing every two sales takes minutes


def test_printed_sales_follow_the_document_reports(spark, sf001):
    got = jobs.printed_sales_reports(spark, sf001).orderBy("report", "position").collect()
    texts = {kind: [r.text for r in got if r.report == kind] for kind in ("revenue", "day", "month")}
    money = lambda x: "n/a" if x is None else f"${Decimal(repr(x)).quantize(Decimal('0.01'), ROUND_HALF_UP)}"
    whole = lambda x: "n/a" if x is None else x
    revenue = jobs.doc_product_revenue(spark, sf001).collect()
    assert sorted(texts["revenue"]) == sorted(
        f"Product: {r.name}\n  Unit Price: {money(r.unit_price)}\n  Total Sold: {r.total_saled}\n  Total Earned: "
        f"{money(None if r.unit_price is None else round(r.unit_price * r.total_saled, 2))}" for r in revenue)
    day = jobs.doc_sales_on_date(spark, sf001).collect()
    assert sorted(texts["day"]) == sorted(
        f"Category: {r.category}\n  Product: {r['product']}\n  Quantity: {whole(r.quantity)}\n  Total Price: "
        f"{money(None if r.total_price is None else round(r.total_price, 2))}" for r in day)
    assert len(texts["month"]) == jobs.doc_product_month(spark, sf001).count()
    earned = [float(t.split("$")[-1]) for t in texts["revenue"] if "$" in t.split("\n")[-1]]
    assert earned == sorted(earned, reverse=True)
    for kind in texts:
        assert [r.position for r in got if r.report == kind] == list(range(1, len(texts[kind]) + 1))


def test_a_day_reads_one_month_of_the_line_store(spark, sf001, scratch):
    shop = load_shop(spark, sf001)
    scatter = lambda df, c: df.withColumn(c, F.xxhash64(c))         # ids that say nothing about the date
    shop = type(shop)(shop.categories, shop.products, scatter(shop.tickets, "id"), scatter(shop.ticket_lines, "sale_id"))
    with pytest.raises(ValueError, match="name a ticket that does not exist"):
        month_store.store_by_month(spark, shop, scratch)
    assert month_store.lines_sold(spark, scratch, "2024-01-01", "2024-12-31").count() == 0
    month_store.store_by_month(spark, shop, scratch, strict=False)
    lines = month_store.lines_sold(spark, scratch, "2024-08-10", "2024-08-10")
    files = {r.f for r in lines.select(F.input_file_name().alias("f")).distinct().collect()}
    assert files and all("month=2024-08-01" in f for f in files)
    assert "PartitionFilters: [isnotnull(month" in lines._jdf.queryExecution().toString()
    report = table_reports.sales_on_date(shop.with_lines(lines, unique=False), "2024-08-10")
    assert bag(report.collect()) == bag(table_reports.sales_on_date(shop, "2024-08-10").collect())


def test_a_strict_load_counts_missing_tickets_while_it_writes(spark, scratch):
    lines = [(1, 1, 1, 1), (2, None, 1, 1), (3, 7, 1, 1), (4, 8, 1, 1)]
    shop = make_shop(spark, [], [], [(1, None)], lines)
    with pytest.raises(ValueError, match="^2 lines"):
        month_store.store_by_month(spark, shop, scratch)
    month_store.store_by_month(spark, make_shop(spark, [], [], [(1, None)], lines[:2]), scratch)
