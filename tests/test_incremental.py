"""Incremental loads: reruns, restarts after a stop, and day-by-day batches give the same
stored table and totals as one pass over the distinct lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.model import read_table
from shoplens.plans import incremental
from tests.conftest import bag


@pytest.fixture(scope="module")
def lines(spark, odd):
    # A slice of days keeps the per-day commits quick; every row of those days is used.
    return (read_table(spark, odd, "ticket_lines")
            .where(F.col("recorded_at") < F.lit(dt.datetime(2024, 1, 20))).cache())


def _distinct(lines):
    return bag(lines.select("id", "sale_id", "product_id", "quantity", "recorded_at")
               .distinct().collect())


def _totals(lines):
    per = {}
    for r in lines.select("id", "product_id", "quantity").distinct().collect():
        if r["product_id"] is None:
            continue
        n, u = per.get(r["product_id"], (0, 0))
        per[r["product_id"]] = (n + 1, u + (r["quantity"] or 0))
    return bag((p, n, u) for p, (n, u) in per.items())


def test_merge_day_by_day_and_rerun(spark, lines, scratch):
    first = incremental.merge_ticket_lines(spark, lines, scratch, days_per_commit=90)
    assert bag(first.collect()) == _distinct(lines)
    again = incremental.merge_ticket_lines(spark, lines.union(lines), scratch, days_per_commit=90)
    assert bag(again.collect()) == _distinct(lines)


def test_a_day_may_arrive_in_parts(spark, lines, scratch):
    half = lines.where("id % 2 = 0")
    for part in (half, lines, lines):
        merged = incremental.merge_ticket_lines(spark, part, scratch)
        totals = incremental.upsert_product_totals(spark, part, scratch, days_per_commit=40)
    assert bag(merged.collect()) == _distinct(lines)
    assert bag(totals.collect()) == _totals(lines)


def test_merge_resumes_after_a_stop(spark, lines, scratch):
    days = sorted(r[0] for r in lines.select(F.to_date("recorded_at")).distinct().collect())
    early = lines.where(F.to_date("recorded_at") <= F.lit(days[4]))
    incremental.merge_ticket_lines(spark, early, scratch)
    # A stop after writing a later day's partition but before its commit: the partition
    # is on disk, the log does not list the day.
    committed = incremental._commits(spark, scratch)
    partial = incremental._new_lines(spark, lines, scratch, [days[5]], committed)
    incremental._write_group(partial, scratch)
    result = incremental.merge_ticket_lines(spark, lines, scratch, days_per_commit=90)
    assert bag(result.collect()) == _distinct(lines)


def test_upsert_totals_match_one_pass(spark, lines, scratch):
    half = lines.where(F.col("recorded_at") < F.lit(dt.datetime(2024, 1, 10)))
    incremental.upsert_product_totals(spark, half, scratch, days_per_commit=4)
    incremental.upsert_product_totals(spark, half, scratch)          # rerun: nothing new
    result = incremental.upsert_product_totals(spark, lines, scratch, days_per_commit=90)
    assert bag(result.collect()) == _totals(lines)


def test_reports_on_the_merged_store_match_raw_lines(spark, odd, scratch):
    from shoplens.model import load_shop
    from shoplens.plans import line_reports, table_reports
    shop = load_shop(spark, odd)
    incremental.merge_ticket_lines(spark, shop.ticket_lines, scratch)
    clean = incremental.merged_shop(spark, shop, scratch)
    assert clean.lines_unique
    for report in (table_reports.category_units, table_reports.units_rollup,
                   line_reports.ticket_totals, line_reports.daily_category_units):
        assert bag(report(clean).collect()) == bag(report(shop).collect())
    plan = table_reports.category_units(clean)._jdf.queryExecution().executedPlan().toString()
    assert "first(" not in plan
